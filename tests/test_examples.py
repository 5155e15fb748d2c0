"""Tests for the core profile rules, using synthetic rows and hand-computed results."""

import base64
import json
from decimal import Decimal

from eventmill.operators.history import build_profile_history
from eventmill.operators.profiles import (
    build_profile_upserts,
    decode_for_profiles,
    aggregate_profile_changes,
)
from eventmill.schemas import BUCKET_OBJECTS, TRIGGER_MESSAGES
from eventmill.sinks.keyed_table import ProfileTable


def topic(spark, *events: tuple):
    """Build messages with sequential IDs from ``(user, second, name, product, revenue)`` tuples."""
    keys = (
        "user_id",
        "event_datetime",
        "event_name",
        "vendor_product_id",
        "total_revenue_usd",
    )
    payloads = [
        json.dumps({"source": "csv", **dict(zip(keys, event))}) for event in events
    ]
    rows = [
        {"message_id": message_id, "data": base64.b64encode(payload.encode()).decode()}
        for message_id, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, TRIGGER_MESSAGES)


def test_applies_messages_in_event_time_order_from_first_insert(spark, tmp_path):
    messages_df = topic(
        spark,
        ("never opened", 1, "subscription_started", "weekly", "1"),
        ("bought too early", 1, "subscription_started", "weekly", "1"),
        ("bought too early", 2, "first_open"),
        ("arrives backwards", 4, "subscription_renewed", "yearly", "2.5"),
        ("arrives backwards", 3, "first_open"),
        ("arrives backwards", 2, "subscription_started", "weekly", "1"),
        ("arrives backwards", 1, "first_event"),
        ("ties", 1, "first_open"),
        ("ties", 1, "subscription_expired"),
        ("ties", 1, "subscription_cancelled"),
        ("nulls", 1, "first_open"),
        ("nulls", 2, "subscription_started", "weekly", "1"),
        ("nulls", 3, "non_subscription_purchase"),
        ("nulls", 4, "subscription_started", "monthly", "N/A"),
    )
    empty_profiles_df = ProfileTable(spark, str(tmp_path)).read()
    upserts_df = build_profile_upserts(
        aggregate_profile_changes(decode_for_profiles(messages_df)), empty_profiles_df
    )
    result_df = upserts_df.select(
        "user_id", "state", "profile_total_revenue_usd"
    ).orderBy("user_id")
    assert result_df.collect() == [
        ("arrives backwards", "weekly", Decimal("2.5")),
        ("bought too early", None, None),
        ("nulls", None, None),
        ("ties", "Cancelled", None),
    ]


def test_history_adds_version_only_when_profile_changes(spark):
    messages_df = topic(
        spark,
        ("u", 1, "first_open"),
        ("u", 2, "subscription_started", "weekly", "1"),
        ("u", 3, "subscription_renewed", "weekly", "1.00"),
        ("u", 4, "subscription_cancelled"),
        ("u", 4, "subscription_expired"),
    )
    history_df = build_profile_history(messages_df).orderBy("version_no")
    result_df = history_df.selectExpr(
        "state", "revenue_usd", "bigint(valid_from)", "bigint(valid_to)"
    )
    assert result_df.collect() == [
        (None, None, 1, 2),
        ("weekly", 1, 2, 4),
        ("Cancelled", 1, 4, 4),
        ("Expired", 1, 4, None),
    ]
