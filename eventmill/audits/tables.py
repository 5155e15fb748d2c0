"""Consistency audits between the event and profile tables, and within billing events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.functions.amounts import total
from eventmill.operators.copies import deduplicate_events
from eventmill.operators.ordered import SlicedWindow, running_amount
from eventmill.vocabulary import (
    APP,
    BILLING,
    CANCELLED,
    EXPIRED,
    FIRST_EVENTS,
    PURCHASES,
    STATE_CANCELLED,
    STATE_EXPIRED,
    TRIGGERS,
)

# The event table has no product ids, so all products map to this status for comparison.
_ANY_PRODUCT = "Product"


def compute_daily_control_totals(events: DataFrame) -> DataFrame:
    """Compute control totals per day and source, for reconciling two event tables."""
    return events.groupBy("event_date", "source").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count("event_parameters").alias("n_with_parameters"),
        total("proceeds_usd").alias("proceeds_usd"),
    )


def find_drifted_profiles(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Return profiles whose status or revenue does not match their latest billing events."""
    name = F.col("event_name")
    state = F.col("state")
    revenue = F.col("profile_total_revenue_usd")
    # Timestamp ties are broken by the status strings' order: purchase > expiry > cancellation.
    status = (
        F.when(name.isin(*PURCHASES), _ANY_PRODUCT)
        .when(name == EXPIRED, STATE_EXPIRED)
        .when(name == CANCELLED, STATE_CANCELLED)
    )

    def latest_value(names: tuple[str, ...], value: Column) -> Column:
        return F.max(
            F.when(name.isin(*names), F.struct("event_ts", value.alias("value")))
        )["value"]

    expected = (
        events.filter((F.col("source") == BILLING) & name.isin(*TRIGGERS.updates))
        .groupBy("user_id")
        .agg(
            latest_value(TRIGGERS.setting_state, status).alias("expected_status"),
            latest_value(TRIGGERS.setting_revenue, revenue).alias("expected_revenue"),
        )
    )
    is_product = ~state.isin(STATE_EXPIRED, STATE_CANCELLED)
    return (
        profiles.join(expected, "user_id", "left")
        .select(
            "user_id",
            F.when(is_product, _ANY_PRODUCT).otherwise(state).alias("stored_status"),
            "expected_status",
            revenue.alias("stored_revenue"),
            "expected_revenue",
        )
        .filter(
            "NOT (stored_status <=> expected_status AND stored_revenue <=> expected_revenue)"
        )
    )


def find_users_without_profile(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Summarize activity, proceeds and first-event presence for users with no profile.

    The anti-join uses only user ids, so only the unmatched users' events need deduplicating.
    """
    user_ids = events.select("user_id").dropna().distinct()
    unmatched_users = materialize(user_ids.join(profiles, "user_id", "left_anti"))
    source = F.col("source")
    return (
        deduplicate_events(events, of_users=unmatched_users)
        .groupBy("user_id")
        .agg(
            F.count_if(source == APP).alias("n_app_events"),
            F.count_if(source == BILLING).alias("n_subscription_events"),
            total("proceeds_usd").alias("proceeds_usd"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            (F.count_if(F.col("event_name").isin(*FIRST_EVENTS)) > 0).alias(
                "has_first_event"
            ),
        )
    )


def reconcile_revenue(events: DataFrame) -> DataFrame:
    """Count mismatches per user between the reported running total and cumulative proceeds.

    Each timestamp with a reported total is one check, which passes if any of its totals matches.
    """
    billing_events = deduplicate_events(
        events.filter((F.col("source") == BILLING) & F.isnotnull("user_id"))
    )
    # Sum each timestamp's proceeds on one row with null reported_usd, so it sorts first.
    stack_expr = "stack(2, proceeds_usd, NULL, NULL, profile_total_revenue_usd) AS (usd, reported_usd)"
    ledger = (
        billing_events.selectExpr("user_id", "event_ts", stack_expr)
        .groupBy("user_id", "event_ts", "reported_usd")
        .agg(F.sum("usd").alias("usd"))
    )
    failed = ~F.col("passed")
    return (
        SlicedWindow(["user_id"], ["event_ts", "reported_usd"])
        .apply(ledger, summed_usd=running_amount(F.col("usd")))
        .groupBy("user_id", "event_ts")
        .agg(
            F.sum("usd").alias("usd"),
            F.expr("bool_or(reported_usd = summed_usd) AS passed"),
        )
        .groupBy("user_id")
        .agg(
            total("usd").alias("proceeds_usd"),
            F.count("passed").alias("n_checks"),
            F.count_if(failed).alias("n_failed"),
            F.min(F.when(failed, F.col("event_ts"))).alias("first_failed_ts"),
        )
    )
