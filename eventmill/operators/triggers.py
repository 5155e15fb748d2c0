"""Encode events as trigger messages and decode those messages into profile changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.frames import prevent_filter_pushdown
from eventmill.functions.amounts import is_not_blank, parse_amount
from eventmill.functions.encoding import from_base64, to_json_object
from eventmill.functions.json_fields import FieldType, JsonShape, with_parsed_json
from eventmill.functions.times import event_time
from eventmill.operators.records import AMOUNTS, filter_valid, with_parameters
from eventmill.schemas import ENRICHED_COLUMNS, ORIGIN
from eventmill.sizes import ensure_parallelism
from eventmill.vocabulary import (
    BILLING,
    STATE_CANCELLED,
    STATE_EXPIRED,
    TRIGGERS,
    TriggerNames,
)

# Matches decoded messages that are valid and request a profile change.
IS_APPLICABLE = "reason IS NULL AND operation <> 'none'"

_KEYS = {
    "user_id": FieldType.TEXT,
    "event_name": FieldType.TEXT,
    "event_datetime": FieldType.INTEGER,
    "source": FieldType.TEXT,
    "vendor_product_id": FieldType.TEXT,
    "total_revenue_usd": FieldType.TEXT,
    "profile_total_revenue_usd": FieldType.TEXT,
}


def to_messages(validated: DataFrame, triggers: TriggerNames = TRIGGERS) -> DataFrame:
    """Build the JSON ``message`` and ``origin`` for each valid event that changes a profile.

    A message holds the unified event, plus the product and gross revenue that updates need.
    Amounts are serialized as strings so that consumers do not parse them as floating point.
    """
    fields = F.struct(
        "user_id",
        "event_name",
        "event_datetime",
        *[F.expr(f"string(NULL) AS {name}") for name in ENRICHED_COLUMNS],
        *[F.expr(f"string({name}) AS {name}") for name in AMOUNTS],
        "cancellation_reason",
        "source",
        "vendor_product_id",
        "total_revenue_usd",
    )
    message = to_json_object(fields, event_parameters=F.col("event_parameters"))
    trigger_events = with_parameters(filter_valid(validated, triggers.handled))
    return trigger_events.select(
        message.alias("message"), F.struct(*ORIGIN.names).alias("origin")
    )


def with_parsed_payload(
    messages: DataFrame, more_keys: dict[str, JsonShape] | None = None
) -> DataFrame:
    """Add each delivery's ``message`` text and its parsed ``payload``, null if undecodable."""
    decoded = ensure_parallelism(messages).withColumn(
        "message", from_base64(F.col("data"))
    )
    return with_parsed_json(decoded, "payload", "message", _KEYS | (more_keys or {}))


def decode_messages(
    messages: DataFrame,
    triggers: TriggerNames = TRIGGERS,
    more_keys: dict[str, JsonShape] | None = None,
) -> DataFrame:
    """Add each delivery's event fields, requested profile change and rejection ``reason``.

    The reason is null for a *valid* message: one that decodes, has a user and a valid timestamp,
    and would not set the revenue to an invalid amount.
    """
    payload = F.col("payload")
    event_name = payload["event_name"]
    gross = payload["total_revenue_usd"]
    net = payload["profile_total_revenue_usd"]
    sets_revenue = event_name.isin(*triggers.setting_revenue).eqNullSafe(True)
    operation = (
        F.when(event_name.isin(*triggers.inserts), "insert")
        .when(event_name.isin(*triggers.updates), "update")
        .otherwise("none")
    )
    reason = (
        F.when(payload.isNull(), "undecodable")
        .when(F.isnull("user_id"), "no_user")
        .when(F.isnull("event_ts"), "bad_time")
        .when(
            is_not_blank(F.col("revenue_text")) & F.isnull("new_revenue"), "bad_revenue"
        )
    )
    values = {
        "user_id": payload["user_id"],
        "event_name": event_name,
        "event_ts": event_time(payload["event_datetime"], payload["source"] == BILLING),
        "operation": operation,
        "sets_state": event_name.isin(*triggers.setting_state).eqNullSafe(True),
        "new_state": state_for_event(
            event_name, payload["vendor_product_id"], triggers
        ),
        "sets_revenue": sets_revenue,
        "revenue_text": F.when(
            sets_revenue, F.when(is_not_blank(gross), gross).otherwise(net)
        ),
    }
    decoded = (
        with_parsed_payload(messages, more_keys)
        .withColumns(values)
        .withColumn("new_revenue", parse_amount(F.col("revenue_text")))
        .withColumn("reason", reason)
    )
    return prevent_filter_pushdown(decoded, *values, "payload", "reason").drop(
        "revenue_text"
    )


def state_for_event(
    event_name: Column, product_id: Column, triggers: TriggerNames = TRIGGERS
) -> Column:
    """Return the subscription state that an event sets, or null if it sets none."""
    return (
        F.when(event_name.isin(*triggers.purchases), product_id)
        .when(event_name.isin(*triggers.expiries), STATE_EXPIRED)
        .when(event_name.isin(*triggers.cancellations), STATE_CANCELLED)
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the deliveries that passed validation."""
    return decoded.filter("reason IS NULL")


def build_change_log(messages: DataFrame) -> DataFrame:
    """Return one typed row per valid message with its profile change, deduplicating deliveries."""
    change_columns = (
        "operation",
        "sets_state",
        "new_state",
        "sets_revenue",
        "new_revenue",
    )
    deliveries = filter_valid_messages(decode_messages(messages))
    return deliveries.select(
        "message_id", "user_id", "event_name", "event_ts", *change_columns
    ).distinct()


def filter_invalid_messages(decoded: DataFrame) -> DataFrame:
    """Return one row per invalid message, with its original data so that it can be replayed."""
    return (
        decoded.filter("reason IS NOT NULL")
        .groupBy("message_id", "publish_time", "reason", "data")
        .agg(F.count("*").alias("n_deliveries"))
    )


def count_unhandled_events(
    messages: DataFrame, triggers: TriggerNames = TRIGGERS
) -> DataFrame:
    """Count messages and users per unhandled event name, with first and last publish times."""
    return (
        decode_messages(messages, triggers)
        .filter("payload IS NOT NULL AND operation = 'none'")
        .groupBy("event_name")
        .agg(
            F.count_distinct("message_id").alias("n_messages"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("publish_time").alias("first_published"),
            F.max("publish_time").alias("last_published"),
        )
    )
