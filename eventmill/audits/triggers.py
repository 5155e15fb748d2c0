"""Audits for trigger messages that fail silently: no-ops and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.operators.skew import lookup_join
from eventmill.operators.triggers import (
    build_change_log,
    decode_messages,
    filter_valid_messages,
)


def find_ignored_messages(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return valid inserts and updates that have no effect, each with a reason.

    The reason is ``repeated_insert`` if the user already exists, ``before_insert`` if an update
    precedes the user's insert, and ``unknown_user`` if the user is never inserted.
    """
    output_columns = ["message_id", "user_id", "event_name", "event_ts"]
    change_log = build_change_log(messages).filter("operation <> 'none'")
    changes = materialize(
        change_log.selectExpr(*output_columns, "operation = 'insert' AS is_insert")
    )
    sort_key = F.struct("event_ts", "message_id")
    known_users = (
        changes.filter("is_insert")
        .select("user_id", sort_key.alias("inserted"))
        .unionByName(
            profiles.selectExpr("user_id", "true AS is_stored"),
            allowMissingColumns=True,
        )
        .groupBy("user_id")
        .agg(
            F.min("inserted").alias("inserted"),
            F.bool_or("is_stored").alias("is_stored"),
        )
    )
    user_exists = F.col("is_stored") | (F.col("inserted") < sort_key)
    reason = (
        F.when(F.col("is_insert"), F.when(user_exists, "repeated_insert"))
        .when(user_exists, None)
        .when(F.isnotnull("inserted"), "before_insert")
        .otherwise("unknown_user")
    )
    classified = lookup_join(changes, known_users, ["user_id"]).select(
        *output_columns, reason.alias("reason")
    )
    return classified.filter(F.isnotnull("reason"))


def find_out_of_order_conflicts(messages: DataFrame) -> DataFrame:
    """Return users whose final state or revenue differs between event-time and arrival order."""

    def latest_value(field: str, time_column: str) -> Column:
        sort_key = F.when(F.col(f"sets_{field}"), F.struct(time_column, "message_id"))
        return F.max_by(f"new_{field}", sort_key)

    time_columns = {"event": "event_ts", "arrival": "publish_time"}
    aggregations = [
        latest_value(field, time_column).alias(f"{field}_by_{order}")
        for field in ("state", "revenue")
        for order, time_column in time_columns.items()
    ]
    match_condition = "state_by_event <=> state_by_arrival AND revenue_by_event <=> revenue_by_arrival"
    return (
        filter_valid_messages(decode_messages(messages))
        .filter("operation = 'update'")
        .groupBy("user_id")
        .agg(*aggregations)
        .filter(f"NOT ({match_condition})")
    )
