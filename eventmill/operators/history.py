"""Subscription state over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize_all
from eventmill.operators.as_of import as_of_join
from eventmill.operators.ordered import (
    SlicedWindow,
    last_before,
    min_before,
    next_value,
    running_count,
)
from eventmill.operators.records import parse_app_events, parse_billing_events
from eventmill.operators.triggers import build_change_log, state_for_event
from eventmill.vocabulary import TRIGGERS


def build_profile_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each profile's state and revenue.

    The first insert creates version 1. Each later message that changes a value starts a new one.
    """
    user_window = SlicedWindow(["user_id"], ["event_ts", "message_id"])
    sort_key = F.struct(*user_window.order).alias("place")
    is_insert = F.col("operation") == "insert"

    def change_struct(column: str) -> Column:
        value = F.col(f"new_{column}").alias("value")
        return F.when(F.col(f"sets_{column}"), F.struct(sort_key, value))

    def old_value(column: str) -> Column:
        return F.expr(f"if(last_{column}.place > inserted, last_{column}.value, NULL)")

    def new_value(column: str) -> Column:
        return F.when(F.col(f"sets_{column}"), F.col(f"new_{column}")).otherwise(
            old_value(column)
        )

    with_previous = user_window.scan(
        user_window.cut(
            build_change_log(messages).filter("operation <> 'none'").drop("event_name")
        ),
        inserted=min_before(F.when(is_insert, sort_key)),
        last_state=last_before(change_struct("state")),
        last_revenue=last_before(change_struct("revenue")),
    ).withColumns({"state": new_value("state"), "revenue_usd": new_value("revenue")})
    same_state = F.col("state").eqNullSafe(old_value("state"))
    same_revenue = F.col("revenue_usd").eqNullSafe(old_value("revenue"))
    is_new_version = F.when(F.isnull("inserted"), is_insert).otherwise(
        ~(same_state & same_revenue)
    )
    versions = user_window.scan(
        with_previous.filter(is_new_version),
        version_no=running_count(F.lit(1)),
        valid_to=next_value(F.col("event_ts")),
    )
    valid_from = F.col("event_ts").alias("valid_from")
    return versions.select(
        "user_id", "version_no", "state", "revenue_usd", valid_from, "valid_to"
    )


def join_state_as_of_event(
    subscription_rows: DataFrame, records: DataFrame
) -> DataFrame:
    """Join each app event to its user's state as of the event time, and when that state was set."""
    state = state_for_event(F.col("event_name"), F.col("vendor_product_id"))
    events, state_changes = materialize_all(
        parse_app_events(records).selectExpr(
            "origin_id AS record_id", "user_id", "event_ts"
        ),
        parse_billing_events(subscription_rows, TRIGGERS.setting_state).select(
            "user_id", "event_ts", "origin_id", state.alias("state")
        ),
    )
    ts_micros = F.unix_micros("event_ts")
    payload = F.struct("origin_id", "event_ts", "state")
    return as_of_join(
        events, state_changes, "user_id", ts_micros, ts_micros, payload
    ).selectExpr(
        "record_id",
        "user_id",
        "event_ts",
        "match.state AS state",
        "match.event_ts AS state_ts",
    )
