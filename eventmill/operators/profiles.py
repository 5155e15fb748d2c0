"""Build user profiles by aggregating trigger messages.

When a user's messages are applied in event order, the final profile depends on only three of them:
the earliest insert, the latest state change and the latest revenue change. A single aggregation
therefore replaces one UPDATE per message. It combines map-side, which limits skew from hot users,
and its result is unaffected by arrival order or redeliveries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.json_fields import FieldType, with_parsed_json
from eventmill.operators.triggers import IS_APPLICABLE, decode_messages
from eventmill.schemas import FIRST_EVENT_COLUMNS, MESSAGE_ORDER, PROFILES
from eventmill.vocabulary import BILLING, TRIGGERS, TriggerNames

# Maps each profile column to its flattened source key in a first event.
_COLUMN_TO_KEY = {
    "city": "geo_city",
    "region": "geo_region",
    "country": "geo_country",
    "os": "platform",
    "app_version": "app_info_version",
    "install_date": "user_first_touch_timestamp",
    "os_version": "device_operating_system_version",
}
_DEVICE_KEY_BY_OS = {
    "android": "device_mobile_marketing_name",
    "ios": "device_mobile_model_name",
}

_FIRST_EVENT_KEYS = {
    **dict.fromkeys(
        [*_COLUMN_TO_KEY.values(), *_DEVICE_KEY_BY_OS.values()], FieldType.TEXT
    ),
    _COLUMN_TO_KEY["install_date"]: FieldType.INTEGER,
}


def extract_first_event_fields(parameters: Column) -> Column:
    """Extract a struct of profile columns from a first event's flattened parameters."""
    fields = {column: parameters[key] for column, key in _COLUMN_TO_KEY.items()}
    fields["device"] = F.coalesce(
        *[
            F.when(fields["os"].rlike(rf"(?i)\A{os}\z"), parameters[key])
            for os, key in _DEVICE_KEY_BY_OS.items()
        ]
    )
    return F.struct(*[fields[column].alias(column) for column in FIRST_EVENT_COLUMNS])


def build_initial_profiles(
    first_events: DataFrame, order: Sequence[str] = ("event_ts",)
) -> DataFrame:
    """Build each user's profile from their earliest first event, with its time as ``opened_at``."""
    candidate = F.struct(
        *order, extract_first_event_fields(F.col("flat")).alias("fields")
    )
    return (
        with_parsed_json(
            first_events.dropna(subset="user_id"),
            "flat",
            "event_parameters",
            _FIRST_EVENT_KEYS,
        )
        .groupBy("user_id")
        .agg(F.min(candidate).alias("first"))
        .select("user_id", F.col("first.event_ts").alias("opened_at"), "first.fields.*")
    )


def deduplicate_profiles(stored_profiles: DataFrame) -> DataFrame:
    """Deduplicate a profile table that has no key constraint, keeping each user's first insert.

    Also returns that row's ``insert_id`` and the number of dropped duplicates, ``n_rejected``.
    """
    first_values = [
        F.expr(f"min_by({name}, insert_id) AS {name}") for name in PROFILES.names[1:]
    ]
    return (
        stored_profiles.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            *first_values,
            F.expr("min(insert_id) AS insert_id"),
            F.expr("count(*) - 1 AS n_rejected"),
        )
    )


def decode_for_profiles(
    messages: DataFrame, triggers: TriggerNames = TRIGGERS
) -> DataFrame:
    """Run ``decode_messages``, also parsing the first-event parameters that profiles need."""
    return decode_messages(messages, triggers, {"event_parameters": _FIRST_EVENT_KEYS})


def profile_change_aggregates() -> list[Column]:
    """Return the aggregates for a user's ``insert``, ``state_change`` and ``revenue_change``.

    Each is null or a struct of the message's sort key (``place``) and ``value``. Messages are
    ordered by event time, then by upload position if present, then by id.
    """
    sort_key = F.struct(*MESSAGE_ORDER.names).alias("place")

    def change_struct(condition: str, value: Column) -> Column:
        return F.when(F.expr(condition), F.struct(sort_key, value.alias("value")))

    fields = extract_first_event_fields(F.col("payload.event_parameters"))
    return [
        F.min(change_struct("operation = 'insert'", fields)).alias("insert"),
        F.max(change_struct("sets_state", F.col("new_state"))).alias("state_change"),
        F.max(change_struct("sets_revenue", F.col("new_revenue"))).alias(
            "revenue_change"
        ),
    ]


def aggregate_profile_changes(decoded: DataFrame) -> DataFrame:
    """Aggregate each user's applicable messages with ``profile_change_aggregates``."""
    return (
        decoded.filter(IS_APPLICABLE)
        .groupBy("user_id")
        .agg(*profile_change_aggregates())
    )


def build_profile_upserts(changes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the rows to upsert to apply the aggregated ``changes`` to a profile table.

    ``created_by`` tracks the message that created a profile. Updates that precede it never apply,
    so reprocessing the same messages is idempotent, and a late-arriving earlier first event
    supersedes it. A profile with no ``created_by``, such as a migrated one, accepts all updates.

    ``updated_at`` is the processing time, so that an event refresh also picks up late changes.
    """
    existing = profiles.selectExpr("user_id", "struct(*) AS old")

    def insert_expr(column: str, value: str) -> str:
        return (
            f"if(old IS NULL OR insert.place < old.created_by, {value}, old.{column})"
        )

    def update_expr(column: str, change: str) -> str:
        condition = f"coalesce({change}.place > created_by, {change} IS NOT NULL)"
        return f"if({condition}, {change}.value, old.{column})"

    values = {
        **{
            name: insert_expr(name, f"insert.value.{name}")
            for name in FIRST_EVENT_COLUMNS
        },
        "profile_total_revenue_usd": update_expr(
            "profile_total_revenue_usd", "revenue_change"
        ),
        "cancellation_reason": "old.cancellation_reason",
        "state": update_expr("state", "state_change"),
    }
    is_unchanged = " AND ".join(
        f"{name} <=> old.{name}" for name in (*values, "created_by")
    )
    updated_at = (
        "greatest(current_timestamp(), old.updated_at + INTERVAL 1 MICROSECOND)"
    )
    return (
        changes.join(existing, "user_id", "left")
        .filter("old IS NOT NULL OR insert IS NOT NULL")
        .selectExpr("*", f"{insert_expr('created_by', 'insert.place')} AS created_by")
        .selectExpr("*", *[f"{value} AS {name}" for name, value in values.items()])
        .filter(f"NOT ({is_unchanged})")
        .selectExpr("user_id", *values, f"{updated_at} AS updated_at", "created_by")
    )


def with_upsert_outcome(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add each profile's upsert ``outcome``: ``inserted``, ``updated`` or ``unchanged``."""
    updatable = "struct(state, profile_total_revenue_usd)"
    outcome = f"""CASE
        WHEN old IS NULL THEN 'inserted' WHEN old = {updatable} THEN 'unchanged' ELSE 'updated'
        END AS outcome"""
    joined = after.join(
        before.selectExpr("user_id", f"{updatable} AS old"), "user_id", "left"
    )
    return joined.selectExpr("* EXCEPT (old)", outcome)


def with_cancellation_reasons(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Set each profile's cancellation reason to the latest one in its billing events, if any.

    Adds that event's time as ``reason_ts`` and a ``changed`` flag. The profile's reason is not
    denormalized onto events, so ``updated_at`` is left unchanged and no refresh is triggered.
    """
    latest_reasons = (
        events.filter(
            (F.col("source") == BILLING) & (F.col("cancellation_reason") != "")
        )
        .groupBy("user_id")
        .agg(F.max(F.struct("event_ts", "cancellation_reason")).alias("latest"))
    )
    reason = F.coalesce("latest.cancellation_reason", "cancellation_reason")
    updates = {
        "cancellation_reason": reason,
        "reason_ts": F.col("latest.event_ts"),
        "changed": ~reason.eqNullSafe(F.col("cancellation_reason")),
    }
    return (
        profiles.join(latest_reasons, "user_id", "left")
        .withColumns(updates)
        .drop("latest")
    )
