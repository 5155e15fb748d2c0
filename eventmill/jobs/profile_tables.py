"""Batch jobs that build and update the profile table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize, staged
from eventmill.functions.encoding import to_json_object
from eventmill.operators.profiles import (
    build_profile_upserts,
    decode_for_profiles,
    deduplicate_profiles,
    aggregate_profile_changes,
    build_initial_profiles,
    with_cancellation_reasons,
    with_upsert_outcome,
)
from eventmill.operators.skew import lookup_join
from eventmill.operators.triggers import decode_messages, filter_invalid_messages
from eventmill.session import run_concurrently
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.keyed_table import ProfileTable
from eventmill.sizes import ensure_parallelism
from eventmill.vocabulary import FIRST_EVENTS, TRIGGERS, TriggerNames


def migrate_profiles(
    source_df: DataFrame, table: ProfileTable, quarantine: ErrorLog
) -> DataFrame:
    """Overwrite the table with each user's first insert, and quarantine duplicate and null keys.

    Returns the resulting table with each user's count of rejected rows.
    """
    deduped = deduplicate_profiles(source_df)
    kept_ids = deduped.selectExpr("user_id", "insert_id AS kept_id")
    rejected = (
        lookup_join(source_df, kept_ids, ["user_id"])
        .filter("NOT insert_id <=> kept_id")
        .select(
            F.when(F.isnull("user_id"), "null_key")
            .otherwise("repeated_key")
            .alias("reason"),
            to_json_object(F.struct(*source_df.columns)).alias("row"),
        )
    )
    run_concurrently(
        table.spark,
        partial(table.replace, deduped),
        partial(quarantine.append, rejected),
    )
    return table.read().join(deduped.select("user_id", "n_rejected"), "user_id")


def merge_backlog(
    messages: DataFrame,
    table: ProfileTable,
    quarantine: ErrorLog,
    names: TriggerNames = TRIGGERS,
    label: str | None = None,
) -> DataFrame:
    """Merge a backlog of messages into the table, and return it with each row's ``outcome``.

    Only changed profiles are written, in one atomic, idempotent upsert. The previous snapshot stays
    readable until the commit. With a ``label``, the quarantine write is idempotent too.
    """
    snapshot = table.snapshot()

    def upsert_changes(decoded: DataFrame) -> None:
        with staged(aggregate_profile_changes(decoded)) as changes:
            table.upsert(build_profile_upserts(changes, snapshot.rows), label, snapshot)

    rejected_data = F.when(F.isnotnull("reason"), F.col("data"))
    pruned = (
        decode_for_profiles(messages, names)
        .drop("message")
        .withColumn("data", rejected_data)
    )
    with staged(pruned) as staged_messages:
        run_concurrently(
            table.spark,
            partial(upsert_changes, staged_messages),
            partial(quarantine.append, filter_invalid_messages(staged_messages), label),
        )
    return with_upsert_outcome(table.read(), snapshot.rows)


def quarantine_invalid_messages(
    messages: DataFrame, quarantine: ErrorLog, label: str | None = None
) -> DataFrame:
    """Quarantine and return the invalid messages, each once and with its rejection reason."""
    invalid_messages = materialize(filter_invalid_messages(decode_messages(messages)))
    quarantine.append(invalid_messages, label)
    return invalid_messages


def write_cancellation_reasons(events: DataFrame, table: ProfileTable) -> DataFrame:
    """Upsert the latest cancellation reasons, and return the current reason for every profile."""
    snapshot = table.snapshot()
    enriched = materialize(with_cancellation_reasons(snapshot.rows, events))
    table.upsert(enriched.filter("changed"), based_on=snapshot)
    return enriched.select("user_id", "cancellation_reason", "reason_ts", "changed")


def insert_missing_profiles(events: DataFrame, table: ProfileTable) -> DataFrame:
    """Insert and return initial profiles for users who have a first event but no profile.

    Their state and revenue stay null until the next message, or until a backlog is merged.
    """
    snapshot = table.snapshot()
    first_events = ensure_parallelism(
        events.filter(F.col("event_name").isin(*FIRST_EVENTS))
    )
    existing_ids = snapshot.rows.select("user_id")
    missing = materialize(
        build_initial_profiles(
            lookup_join(first_events, existing_ids, ["user_id"], "left_anti")
        )
    )
    table.upsert(
        missing.withColumn("updated_at", F.current_timestamp()), based_on=snapshot
    )
    return missing
