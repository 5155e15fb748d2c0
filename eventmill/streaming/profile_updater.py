"""Profile updater: applies trigger messages to maintain one current profile per user."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmill.folders import staged
from eventmill.operators.profiles import (
    build_profile_upserts,
    profile_change_aggregates,
    decode_for_profiles,
)
from eventmill.operators.triggers import IS_APPLICABLE
from eventmill.session import run_concurrently
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.keyed_table import ProfileTable
from eventmill.streaming.runner import Schedule, start_stream, aggregate_with_new_flag
from eventmill.vocabulary import TRIGGERS, TriggerNames


def start_profile_updater(
    messages: DataFrame,
    profiles: ProfileTable,
    errors: ErrorLog,
    schedule: Schedule,
    trigger_names: TriggerNames = TRIGGERS,
) -> StreamingQuery:
    """Upsert profiles changed by messages, and log invalid messages and unhandled event names.

    One streaming aggregation serves both outputs, so each message is decoded once. Applicable
    messages are grouped by user, with fixed-size state regardless of message count. Every other
    message forms its own group and is logged by id on first delivery. Its payload is not kept in
    state; ``quarantine_invalid_messages`` reads it from the topic.

    Profiles already in the table before the first run are preserved and updated like any other.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        with staged(batch.hint("rebalance")) as groups:
            user_changes = groups.filter("user_id IS NOT NULL")
            snapshot = profiles.snapshot(among=user_changes)
            upserts = build_profile_upserts(user_changes, snapshot.rows)
            error_reports = groups.filter("user_id IS NULL AND is_new").select(
                "report.*"
            )
            run_concurrently(
                profiles.spark,
                partial(profiles.upsert, upserts, label, snapshot),
                partial(errors.append, error_reports, label),
            )

    is_applicable = F.expr(IS_APPLICABLE)
    error_report = F.struct(
        F.coalesce("reason", F.lit("unhandled_name")).alias("reason"),
        "message_id",
        "publish_time",
        F.when(F.isnull("reason"), F.col("event_name")).alias("event_name"),
    )
    group_keys = {
        "user_id": F.when(is_applicable, F.col("user_id")),
        "report": F.when(~is_applicable, error_report),
    }
    decoded = decode_for_profiles(messages, trigger_names).withColumns(group_keys)
    return start_stream(
        aggregate_with_new_flag(
            decoded, list(group_keys), *profile_change_aggregates()
        ),
        process_batch,
        schedule,
    )
