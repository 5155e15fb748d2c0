"""Streaming commands. Each runs until caught up or, if ``every`` is set, until stopped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventmill.jobs.outputs import LoaderOutputs
from eventmill.schemas import (
    APP_RECORDS,
    FILE_NOTIFICATIONS,
    LINEAGE,
    SUBSCRIPTION_ROWS,
    TRIGGER_MESSAGES,
)
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.event_table import EventTable
from eventmill.sinks.keyed_table import ProfileTable
from eventmill.sinks.topic import Topic
from eventmill.sinks.wide_table import WideTable
from eventmill.sources.buckets import Bucket, FolderBucket, NamedBuckets, open_bucket
from eventmill.sources.stored import open_profile_table
from eventmill.sources.tables import stream_table
from eventmill.streaming import checkouts, feeds, system, totals
from eventmill.streaming.loader import receipts_table, start_fetcher, start_loader
from eventmill.streaming.profile_updater import start_profile_updater
from eventmill.streaming.runner import Schedule, finish
from eventmill.vocabulary import TRIGGERS, TriggerNames


def run_system(
    spark: SparkSession,
    events: str,
    topic: str,
    profiles: str,
    errors: str,
    checkpoint: str,
    bucket: str | None = None,
    roots: Sequence[tuple[str, str]] = (),
    notifications: str | None = None,
    every: str | None = None,
    zone: str = "UTC",
    trigger_names: TriggerNames = TRIGGERS,
) -> None:
    """Run the upload loader and the profile updater."""
    uploads = _open_uploads(spark, bucket, roots)
    system.run_system(
        _read_upload_notifications(uploads, notifications),
        uploads,
        LoaderOutputs.at(spark, events, errors, topic, trigger_names),
        ProfileTable(spark, profiles),
        Schedule(checkpoint, every),
        zone,
    )


def load_uploads(
    spark: SparkSession,
    events: str,
    topic: str,
    errors: str,
    checkpoint: str,
    bucket: str | None = None,
    roots: Sequence[tuple[str, str]] = (),
    notifications: str | None = None,
    every: str | None = None,
    zone: str = "UTC",
    trigger_names: TriggerNames = TRIGGERS,
) -> None:
    """Load uploads on notification into the event table, the trigger topic and the error log."""
    uploads = _open_uploads(spark, bucket, roots)
    notification_stream = _read_upload_notifications(uploads, notifications)
    outputs = LoaderOutputs.at(spark, events, errors, topic, trigger_names)
    finish(
        start_loader(
            notification_stream, uploads, outputs, Schedule(checkpoint, every), zone
        )
    )


def fetch_uploads(
    spark: SparkSession,
    roots: Sequence[tuple[str, str]],
    notifications: str,
    table: str,
    errors: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Fetch uploads on notification and record their digests, without loading them."""
    notification_stream = stream_table(spark, notifications, FILE_NOTIFICATIONS)
    buckets = NamedBuckets(spark, dict(roots))
    receipts = receipts_table(spark, table)
    schedule = Schedule(checkpoint, every)
    finish(
        start_fetcher(
            notification_stream, buckets, receipts, ErrorLog(spark, errors), schedule
        )
    )


def update_profiles(
    spark: SparkSession,
    topic: str,
    profiles: str,
    errors: str,
    checkpoint: str,
    every: str | None = None,
    trigger_names: TriggerNames = TRIGGERS,
) -> None:
    """Stream changes from the trigger topic into the profile table."""
    messages = stream_table(spark, topic, TRIGGER_MESSAGES)
    profile_table = ProfileTable(spark, profiles)
    error_log = ErrorLog(spark, errors)
    finish(
        start_profile_updater(
            messages,
            profile_table,
            error_log,
            Schedule(checkpoint, every),
            trigger_names,
        )
    )


def publish_triggers(
    spark: SparkSession,
    rows: str,
    records: str,
    topic: str,
    checkpoint: str,
    every: str | None = None,
    trigger_names: TriggerNames = TRIGGERS,
) -> None:
    """Publish profile-changing events from the landed feeds to the trigger topic."""
    streams = _read_feed_streams(spark, rows, records)
    schedule = Schedule(checkpoint, every)
    finish(
        feeds.start_publisher(*streams, Topic(spark, topic), schedule, trigger_names)
    )


def enrich_feeds(
    spark: SparkSession,
    rows: str,
    records: str,
    profiles: str,
    events: str,
    errors: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream the landed feeds into the event table, enriched with profile columns."""
    streams = _read_feed_streams(spark, rows, records)
    profile_table = open_profile_table(spark, profiles)
    event_table = EventTable.create(spark, events, LINEAGE)
    error_log = ErrorLog(spark, errors)
    finish(
        feeds.start_enricher(
            *streams, profile_table, event_table, error_log, Schedule(checkpoint, every)
        )
    )


def live_event_counts(
    spark: SparkSession,
    records: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain app event counts per hour and event name."""
    stream = stream_table(spark, records, APP_RECORDS)
    counts = totals.hourly_counts_table(spark, table)
    finish(totals.start_hourly_counts(stream, counts, Schedule(checkpoint, every)))


def live_proceeds(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain total proceeds per day and product."""
    messages = stream_table(spark, topic, TRIGGER_MESSAGES)
    proceeds = totals.daily_proceeds_table(spark, table)
    finish(totals.start_daily_proceeds(messages, proceeds, Schedule(checkpoint, every)))


def live_states(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain user counts per subscription state."""
    messages = stream_table(spark, topic, TRIGGER_MESSAGES)
    counts = totals.state_counts_table(spark, table)
    finish(totals.start_state_counts(messages, counts, Schedule(checkpoint, every)))


def live_checkouts(
    spark: SparkSession,
    rows: str,
    records: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Track the outcome of every checkout."""
    streams = _read_feed_streams(spark, rows, records)
    outcomes = checkouts.checkout_outcomes_table(spark, table)
    finish(
        checkouts.start_checkout_matcher(
            *streams, outcomes, Schedule(checkpoint, every)
        )
    )


def widen_parameters(
    spark: SparkSession,
    records: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain a wide table with one typed column per flattened parameter."""
    stream = stream_table(spark, records, APP_RECORDS)
    finish(
        feeds.start_wide_table_writer(
            stream, WideTable(spark, table), Schedule(checkpoint, every)
        )
    )


def _open_uploads(
    spark: SparkSession, bucket: str | None, roots: Sequence[tuple[str, str]]
) -> Bucket:
    if bool(bucket) == bool(roots):
        raise ValueError("give either one bucket or the roots of several")
    return open_bucket(spark, bucket) if bucket else NamedBuckets(spark, dict(roots))


def _read_upload_notifications(bucket: Bucket, notifications: str | None) -> DataFrame:
    if notifications:
        return stream_table(bucket.spark, notifications, FILE_NOTIFICATIONS)
    if not isinstance(bucket, FolderBucket):
        raise ValueError(
            "only a single folder can be watched; other buckets need notifications"
        )
    return bucket.arrivals()


def _read_feed_streams(
    spark: SparkSession, rows: str, records: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, rows, SUBSCRIPTION_ROWS), stream_table(
        spark, records, APP_RECORDS
    )
