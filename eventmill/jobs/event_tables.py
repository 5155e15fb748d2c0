"""Build, rewrite and refresh event tables."""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from eventmill.folders import Folder, materialize
from eventmill.functions.times import MIN_EPOCH_MICROS, timestamp_literal, to_micros
from eventmill.operators.enrichment import refresh
from eventmill.operators.skew import lookup_join
from eventmill.schemas import ENRICHED_COLUMNS, LINEAGE
from eventmill.sinks.event_table import FILE_COLUMNS, Clustering, EventTable
from eventmill.sinks.versions import Snapshot
from eventmill.sizes import input_bytes
from eventmill.sources.stored import read_events

_REFRESH_LOG_DIR = "_refreshes"


def migrate_events(
    events_df: DataFrame, path: str, user_buckets: int | None = None
) -> EventTable:
    """Migrate events to a table partitioned by day, committing only if the row counts match."""
    table = EventTable.create(
        events_df.sparkSession,
        path,
        _get_lineage_fields(events_df),
        user_buckets=user_buckets,
        expected_bytes=input_bytes(events_df),
    )
    table.replace(events_df, expected_rows=events_df.count())
    return table


def write_events(
    events_df: DataFrame,
    path: str,
    extra: Iterable[StructField] = (),
    by_day: bool = False,
    user_buckets: int | None = None,
    through: Clustering | None = None,
) -> EventTable:
    """Overwrite the table at ``path`` with ``events_df``, applying ``through`` if given.

    The other options only apply when creating a new table.
    """
    spark = events_df.sparkSession
    table = EventTable.create(
        spark, path, extra, by_day, user_buckets, input_bytes(events_df)
    )
    table.replace(events_df, through=through)
    return table


def rewrite_events(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    extra: Iterable[StructField] = (),
    through: Clustering | None = None,
) -> EventTable:
    """Apply ``transform`` and then ``through`` to the source events and overwrite the target table.

    The source and target may be the same table, in which case concurrent appends are preserved.
    """
    if Folder(spark, source_path).uri != Folder(spark, target_path).uri:
        transformed_df = transform(read_events(spark, source_path))
        extra = [*_get_lineage_fields(transformed_df), *extra]
        return write_events(
            transformed_df, target_path, extra, by_day=True, through=through
        )
    table = EventTable(spark, target_path)
    snapshot = table.snapshot()
    table.replace(
        transform(snapshot.rows.drop(*FILE_COLUMNS.names)), snapshot, through=through
    )
    return table


def refresh_events(
    table: EventTable, profiles: DataFrame, since: datetime | None = None
) -> DataFrame:
    """Re-enrich events with the profiles updated after ``since``, and return those profiles.

    By default, a run resumes from the saved watermark; the first run processes all profiles.
    Events are updated atomically before the watermark is saved, so a failed run can simply be
    retried. Only the changed users' buckets are scanned, and only the files that contain their
    events are rewritten.
    """
    refresh_log = table.folder.child(_REFRESH_LOG_DIR)
    checkpoint_files = [name for name in refresh_log.names() if name.endswith(".json")]
    watermark = (
        refresh_log.read_note(checkpoint_files[-1])["handled_until"]
        if checkpoint_files
        else MIN_EPOCH_MICROS - 1
    )
    start_micros = to_micros(since) if since else watermark
    enrichment_df = profiles.select("user_id", "updated_at", *ENRICHED_COLUMNS)
    changed_profiles_df = materialize(
        enrichment_df.filter(F.col("updated_at") > timestamp_literal(start_micros))
    )
    latest_update_micros = changed_profiles_df.agg(
        F.max(F.unix_micros("updated_at"))
    ).first()[0]
    if latest_update_micros is not None:
        now_micros = to_micros(datetime.now(UTC))
        _refresh_files(table, changed_profiles_df)
        # Cap the watermark so that a future-dated update cannot make later runs skip changes.
        refresh_log.write_note(
            f"{now_micros}.json",
            {"handled_until": min(latest_update_micros, now_micros)},
        )
    return changed_profiles_df


def read_events_for_users(
    table: EventTable, snapshot: Snapshot, users_df: DataFrame
) -> DataFrame:
    """Return a snapshot's rows for the given distinct users, scanning only their buckets."""
    buckets = users_df.agg(F.collect_set(table.bucket_of(F.col("user_id")))).first()[0]
    pruned_df = snapshot.rows.filter(F.col("user_bucket").isin(buckets))
    return lookup_join(pruned_df, users_df.select("user_id"), ["user_id"], "left_semi")


def _refresh_files(table: EventTable, changed_profiles_df: DataFrame) -> None:
    snapshot = table.snapshot()
    files = (
        read_events_for_users(table, snapshot, changed_profiles_df)
        .agg(F.collect_set("data_file"))
        .first()[0]
    )
    if files:
        table.rewrite_files(
            snapshot, files, partial(refresh, changed_profiles=changed_profiles_df)
        )


def _get_lineage_fields(events_df: DataFrame) -> list[StructField]:
    return [field for field in LINEAGE if field.name in events_df.columns]
