"""Batch commands that load files and landed rows, or split export files."""

from pyspark.sql import DataFrame, SparkSession

from eventmill.jobs import bulk_load, exports, landed
from eventmill.jobs.outputs import LoaderOutputs
from eventmill.operators.pieces import DEFAULT_BUDGET_BYTES
from eventmill.schemas import APP_RECORDS, JSON_EXPORTS, LINEAGE, SUBSCRIPTION_ROWS
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.event_table import EventTable
from eventmill.sources.buckets import FolderBucket, to_inline_objects, open_bucket
from eventmill.sources.stored import read_error_lines
from eventmill.sources.tables import is_parquet_path, read_table


def load_csv(
    spark: SparkSession,
    bucket: str,
    events: str,
    errors: str,
    topic: str | None = None,
    zone: str = "UTC",
    label: str | None = None,
) -> None:
    """Load all CSV files in a bucket, publishing profile changes if a topic is given."""
    outputs = LoaderOutputs.at(spark, events, errors, topic)
    bulk_load.load_csv_files(open_bucket(spark, bucket), outputs, zone, label)


def load_zip(
    spark: SparkSession,
    bucket: str,
    events: str,
    errors: str,
    topic: str | None = None,
    strict: bool = False,
    label: str | None = None,
) -> None:
    """Load all ZIP archives in a bucket, publishing profile changes if a topic is given."""
    load = bulk_load.load_archives_strictly if strict else bulk_load.load_archives
    load(
        open_bucket(spark, bucket),
        LoaderOutputs.at(spark, events, errors, topic),
        label,
    )


def load_rows(
    spark: SparkSession,
    rows: str,
    events: str,
    errors: str,
    zone: str = "UTC",
    label: str | None = None,
) -> None:
    """Load landed subscription rows."""
    subscription_rows = read_table(spark, rows, SUBSCRIPTION_ROWS)
    event_table = EventTable.create(spark, events, LINEAGE)
    error_log = ErrorLog(spark, errors)
    landed.load_subscription_rows(
        subscription_rows, event_table, error_log, zone, label
    )


def backfill(
    spark: SparkSession,
    rows: str,
    records: str,
    events: str,
    errors: str,
    label: str | None = None,
) -> None:
    """Backfill landed events that are missing from the event table."""
    subscription_rows = read_table(spark, rows, SUBSCRIPTION_ROWS)
    app_records = read_table(spark, records, APP_RECORDS)
    landed.backfill(
        subscription_rows,
        app_records,
        EventTable(spark, events),
        ErrorLog(spark, errors),
        label,
    )


def replay_errors(
    spark: SparkSession,
    source: str,
    events: str,
    errors: str,
    topic: str | None = None,
    zone: str = "UTC",
    label: str | None = None,
) -> None:
    """Replay an error log with lenient date parsing, logging the rows that still fail."""
    outputs = LoaderOutputs.at(spark, events, errors, topic)
    landed.replay_errors(read_error_lines(spark, source), outputs, zone, label)


def extract_prefix(
    spark: SparkSession,
    source: str,
    output: str,
    errors: str,
    size: int = DEFAULT_BUDGET_BYTES,
) -> None:
    """Extract the leading complete records of each JSON array file, up to a size limit."""
    exports.extract_prefixes(
        _list_export_files(spark, source), output, ErrorLog(spark, errors), [size]
    )


def split_exports(
    spark: SparkSession,
    source: str,
    output: str,
    errors: str,
    size: int = DEFAULT_BUDGET_BYTES,
) -> None:
    """Split JSON array files into valid arrays of roughly the target size."""
    exports.split_arrays(
        _list_export_files(spark, source), output, ErrorLog(spark, errors), [size]
    )


def _list_export_files(spark: SparkSession, path: str) -> DataFrame:
    if is_parquet_path(path):
        return to_inline_objects(read_table(spark, path, JSON_EXPORTS))
    return FolderBucket(spark, path).objects()
