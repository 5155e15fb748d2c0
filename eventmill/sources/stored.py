"""Readers for events, profiles and error lines written by eventmill or by external systems."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.folders import work_folder
from eventmill.functions.times import timestamp_literal, to_micros, utc_day
from eventmill.operators.profiles import deduplicate_profiles
from eventmill.schemas import ERROR_LINES, EVENTS, STORED_PROFILES
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.event_table import EventTable
from eventmill.sinks.keyed_table import ProfileTable
from eventmill.sources.tables import is_parquet_path, read_table


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events from an event table or from plain Parquet with the same columns."""
    if EventTable.exists(spark, path):
        return EventTable(spark, path).read()
    return read_table(spark, path, EVENTS)


def between(
    events: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Filter ``read_events`` output to ``[start, end)``, pruning date partitions if present."""
    has_event_date = "event_date" in events.columns
    if start:
        min_ts = timestamp_literal(to_micros(start))
        events = events.filter(F.col("event_ts") >= min_ts)
        events = (
            events.filter(F.col("event_date") >= utc_day(min_ts))
            if has_event_date
            else events
        )
    if end:
        max_ts = timestamp_literal(to_micros(end) - 1)
        events = events.filter(F.col("event_ts") <= max_ts)
        events = (
            events.filter(F.col("event_date") <= utc_day(max_ts))
            if has_event_date
            else events
        )
    return events


def read_user_events(spark: SparkSession, path: str, user_id: str) -> DataFrame:
    """Like ``read_events``, for one user. The id is pushed down to the scan as a literal."""
    if EventTable.exists(spark, path):
        return EventTable(spark, path).lookup(user_id)
    return read_table(spark, path, EVENTS).filter(F.col("user_id") == user_id)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read a profile table, or plain Parquet deduplicated to the first insert per user."""
    table = ProfileTable(spark, path)
    if table.history.all():
        return table.read()
    return deduplicate_profiles(read_table(spark, path, STORED_PROFILES))


def open_profile_table(spark: SparkSession, path: str) -> ProfileTable:
    """Open a profile table. Plain Parquet is first deduplicated into one in the shared folder."""
    table = ProfileTable(spark, path)
    if table.history.holds_other_data() or not table.history.folder.exists():
        table = ProfileTable(spark, work_folder(spark, "profiles"))
        table.replace(read_profiles(spark, path))
    return table


def read_error_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from an error log's text files, or a table if the path ends in ``.parquet``."""
    if is_parquet_path(path):
        return read_table(spark, path, ERROR_LINES)
    return ErrorLog(spark, path).lines()
