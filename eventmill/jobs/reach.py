"""Maintain the daily sketches used to estimate reach without rescanning the events."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, DateType

from eventmill.analytics.sketches import build_daily_reach_sketches
from eventmill.functions.times import DAY, to_micros
from eventmill.schemas import BIGINT, TEXT, columns
from eventmill.sinks.keyed_table import KeyedTable
from eventmill.sources.stored import between


def daily_reach_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of row counts and distinct-user sketches per event name and UTC day."""
    schema = columns(event_name=TEXT, day=DateType(), n_rows=BIGINT, users=BinaryType())
    return KeyedTable(spark, path, schema, ["event_name", "day"])


def store_daily_reach(
    events: DataFrame, table: KeyedTable, since: datetime | None = None
) -> None:
    """Recompute and upsert sketches for all days, or from the start of the UTC day of ``since``."""
    if since:
        events = between(events, since - timedelta(microseconds=to_micros(since) % DAY))
    table.upsert(build_daily_reach_sketches(events))
