"""Input datasets and output workspaces for plans."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventmill import schemas
from eventmill.folders import Folder, work_folder
from eventmill.jobs.outputs import LoaderOutputs
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.event_table import EventTable
from eventmill.sinks.keyed_table import ProfileTable
from eventmill.sinks.topic import Topic
from eventmill.sources.buckets import TableBucket, to_inline_objects
from eventmill.sources.stored import (
    between,
    read_error_lines,
    read_events,
    read_profiles,
)
from eventmill.sources.tables import read_table, stream_table
from eventmill.streaming.runner import Schedule

TABLES = {
    "file_notifications": schemas.FILE_NOTIFICATIONS,
    "bucket_objects": schemas.BUCKET_OBJECTS,
    "json_exports": schemas.JSON_EXPORTS,
    "subscription_rows": schemas.SUBSCRIPTION_ROWS,
    "app_records": schemas.APP_RECORDS,
    "trigger_messages": schemas.TRIGGER_MESSAGES,
    "stored_events": schemas.EVENTS,
    "stored_profiles": schemas.STORED_PROFILES,
    "error_lines": schemas.ERROR_LINES,
}


class Dataset:
    """An input directory containing each table in ``TABLES`` as ``<name>.parquet`` or ``<name>``.

    A table may be plain Parquet, or the event table, profile table, topic or error log of a job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table path: ``<name>`` if it exists, otherwise ``<name>.parquet``."""
        table_dir = Folder(self.spark, f"{self.data_dir}/{name}")
        return table_dir.path if table_dir.exists() else f"{table_dir.path}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a plain Parquet table as a batch DataFrame."""
        return read_table(self.spark, self.path(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read a plain Parquet table as a streaming file source."""
        return stream_table(self.spark, self.path(name), TABLES[name])

    def feeds(self) -> tuple[DataFrame, DataFrame]:
        """Read the landed subscription rows and app records."""
        return self.read("subscription_rows"), self.read("app_records")

    def feed_streams(self) -> tuple[DataFrame, DataFrame]:
        """Read the landed subscription rows and app records as streaming DataFrames."""
        return self.stream("subscription_rows"), self.stream("app_records")

    def events(self, before: datetime | None = None) -> DataFrame:
        """Read stored events in the unified schema, optionally only those before a timestamp."""
        events_df = read_events(self.spark, self.path("stored_events"))
        return between(events_df, end=before).select(*schemas.EVENTS.names)

    def profiles(self) -> DataFrame:
        """Read the stored profiles, one row per user."""
        return read_profiles(self.spark, self.path("stored_profiles"))

    def error_lines(self) -> DataFrame:
        """Read the error log lines."""
        return read_error_lines(self.spark, self.path("error_lines"))

    def bucket(self) -> TableBucket:
        """Return the table-backed bucket of uploaded files."""
        return TableBucket(self.spark, self.path("bucket_objects"))

    def exports(self) -> DataFrame:
        """Read the large JSON exports as inline bucket objects."""
        return to_inline_objects(self.read("json_exports"))


class Workspace:
    """A new directory on the cluster's shared storage for the outputs of one run."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = work_folder(spark, label)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def events(self) -> EventTable:
        """Create the run's event table with lineage columns."""
        return EventTable.create(self.spark, self.path("events"), schemas.LINEAGE)

    def profiles(self, copy_of: DataFrame | None = None) -> ProfileTable:
        """Return the run's profile table, optionally seeded with the profiles in ``copy_of``."""
        table = ProfileTable(self.spark, self.path("profiles"))
        if copy_of is not None:
            table.upsert(copy_of)
        return table

    def topic(self) -> Topic:
        """Return the run's trigger topic."""
        return Topic(self.spark, self.path("triggers"))

    def errors(self) -> ErrorLog:
        """Return the run's error log."""
        return ErrorLog(self.spark, self.path("errors"))

    def loader_outputs(self, publish: bool = True) -> LoaderOutputs:
        """Return the run's event table, error log and, if ``publish`` is true, trigger topic."""
        return LoaderOutputs(
            self.events(), self.errors(), self.topic() if publish else None
        )

    def schedule(self) -> Schedule:
        """Return a streaming schedule that processes all available data and then stops."""
        return Schedule(self.path("progress"))
