"""Register the stored tables as temporary views for Spark SQL."""

from pyspark.sql import DataFrame, SparkSession

from eventmill.folders import Folder
from eventmill.sinks.event_table import EventTable
from eventmill.sinks.keyed_table import ProfileTable

_CATALOG_FILE = "tables.json"
_TABLE_CLASSES = {"unified_events": EventTable, "profiles": ProfileTable}


class Warehouse:
    """A file-based catalog for ``unified_events`` and ``profiles`` that needs no metastore.

    The views read directly from the tables that the jobs write and preserve their column types
    and comments. Filters, such as on ``event_date``, are pushed down to the file scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def name_tables(self, events: EventTable, profiles: ProfileTable) -> None:
        """Register the tables in this session and persist their paths for later sessions."""
        paths = dict(
            zip(
                _TABLE_CLASSES,
                (table.history.folder.uri for table in (events, profiles)),
            )
        )
        if self.folder.read_note(_CATALOG_FILE) != paths:
            self.folder.write_note(_CATALOG_FILE, paths)
        self.attach()

    def attach(self) -> None:
        """Create or replace a temporary view over the current snapshot of each table."""
        paths = self.folder.read_note(_CATALOG_FILE)
        if paths is None:
            raise FileNotFoundError(f"no tables have been named in {self.folder.path}")
        for name, table_cls in _TABLE_CLASSES.items():
            table = table_cls(self.spark, paths[name])
            df = table.read()
            cols_with_metadata = {
                field.name: df[field.name].alias(field.name, metadata=field.metadata)
                for field in table.schema
            }
            view = df.select(
                *[cols_with_metadata.get(column, column) for column in df.columns]
            )
            view.createOrReplaceTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Refresh both views and run a SQL statement."""
        self.attach()
        return self.spark.sql(statement)
