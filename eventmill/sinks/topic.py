"""File-based trigger topic: a directory that publishers append to and subscribers stream from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.folders import Folder
from eventmill.functions.encoding import to_base64
from eventmill.schemas import TRIGGER_MESSAGES
from eventmill.sinks.versions import append_batch
from eventmill.sources.tables import read_table, stream_table


class Topic:
    """Parquet-backed topic. Each message has an ID, publish time, base64 ``data`` and ``origin``."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self.folder.make()

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Publish ``message`` text with its ``origin``. No-op if ``label`` is already committed."""
        envelopes_df = messages_df.select(
            F.xxhash64("origin").alias("message_id"),
            F.current_timestamp().alias("publish_time"),
            to_base64(F.col("message")).alias("data"),
            "origin",
        )
        append_batch(self.folder, label, envelopes_df.write.parquet)

    def read(self) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return read_table(self.folder.spark, self.folder.path, TRIGGER_MESSAGES)

    def subscribe(self) -> DataFrame:
        """Return a streaming DataFrame of existing and future messages."""
        return stream_table(self.folder.spark, self.folder.path, TRIGGER_MESSAGES)
