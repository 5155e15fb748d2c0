"""Batch and streaming readers for Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from eventmill.folders import Folder
from eventmill.sizes import MIB

_BATCH_BYTES_PER_CORE = 256 * MIB


def is_parquet_path(path: str) -> bool:
    """Check for the ``.parquet`` suffix that distinguishes a table from a folder of raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or all Parquet files under an optionally partitioned folder."""
    reader = spark.read.schema(schema)
    if _is_partitioned(spark, path):
        return reader.parquet(path).select(*schema.names)
    return reader.option("recursiveFileLookup", True).parquet(path)


def stream_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like ``read_table``, but stream both existing and new files."""
    reader = build_stream_reader(spark, schema)
    if _is_partitioned(spark, path):
        return reader.parquet(path).select(*schema.names)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.option("recursiveFileLookup", True).parquet(
        f"{parent}{slash}{{{name}}}"
    )


def build_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Build a reader with bounded micro-batches, so a restart need not replay the whole backlog."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=spark.sparkContext.defaultParallelism
        * _BATCH_BYTES_PER_CORE,
        # By default, new files with a modification time over a week old would be skipped.
        maxFileAge="36500d",
    )


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    """Check for Hive-style partitions, whose columns a recursive lookup would leave null."""
    return any("=" in name for name in Folder(spark, path).names())
