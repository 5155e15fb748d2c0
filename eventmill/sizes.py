"""Helpers for estimating input size and choosing parallelism. None triggers a Spark job."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

MIB = 1 << 20

# Compressed feeds expand about 20x as text, and parsing that text is the main cost.
_MIN_TASK_BYTES = MIB // 8
_TASK_BYTES = 32 * MIB
_MAX_TASKS_PER_CORE = 4
# Spark's minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * MIB
# Shuffle data is row-based and lightly compressed, so it is several times larger than Parquet.
_SHUFFLE_EXPANSION_FACTOR = 4
# Sentinel that Spark reports when an input's size is unknown.
_UNKNOWN_BYTES = 2**63 - 1


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the total input fits the broadcast threshold, making key skew harmless."""
    return input_bytes(df) <= _broadcast_threshold(df.sparkSession)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate qualifies ``df`` for a broadcast join."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= _broadcast_threshold(df.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame, n_bytes: int | None = None) -> int:
    """Return a size-based task count for reading the files listed in ``df``, at least one per core.

    If ``df`` is not derived from those files, pass their total size as ``n_bytes``.
    """
    total_bytes = input_bytes(df) if n_bytes is None else n_bytes
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    max_tasks = max(shuffle_partitions(df.sparkSession), _MAX_TASKS_PER_CORE * n_cores)
    return max(min(total_bytes // _TASK_BYTES, max_tasks), n_cores)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input before parsing if its scan would leave cores idle.

    Streaming inputs and inputs with at least one split per core are not shuffled.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    total_bytes = input_bytes(df)
    n_tasks = min(n_cores, math.ceil(total_bytes / _MIN_TASK_BYTES))
    if total_bytes >= n_cores * _MIN_SPLIT_BYTES or n_tasks <= max(
        1, len(df.inputFiles())
    ):
        return df
    return df.repartition(n_tasks)


def repartition_by_range(
    df: DataFrame, keys: Sequence[str | Column], n_bytes: int
) -> DataFrame:
    """Range-partition ``df`` (``n_bytes`` on disk), targeting Spark's advisory partition size.

    Adaptive query execution coalesces small range partitions but cannot split large ones, so a
    large input gets more partitions than ``spark.sql.shuffle.partitions``.
    """
    n_partitions = math.ceil(
        n_bytes * _SHUFFLE_EXPANSION_FACTOR / _advisory_partition_bytes(df.sparkSession)
    )
    if n_bytes >= _UNKNOWN_BYTES or n_partitions <= shuffle_partitions(df.sparkSession):
        return df.repartitionByRange(*keys)
    return df.repartitionByRange(n_partitions, *keys)


def _advisory_partition_bytes(spark: SparkSession) -> int:
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
