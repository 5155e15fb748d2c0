"""Helpers for row packing, hash range partitioning, sampling and salted joins on skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.sizes import shuffle_partitions

ROW_COL = "row"
ROWS_PER_RANGE = 2048

_PARTS_PER_TASK = 4
_RANGES_PER_TASK = 16


def pack_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into the struct ``ROW_COL`` to avoid name collisions with ``extra_cols``."""
    return rows.select(
        F.struct("*").alias(ROW_COL),
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def unpack_rows(packed: DataFrame, **result_cols: Column) -> DataFrame:
    """Reverse ``pack_rows`` and add ``result_cols``, replacing columns of the same name."""
    row = F.col(ROW_COL)
    for name, column in result_cols.items():
        row = row.withField(f"`{name}`", column)
    return packed.select(row.alias(ROW_COL)).select(f"{ROW_COL}.*")


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to [0, 1), preserving order."""
    return (F.shiftright(hash_value, 12) + 2**51) / 2.0**52


def range_index(rows: DataFrame, fraction: Column) -> Column:
    """Return the equal-width range index of a value uniformly distributed between 0 and 1.

    Unlike the sampled bounds of ``repartitionByRange``, these bounds are deterministic across
    task retries. There are several ranges per shuffle partition.
    """
    return F.floor(
        fraction * (_RANGES_PER_TASK * shuffle_partitions(rows.sparkSession))
    )


def repartition_by_hash_range(
    rows: DataFrame, row_hash: Column, n_rows: int
) -> DataFrame:
    """Repartition into equal intervals of ``row_hash``, subdivided into ranges (``dealt_range``).

    A range holds up to about ``ROWS_PER_RANGE`` of the ``n_rows`` rows, regardless of the partition
    count. Windows, aggregations and joins on ``dealt_range`` need no further shuffle.
    """
    return repartition_by_assigned_range(assign_hash_ranges(rows, row_hash, n_rows))


def assign_hash_ranges(rows: DataFrame, row_hash: Column, n_rows: int) -> DataFrame:
    """Add the ``dealt_range`` column used by ``repartition_by_hash_range``, without shuffling."""
    n_partitions = shuffle_partitions(rows.sparkSession)
    n_local_ranges = max(
        math.ceil(n_rows / (n_partitions * ROWS_PER_RANGE)), _RANGES_PER_TASK
    )
    global_idx = F.floor(
        hash_to_unit_interval(row_hash) * (n_partitions * n_local_ranges)
    )
    partition_id = F.floor(global_idx / n_local_ranges)
    local_idx = global_idx % n_local_ranges
    return rows.withColumn(
        "dealt_range", (local_idx * n_partitions + partition_id).cast("int")
    )


def repartition_by_assigned_range(rows: DataFrame) -> DataFrame:
    """Repartition rows by their existing ``dealt_range`` column."""
    return rows.repartitionById(shuffle_partitions(rows.sparkSession), "dealt_range")


def range_sort_keys(rows: DataFrame) -> list[Column]:
    """Return keys that sort ``dealt_range`` in ascending hash order: partition, then range id."""
    range_id = F.col("dealt_range")
    return [range_id % shuffle_partitions(rows.sparkSession), range_id]


def bounded_sample(
    rows: DataFrame, row_hash: Column, size: int, n_rows: int
) -> DataFrame:
    """Sample the ``size`` rows with the lowest ``row_hash`` out of ``n_rows``, in hash order.

    Rows are prefiltered to likely candidates, so the data moved does not grow with the task count.
    """
    is_candidate = hash_to_unit_interval(row_hash) * n_rows < 1.25 * size + 64
    return rows.filter(is_candidate).orderBy(row_hash).limit(size)


def join_counted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    count: str,
    total: int,
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a table with one row per join key, salting skewed keys.

    ``count`` names the column of ``table`` that holds each key's number of matching rows. A key
    with more than a quarter of a partition's average share of the ``total`` rows is salted into
    buckets of that size by the hash ``spread_by``. These hot keys are safe to broadcast: the
    counts sum to at most ``total``, so there are fewer than four per shuffle partition.
    """
    rows_per_salt = max(
        total / (_PARTS_PER_TASK * shuffle_partitions(rows.sparkSession)), 1
    )
    n_salts = F.greatest(F.ceil(F.col(count) / rows_per_salt), F.lit(1))
    hot_keys = table.filter(F.col(count) > rows_per_salt).select(
        *keys, n_salts.alias("_n_parts")
    )
    salted = rows.join(F.broadcast(hot_keys), list(keys), "left").withColumn(
        "_salt", F.pmod(spread_by, F.coalesce("_n_parts", F.lit(1)))
    )
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.drop("_n_parts").join(replicated, [*keys, "_salt"], how).drop("_salt")
