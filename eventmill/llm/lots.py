"""Seeded hash-based shuffling that avoids skew from duplicate or null keys."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.llm.rows import (
    join_counted,
    pack_rows,
    range_index,
    hash_to_unit_interval,
)
from eventmill.operators.ordered import SlicedWindow, running_count


def assign_shuffle_keys(
    docs: DataFrame,
    seed: int,
    key_cols: Sequence[str],
    source_col: str,
    text_col: str,
    **extra_cols: Column,
) -> DataFrame:
    """Pack rows and add ``source``, shuffle key ``lot``, ``lot_range`` and tiebreaker ``tie``.

    The shuffle key is a hash of the seed and the row's key. Rows that share a key, including null,
    are numbered in order of source and text hash, then rehashed with that number. This keeps the
    ranges balanced and the shuffle keys independent of input order and partitioning.

    Unique keys only cost one count aggregation over their hashes. Only rows with duplicate keys are
    materialized.
    """
    rows = pack_rows(
        docs,
        source=F.struct(F.col(source_col).alias("name")),
        lot=F.xxhash64(F.lit(seed), *key_cols),
        tie=F.xxhash64(text_col),
        **extra_cols,
    )
    collisions = materialize(
        rows.groupBy("lot").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    if n_colliding := collisions.agg(F.sum("n_rows")).first()[0]:
        rows = _rehash_collisions(rows, collisions, n_colliding)
    return rows.withColumn(
        "lot_range", range_index(rows, hash_to_unit_interval(F.col("lot")))
    )


def _rehash_collisions(
    rows: DataFrame, collisions: DataFrame, n_colliding: int
) -> DataFrame:
    """Assign distinct shuffle keys to the ``n_colliding`` rows whose key is in ``collisions``."""
    join = partial(
        join_counted,
        count="n_rows",
        total=n_colliding,
        spread_by=F.spark_partition_id(),
    )
    unique_rows, colliding_rows = (
        join(rows, collisions, ["lot"], how=how) for how in ("left_anti", "left_semi")
    )
    # Materialize the row IDs so they distinguish identical rows consistently across task retries.
    colliding_rows = materialize(
        colliding_rows.withColumn("row_id", F.monotonically_increasing_id())
    )
    order_cols = ["source", "tie", "row_id"]
    numbered = SlicedWindow(["lot"], order_cols).apply(
        colliding_rows.select("lot", *order_cols), number=running_count(F.lit(1))
    )
    new_keys = numbered.select("row_id", F.xxhash64("lot", "number").alias("lot"))
    return unique_rows.unionByName(
        colliding_rows.drop("lot").join(new_keys, "row_id").drop("row_id")
    )
