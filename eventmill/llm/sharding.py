"""Stratified sharding that preserves the corpus's source mixture by proportional interleaving.

Each source is shuffled by a seeded hash. Its ``i``-th of ``n`` rows gets the fractional rank
``(i + phase) / n``, and all rows are ordered by that rank. This spreads every source evenly over
the global order, so any contiguous range, and hence every shard, has the same mixture.
The phase is a hash of the source, which breaks ties between sources of equal size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.llm.lots import assign_shuffle_keys
from eventmill.llm.rows import (
    assign_hash_ranges,
    repartition_by_hash_range,
    repartition_by_assigned_range,
    range_index,
    range_sort_keys,
    hash_to_unit_interval,
    unpack_rows,
)
from eventmill.sizes import shuffle_partitions


def interleave_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    Shard sizes differ by at most one row. The result depends on keys, sources and the seed, not on
    input order or partitioning. A null source is treated as a separate source. With fewer rows
    than shards, some shards are empty.

    Rows with duplicate or null ``key_cols`` each get a slot and are distributed like any others,
    but must be materialized and numbered first. A unique key, such as id and epoch, avoids this.

    Positions are computed from counts alone and joined to the rows as arrays of bounded length;
    the rows themselves are shuffled once.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = assign_shuffle_keys(docs, seed, key_cols, source_col, text_col)
    row_hash = F.col("lot")
    n_rows = max(docs.count(), 1)
    ranked = _compute_fractional_ranks(assign_hash_ranges(rows, row_hash, n_rows), seed)
    # Collect each range's positions in the order its rows will be sorted: within a source,
    # positions increase with the row hash.
    sorted_positions = F.sort_array(F.collect_list(F.struct("source", "position")))
    by_range = repartition_by_assigned_range(_with_global_position(ranked)).groupBy(
        "dealt_range"
    )
    range_window = Window.partitionBy("dealt_range").orderBy("source", "lot", "tie")
    # Rows with nearby hashes get nearby positions, so each partition spans only a few shards.
    sharded = (
        repartition_by_hash_range(rows, row_hash, n_rows)
        .withColumn("row_no", F.row_number().over(range_window))
        .join(
            by_range.agg(sorted_positions["position"].alias("positions")), "dealt_range"
        )
        .withColumn("position", F.element_at("positions", F.col("row_no")))
        .withColumn("shard", F.expr(f"position * {n_shards} div {n_rows}"))
    )
    shard_offset = F.expr(f"(shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    return unpack_rows(
        sharded, shard=F.col("shard").cast("int"), slot=F.col("position") - shard_offset
    )


def _compute_fractional_ranks(rows: DataFrame, seed: int) -> DataFrame:
    """Return each source's fractional ranks (``fraction``) and the ``dealt_range`` they fall in.

    A source's rows within a range have consecutive ranks, so only counts are needed. The ranks are
    then expanded in each range's partition, so large sources do not cause skew.
    """
    source_window = Window.partitionBy("source").orderBy(*range_sort_keys(rows))
    range_counts = materialize(
        rows.groupBy("source", "dealt_range")
        .agg(F.count("*").alias("n"))
        .select(
            "source",
            "dealt_range",
            "n",
            (F.sum("n").over(source_window) - F.col("n")).alias("n_before"),
            F.sum("n").over(Window.partitionBy("source")).alias("n_source"),
        )
    )
    ranks = F.sequence("n_before", F.col("n_before") + F.col("n") - 1)
    phase = hash_to_unit_interval(F.xxhash64(F.lit(seed), "source"))
    fraction = (F.col("rank") + phase) / F.col("n_source")
    ranked = repartition_by_assigned_range(range_counts).withColumn(
        "rank", F.explode(ranks)
    )
    return ranked.select("source", "dealt_range", fraction.alias("fraction"))


def _with_global_position(ranked: DataFrame) -> DataFrame:
    """Add ``position``, the zero-based global row index in fractional rank order."""
    ranked = ranked.withColumn(
        "stretch", range_index(ranked, F.col("fraction")).cast("int")
    )
    # One row per range, with a fixed number of ranges per shuffle partition.
    range_offsets = (
        ranked.groupBy("stretch")
        .count()
        .selectExpr("stretch", "sum(count) OVER (ORDER BY stretch) - count AS n_before")
    )
    range_window = Window.partitionBy("stretch").orderBy("fraction", "source")
    # These rows compress so well that coalescing by size would give each task too many to sort.
    repartitioned = ranked.repartitionById(
        shuffle_partitions(ranked.sparkSession), "stretch"
    )
    return repartitioned.join(F.broadcast(range_offsets), "stretch").withColumn(
        "position", F.col("n_before") + F.row_number().over(range_window) - 1
    )


def write_shards(
    sharded: DataFrame, path: str, rows_per_part: int | None = None
) -> DataFrame:
    """Write the output of ``interleave_shards`` to a new directory and read it back.

    Each shard is a ``shard=N`` subdirectory of Parquet files sorted by slot. For readers that
    cannot merge files, ``rows_per_part`` groups consecutive slots into one file per subdirectory
    (``part=0``, ``part=1`` and so on), at the cost of an extra shuffle.
    """
    partition_cols = ["shard"]
    df = sharded
    if rows_per_part is not None:
        partition_cols.append("part")
        df = df.withColumn("part", F.expr(f"slot div {rows_per_part}")).repartition(
            *partition_cols
        )
    writer = df.sortWithinPartitions(*partition_cols, "slot").write
    writer.parquet(path, partitionBy=partition_cols, compression="zstd")
    return sharded.sparkSession.read.schema(df.schema).parquet(path)
