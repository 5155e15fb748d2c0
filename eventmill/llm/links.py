"""Pairwise comparison within index buckets in bounded tiles, and clustering of linked entries.

An *entry* has its bucket keys, a ``node`` ID, the number of rows that node represents (``n_rows``),
and any columns needed for comparison. If there is a ``clique`` column, entries in the same clique
do not need to be compared with each other.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.llm.rows import join_counted
from eventmill.operators.components import connected_components, find_component_roots


@dataclass(frozen=True)
class Tile:
    """Two sub-buckets of one bucket to compare, or a sub-bucket paired with itself."""

    key: dict
    left: pa.StructArray
    right: pa.StructArray

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices where a left-by-right mask is true, once per unordered pair."""
        left, right = np.nonzero(mask)
        selector = left < right if self.left is self.right else slice(None)
        return left[selector], right[selector]


def find_skewed_buckets(
    entries: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Materialize the keys and ``n_entries`` of buckets with more than ``limit`` entries."""
    clique = _clique_or_null(entries)
    has_single_clique = F.min(clique) == F.max(clique)
    bucket_sizes = entries.groupBy(*keys).agg(
        F.count("*").alias("n_entries"),
        F.when(has_single_clique, F.min(clique)).alias("sole_clique"),
        F.when(has_single_clique, F.count(clique)).otherwise(0).alias("n_members"),
    )
    return materialize(bucket_sizes.filter(F.col("n_entries") > limit))


def split_skewed_buckets(
    entries: DataFrame,
    skewed_buckets: DataFrame,
    keys: Sequence[str],
    limit: int,
    total: int,
) -> DataFrame:
    """Split skewed buckets into sub-buckets of about ``limit`` entries.

    ``total`` is an upper bound on the number of entries. Each entry is assigned to sub-bucket
    ``own`` and must be compared with the first ``n_partners`` sub-buckets. Clique members go in the
    last sub-buckets, so they are only compared with the bucket's other entries.
    """
    joined = join_counted(
        entries,
        skewed_buckets,
        keys,
        count="n_entries",
        total=total,
        spread_by=F.xxhash64("node"),
        how="left",
    )
    n_clique_splits = F.coalesce(F.ceil(F.col("n_members") / limit), F.lit(0))
    n_other_splits = F.greatest(
        F.ceil((F.col("n_entries") - F.col("n_members")) / limit), F.lit(1)
    )
    is_member = _clique_or_null(entries) == F.col("sole_clique")
    salt = F.xxhash64("node", *keys)
    sub_bucket = F.when(
        is_member, n_other_splits + F.pmod(salt, n_clique_splits)
    ).otherwise(F.pmod(salt, n_other_splits))
    n_partners = F.when(is_member, n_other_splits).otherwise(
        n_other_splits + n_clique_splits
    )
    return joined.select(
        *entries.columns, sub_bucket.alias("own"), n_partners.alias("n_partners")
    )


def _clique_or_null(entries: DataFrame) -> Column:
    return F.col("clique") if "clique" in entries.columns else F.lit(None).cast("int")


def link_in_tiles(
    entries: DataFrame,
    keys: Sequence[str],
    compare: Callable[[Tile], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return ``(key, node, other, n_links)`` for each entry that ``compare`` links within a tile.

    ``entries`` is the output of ``split_skewed_buckets``. Each pair of sub-buckets to compare gets
    its own tile, which spreads a skewed bucket across many tasks without missing any pair.

    Matching pairs are aggregated within each tile. A tile emits a spanning forest (edges from
    ``node`` to ``other``) and the number of rows linked to each node, so it outputs at most one row
    per entry.
    """
    payload_cols = [
        name for name in entries.columns if name not in (*keys, "own", "n_partners")
    ]
    tiles = (
        entries.select(
            F.struct(*keys).alias("key"),
            F.struct(*payload_cols).alias("entry"),
            "own",
            F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1)).alias("partner"),
        )
        .withColumns(
            {"low": F.least("own", "partner"), "high": F.greatest("own", "partner")}
        )
        # Repartition first: collect_list does not benefit from map-side partial aggregation.
        .repartition("key", "low", "high")
        .groupBy("key", "low", "high")
        .agg(
            F.expr("collect_list(entry) FILTER (WHERE own = low) AS left"),
            F.expr("collect_list(entry) FILTER (WHERE own > low) AS right"),
        )
        .filter("if(low = high, size(left) > 1, size(left) > 0 AND size(right) > 0)")
        .select("key", "left", "right")
    )

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for i, key in enumerate(batch["key"].to_pylist()):
                left = batch["left"][i].values
                right = batch["right"][i].values
                tile = Tile(key, left, right if len(right) else left)
                pairs = compare(tile)
                if len(pairs[0]):
                    summary = _summarize_links(tile, *pairs)
                    results.append((np.full(len(summary[0]), i), *summary))
            if results:
                tile_indices, *columns = [
                    np.concatenate(chunks) for chunks in zip(*results)
                ]
                yield pa.record_batch(
                    [batch["key"].take(tile_indices), *columns], names=schema.names
                )

    schema = tiles.selectExpr(
        "key", "0L AS node", "0L AS other", "0L AS n_links"
    ).schema
    return tiles.mapInArrow(link_batches, schema)


def _summarize_links(
    tile: Tile, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    sides = [tile.left] if tile.left is tile.right else [tile.left, tile.right]
    nodes, n_rows = (
        np.concatenate([side.field(name) for side in sides])
        for name in ("node", "n_rows")
    )
    right = right + (len(nodes) - len(tile.right))
    n_links = np.bincount(left, n_rows[right], len(nodes))
    n_links += np.bincount(right, n_rows[left], len(nodes))
    linked = np.flatnonzero(n_links)
    roots = find_component_roots(len(nodes), left, right)
    return nodes[linked], nodes[roots[linked]], n_links[linked].astype(np.int64)


def with_component_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` per connected component, to materialized ``nodes``."""
    components = connected_components(edges.select("node", "other"))
    representatives = (
        components.join(nodes.select("node", "first"), "node")
        .groupBy("component")
        .agg(F.min("first").alias("leader"), F.count("*").alias("n_nodes"))
    )
    assignments = join_counted(
        components,
        materialize(representatives),
        ["component"],
        count="n_nodes",
        total=components.count(),
        spread_by=F.xxhash64("node"),
    )
    joined = nodes.join(assignments.select("node", "leader"), "node", "left")
    return joined.withColumn("leader", F.coalesce("leader", "first"))
