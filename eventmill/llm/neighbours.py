"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a sample, and every vector is assigned to a leaf. Each query traverses the
tree in best-bin-first order and is scored against the vectors in the leaves it visits. The number
of leaves to search is calibrated by answering a sample of queries by brute force and widening the
search until it reaches the target recall.

Vectors are ordered by leaf and partitioned into equal-sized blocks, so a large leaf can span
several blocks. Each query is sent once to every block it needs, and hot blocks are replicated to
bound the work per task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.llm.kmeans_tree import KMeansTree
from eventmill.llm.rows import bounded_sample, join_counted
from eventmill.llm.sharing import PortableBroadcast
from eventmill.llm.texts import cumulative_offsets
from eventmill.llm.vectors import (
    get_count_and_dimension,
    is_valid_vector,
    sample_matrix,
    to_matrix,
)

SAMPLE_SIZE = 65_536
N_PROBES = 256

_MIN_SAMPLES_PER_LEAF = 8
_QUERY_BATCH_SIZE = 128
_MATCHES_SCHEMA = "query_id long, id long, score double, leaf int"
_BLOCK_SEARCH_TYPE = pa.struct(
    {"row_no": pa.int64(), "block": pa.int64(), "leaves": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class TreeLayout:
    """The k-means tree and its leaf offsets. Memory use is bounded by the sample size."""

    tree: KMeansTree
    width: int
    leaf_starts: np.ndarray
    block_rows: int

    def blocks_of(self, leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Assign each vector by hash to one of the blocks its leaf spans."""
        starts = self.leaf_starts[leaves]
        return (
            starts + hashes % (self.leaf_starts[leaves + 1] - starts)
        ) // self.block_rows

    def visit(
        self, query: np.ndarray, n_leaves: int, n_rows: int
    ) -> dict[int, list[int]]:
        """Return the leaves to search for a query, grouped by block.

        Selects the first ``n_leaves`` leaves, plus more if needed to cover ``n_rows`` vectors.
        """
        blocks = {}
        for leaf in self.tree.best_bins(query):
            start, end = self.leaf_starts[leaf : leaf + 2].tolist()
            for block in range(
                start // self.block_rows, math.ceil(end / self.block_rows)
            ):
                blocks.setdefault(block, []).append(leaf)
            n_leaves = n_leaves - 1
            n_rows = n_rows - (end - start)
            if n_leaves <= 0 and n_rows <= 0:
                break
        return blocks


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of valid vectors (``id``, ``vector``, ``leaf``) and their layout."""

    vectors: DataFrame
    layout: PortableBroadcast[TreeLayout]


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to search per query and the resulting recall against brute force."""

    n_leaves: int
    recall: float


def build_index(
    embeddings: DataFrame,
    *,
    leaf_size: int = 64,
    branching: int = 32,
    sample_size: int = SAMPLE_SIZE,
    block_rows: int = 8192,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index all valid vectors using a tree fitted on at most ``sample_size`` of them.

    Leaves hold about ``leaf_size`` vectors, or more if the sample is too small. Rows are skipped if
    the ID is null, or if the vector is null, empty, all zeros, or has a null or non-finite
    component. Shorter vectors are treated as zero-padded.
    """
    rows = _select_valid_vectors(embeddings, id_col, vector_col)
    n_rows, dim = get_count_and_dimension(rows)
    sample = (
        sample_matrix(rows, sample_size, n_rows, dim, seed) if n_rows else np.eye(1)
    )
    samples_per_leaf = max(
        leaf_size * len(sample) / max(n_rows, 1), _MIN_SAMPLES_PER_LEAF
    )
    tree = KMeansTree(sample, samples_per_leaf, branching, seed)
    broadcast_tree = PortableBroadcast(embeddings.sparkSession, tree)

    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return pa.array(broadcast_tree.value.leaves_of(to_matrix(vectors, dim)))

    vectors = materialize(
        rows.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("vector"))
    )
    leaf_sizes = np.zeros(tree.n_leaves, np.int64)
    for leaf, size in vectors.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    balanced_block_rows = (
        math.ceil(n_rows / math.ceil(n_rows / block_rows)) if n_rows else 1
    )
    layout = TreeLayout(tree, dim, cumulative_offsets(leaf_sizes), balanced_block_rows)
    return VectorIndex(vectors, PortableBroadcast(embeddings.sparkSession, layout))


def _select_valid_vectors(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    rows = embeddings.select(F.col(id_col).cast("long"), vector_col).toDF(
        "id", "vector"
    )
    return rows.filter(F.isnotnull("id") & is_valid_vector(F.col("vector")))


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    n_probes: int = N_PROBES,
    queries_per_task: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query.

    The output has ``query_id``, a one-based ``rank``, the neighbour's ID, and ``score``, the exact
    inner product. Vectors with the query's own ID are excluded; if fewer than ``k`` remain, all are
    returned. Ties are broken by ascending ID. The search is calibrated to reach ``recall`` on
    ``n_probes`` sampled queries; ``n_leaves`` and ``probe_recall`` report the calibrated leaf count
    and the measured recall.

    Queries that ``build_index`` would skip produce no rows. Query rows with the same ID are ranked
    as one query, and duplicate vectors are ranked separately. The result is empty if there are no
    vectors or no queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and the recall above 0 and at most 1")
    # Truncate to the index dimension, since extra components would only be multiplied by zero.
    queries = _select_valid_vectors(queries, id_col, vector_col).withColumn(
        "vector", F.slice("vector", 1, index.layout.value.width)
    )
    queries = materialize(queries.distinct())
    calibration = calibrate(index, queries, k, recall, n_probes)
    searches = materialize(
        _plan_block_searches(index, queries, calibration.n_leaves, k)
    )
    return _select_top_k(
        _search_blocks(index, searches, k, queries_per_task), k
    ).select(
        "query_id",
        "rank",
        F.col("id").alias(id_col),
        "score",
        F.lit(calibration.n_leaves).alias("n_leaves"),
        F.lit(calibration.recall).alias("probe_recall"),
    )


def calibrate(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, n_probes: int
) -> Calibration:
    """Find the fewest leaves needed to reach ``recall`` against brute force on sampled queries."""
    layout = index.layout.value
    probes = bounded_sample(
        queries, F.xxhash64("id"), n_probes, queries.count()
    ).toArrow()
    probe_ids = probes["id"].to_numpy()
    matrix = to_matrix(probes["vector"], layout.width)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_matches(probe_ids, matrix, None, batch, k)

    ground_truth = _select_top_k(
        index.vectors.mapInArrow(search_brute_force, _MATCHES_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return Calibration(1, 1.0)
    query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    leaf_ranks = np.zeros(len(ground_truth), np.int64)
    for query_id, query in zip(probe_ids, matrix):
        rank_by_leaf = np.argsort(list(layout.tree.best_bins(query))) + 1
        leaf_ranks[query_ids == query_id] = rank_by_leaf[leaves[query_ids == query_id]]
    recall_at = np.cumsum(np.bincount(leaf_ranks)) / len(ground_truth)
    n_leaves = int(np.argmax(recall_at >= recall))
    return Calibration(n_leaves, float(recall_at[n_leaves]))


def _plan_block_searches(
    index: VectorIndex, queries: DataFrame, n_leaves: int, k: int
) -> DataFrame:
    """Return one row per query and required ``block``, with the ``leaves`` to search in it."""
    broadcast_layout = index.layout

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch[start : start + _QUERY_BATCH_SIZE]
                searches = [
                    (row_idx, block, leaves)
                    for row_idx, query in enumerate(
                        to_matrix(chunk["vector"], broadcast_layout.value.width)
                    )
                    for block, leaves in broadcast_layout.value.visit(
                        query, n_leaves, k + 1
                    ).items()
                ]
                row_indices, *routing_cols = pa.array(
                    searches, _BLOCK_SEARCH_TYPE
                ).flatten()
                names = [*chunk.schema.names, "block", "leaves"]
                yield pa.record_batch(
                    [*chunk.take(row_indices).columns, *routing_cols], names=names
                )

    schema = queries.selectExpr(
        "*", "0L AS block", "cast(NULL AS array<int>) AS leaves"
    ).schema
    # Query rows are small but traversal is expensive, so Spark must not size these tasks by bytes.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(queries.count() // _QUERY_BATCH_SIZE + 1, parallelism)
    return queries.repartition(n_tasks).mapInArrow(route_queries, schema)


def _search_blocks(
    index: VectorIndex, searches: DataFrame, k: int, queries_per_task: int
) -> DataFrame:
    """Return the top ``k`` matches for each (query, block) pair."""
    broadcast_layout = index.layout

    def assign_blocks(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_layout.value.blocks_of(leaves.to_numpy(), hashes.to_numpy())
        )

    def search_block(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        matrix = to_matrix(queries["vector"], broadcast_layout.value.width)
        leaves = queries["leaves"].combine_chunks()
        return pa.Table.from_batches(
            _top_matches(queries["id"].to_numpy(), matrix, leaves, vectors, k)
        )

    block_counts = materialize(
        searches.groupBy("block").agg(
            F.count("*").alias("n_visits"),
            F.ceil(F.count("*") / queries_per_task).alias("n_turns"),
        )
    )
    salted_queries = join_counted(
        searches,
        block_counts,
        ["block"],
        count="n_visits",
        total=searches.count(),
        spread_by=F.hash("id"),
    ).withColumn("turn", F.pmod(F.xxhash64("id"), F.col("n_turns")))
    block = F.arrow_udf(assign_blocks, "long")("leaf", F.xxhash64("id"))
    replicated_blocks = (
        index.vectors.withColumn("block", block)
        .join(
            block_counts.selectExpr(
                "block", "explode(sequence(0L, n_turns - 1)) AS turn"
            ),
            "block",
        )
        .groupBy("block", "turn")
    )
    return (
        salted_queries.groupBy("block", "turn")
        .cogroup(replicated_blocks)
        .applyInArrow(search_block, _MATCHES_SCHEMA)
    )


def _top_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    query_leaves: pa.ListArray | None,
    candidates: pa.Table | pa.RecordBatch,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` candidates from its ``query_leaves``, or all leaves if None."""
    by_leaf = candidates.sort_by("leaf")
    ids = by_leaf["id"].to_numpy()
    leaves = by_leaf["leaf"].to_numpy()
    vectors = to_matrix(by_leaf["vector"], queries.shape[1])
    for start in range(0, max(len(queries), 1), _QUERY_BATCH_SIZE):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        if query_leaves is None:
            approx_scores = queries[chunk] @ vectors.T
        else:
            approx_scores = _compute_leaf_inner_products(
                queries[chunk], query_leaves[chunk], vectors, leaves
            )
        approx_scores[query_ids[chunk, None] == ids] = -np.inf
        rows, columns, scores = _rerank_top_k(
            queries[chunk], vectors, ids, approx_scores, k
        )
        matches = [query_ids[chunk][rows], ids[columns], scores, leaves[columns]]
        yield pa.record_batch(matches, names=["query_id", "id", "score", "leaf"])


def _compute_leaf_inner_products(
    queries: np.ndarray,
    query_leaves: pa.ListArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return inner products with the vectors in each query's leaves, and ``-inf`` elsewhere."""
    products = np.full((len(queries), len(vectors)), -np.inf)
    flat_leaves = query_leaves.flatten().to_numpy()
    query_indices = np.repeat(
        np.arange(len(queries)), query_leaves.value_lengths().to_numpy()
    )
    for leaf in np.unique(flat_leaves):
        rows = query_indices[flat_leaves == leaf]
        leaf_slice = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
        products[rows, leaf_slice] = queries[rows] @ vectors[leaf_slice].T
    return products


def _rerank_top_k(
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    approx_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and scores of each row's top ``k`` matches.

    Matrix multiplication can round identical vectors differently depending on their position.
    Candidates above or within rounding error of the k-th best score are therefore rescored one
    component at a time and ranked by the new score.
    """
    kth_score = (
        np.partition(approx_scores, -k, axis=1)[:, -k]
        if approx_scores.shape[1] > k
        else -np.inf
    )
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    rows, columns = np.nonzero(
        (approx_scores >= (kth_score - tolerance)[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(queries.T, vectors.T):
        scores += query_component[rows] * vector_component[columns]
    order = np.lexsort([ids[columns], -scores, rows])
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k], scores[top_k]


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return matches.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
