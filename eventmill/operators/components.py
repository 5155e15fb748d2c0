"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.operators.skew import lookup_join

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected edge list ``(node, other)``.

    ``component`` is one of the component's nodes. An edge with a null endpoint only adds a node.

    Each iteration repartitions the edges evenly, about ``edges_per_task`` per task, and merges each
    node into the lowest-hash node it is connected to within any partition. This shrinks both chains
    and stars by at least a constant factor, so iterations are few and progressively cheaper
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    contractions = []
    while True:
        edges = materialize(_to_undirected(edges))
        n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        contractions.append(
            materialize(
                _contract_nodes(edges.repartition(n_tasks), seed=len(contractions))
            )
        )
        if contractions[-1].filter("is_disputed").isEmpty():
            break
        for endpoint in ("node", "other"):
            edges = _relabel(edges, endpoint, contractions[-1])
        edges = edges.filter("node <> other")
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "component", labels))
    return labels.select("node", "component")


def _to_undirected(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(node, other) node", "greatest(node, other) other"
    )
    return canonical_edges.filter("node IS NOT NULL").distinct()


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-rank root, flagging nodes whose roots differ by partition."""
    ranks = {
        f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "other")
    }
    ranked = edges.withColumns(ranks)
    schema = ranked.selectExpr("node", "other AS root", "other_rank AS rank").schema
    return (
        ranked.mapInArrow(_find_partition_roots, schema)
        .groupBy("node")
        .agg(
            F.min_by("root", "rank").alias("component"),
            (F.min("root") != F.max("root")).alias("is_disputed"),
        )
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labels = labels.selectExpr(f"node AS {column}", "component AS _label")
    labelled = lookup_join(df, labels, [column])
    return labelled.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node 0, 1, ... of an in-memory graph to the lowest node in its component."""
    root = np.arange(n_nodes)
    while (needs_merge := root[left] != root[right]).any():
        left = root[left[needs_merge]]
        right = root[right[needs_merge]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[col] for col in ("node", "other") for batch in batches]
    )
    ranks = np.concatenate(
        [batch[col] for col in ("node_rank", "other_rank") for batch in batches]
    )
    # Dictionary-encode in rank order so that a lower index means a lower rank.
    rank_order = np.argsort(ranks)
    nodes = endpoints.take(rank_order).dictionary_encode()
    node_indices = np.empty(len(endpoints), np.int32)
    node_indices[rank_order] = nodes.indices.to_numpy()
    node_ranks = np.empty(len(nodes.dictionary), np.int64)
    node_ranks[node_indices] = ranks
    root = find_component_roots(len(node_ranks), *np.split(node_indices, 2))
    yield pa.record_batch(
        {
            "node": nodes.dictionary,
            "root": nodes.dictionary.take(root),
            "rank": node_ranks[root],
        }
    )
