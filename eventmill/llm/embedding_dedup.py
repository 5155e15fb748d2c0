"""Embedding deduplication: retrieve candidates by learned binary codes, verify by exact cosine."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.llm.binary_codes import HammingIndex, fit_hamming_index
from eventmill.llm.cliques import Cliques
from eventmill.llm.links import (
    Tile,
    find_skewed_buckets,
    link_in_tiles,
    with_component_representatives,
    split_skewed_buckets,
)
from eventmill.llm.rows import bounded_sample, join_counted
from eventmill.llm.sharing import PortableBroadcast
from eventmill.llm.texts import from_layout, layout
from eventmill.llm.vectors import (
    get_count_and_dimension,
    is_valid_vector,
    sample_matrix,
    to_matrix,
    normalize_rows,
)

MIN_COSINE = 0.9
SAMPLE_SIZE = 4096

_BUCKET_KEYS = ("table_no", "substring")
# A bucket is treated as skewed and split at this multiple of the target bucket size.
_SKEW_FACTOR = 2


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.99,
    sample_size: int = SAMPLE_SIZE,
    bucket_size: int = 256,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if the index retrieves the pair and their double-precision cosine similarity
    is at least ``min_cosine``. ``n_links`` counts direct links, ``component_id`` is the smallest id
    in the connected component, and ``kept`` marks the component's representative.

    The codes are learned from at most ``sample_size`` vectors, and every vector is indexed. The key
    length targets about ``bucket_size`` vectors per bucket, and the number of hash tables targets
    ``recall`` for pairs exactly at the threshold. Recall is higher for more similar pairs, and
    exact duplicates are always found. ``estimate_link_recall`` checks a result against brute force.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Shorter vectors are zero-padded. Duplicate rows link to each other. ``component_id`` is null
    only if all ids in the component are null. Empty input produces empty output.
    """
    if not 0 < min_cosine <= 1 or not 0 < recall <= 1:
        raise ValueError("the cosine and the recall must be above 0 and at most 1")
    digest = F.expr("struct(xxhash64(vector) AS high, xxhash64(1, vector) AS low)")
    df = (
        embeddings.select(id_col, vector_col)
        .toDF("id", "vector")
        .withColumn("digest", digest)
    )
    valid_df = df.filter(is_valid_vector(F.col("vector")))
    # Collapse exact duplicates into one node so that they add no comparisons.
    nodes = materialize(
        valid_df.groupBy("digest", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    n_nodes, dim = get_count_and_dimension(nodes)
    sample = (
        sample_matrix(nodes, sample_size, n_nodes, dim, seed) if n_nodes else np.eye(1)
    )
    key_bits = math.ceil(math.log2(max(n_nodes / bucket_size, 2)))
    index = fit_hamming_index(sample, key_bits, min_cosine, recall, seed)
    index_bc = PortableBroadcast(embeddings.sparkSession, index)
    encoded = materialize(_encode_vectors(nodes, index_bc, Cliques(sample, min_cosine)))
    verified_links = _link_similar_vectors(
        encoded, nodes, index_bc, min_cosine, _SKEW_FACTOR * bucket_size
    )
    links = materialize(verified_links.drop("key").unionByName(_link_cliques(encoded)))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_near"))
    components = with_component_representatives(
        nodes.selectExpr("node", "digest", "n_rows", "id AS first"), links
    )
    clustered = join_counted(
        valid_df.drop("vector"),
        materialize(components.join(degrees, "node", "left")),
        ["digest"],
        count="n_rows",
        total=embeddings.count(),
        spread_by=F.xxhash64("id"),
    )
    linked_df = clustered.selectExpr(
        "id", "n_rows - 1 + coalesce(n_near, 0) AS n_links", "leader"
    )
    invalid_df = df.filter(~is_valid_vector(F.col("vector"))).selectExpr(
        "id", "0L", "id AS leader"
    )
    return linked_df.union(invalid_df).select(
        F.col("id").alias(id_col),
        "n_links",
        F.col("leader").alias("component_id"),
        F.col("id").eqNullSafe(F.col("leader")).alias("kept"),
    )


def _encode_vectors(
    nodes: DataFrame, index_bc: PortableBroadcast[HammingIndex], cliques: Cliques
) -> DataFrame:
    """Return each ``node`` with its ``n_rows``, ``code``, per-table ``keys`` and ``clique``."""

    @F.arrow_udf("code binary, keys array<long>, clique int")
    def encode(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalize_rows(to_matrix(vectors, len(index_bc.value.centre)))
        bits = index_bc.value.bits(unit_vectors)
        keys = index_bc.value.keys(bits)
        codes = np.packbits(bits, axis=1)
        row_indices = np.arange(len(bits) + 1, dtype=np.int32)
        fields = {
            "code": from_layout(codes.ravel(), row_indices * codes.shape[1]),
            "keys": pa.ListArray.from_arrays(row_indices * keys.shape[1], keys.ravel()),
            "clique": cliques.of(unit_vectors),
        }
        return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

    return nodes.withColumn("coded", encode("vector")).select(
        "node", "n_rows", "coded.*"
    )


def _link_cliques(encoded: DataFrame) -> DataFrame:
    """Link all members of each clique. The sample size bounds the number of cliques broadcast."""
    cliques = encoded.groupBy("clique").agg(
        F.expr("min(node) other"), F.expr("sum(n_rows) n_all")
    )
    members = encoded.join(F.broadcast(cliques), "clique")
    return members.selectExpr("node", "other", "n_all - n_rows AS n_links")


def _link_similar_vectors(
    encoded: DataFrame,
    nodes: DataFrame,
    index_bc: PortableBroadcast[HammingIndex],
    min_cosine: float,
    part_size: int,
) -> DataFrame:
    """Retrieve candidates by binary code, then join vectors only where needed to verify them.

    Joining vectors to candidate pairs would materialize every pair in a near-duplicate cluster.
    Instead, the first pass only finds the postings with a candidate, and the second compares them.
    """

    def link_postings(
        entries: DataFrame, compare: Callable[[Tile], tuple]
    ) -> DataFrame:
        split_entries = split_skewed_buckets(
            entries, skewed, _BUCKET_KEYS, part_size, n_postings
        )
        return link_in_tiles(split_entries, _BUCKET_KEYS, compare)

    def retrieve(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        return _find_candidate_pairs(tile, index_bc.value)

    def verify(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        return _rerank(tile, *retrieve(tile), len(index_bc.value.centre), min_cosine)

    postings = encoded.select("*", F.posexplode("keys").alias(*_BUCKET_KEYS)).drop(
        "keys"
    )
    n_postings = encoded.count() * index_bc.value.n_tables
    skewed = find_skewed_buckets(postings, _BUCKET_KEYS, part_size)
    candidates = materialize(
        link_postings(postings, retrieve).select("key.*", "node").distinct()
    )
    with_codes = candidates.join(encoded.drop("keys"), "node")
    return link_postings(
        with_codes.join(nodes.select("node", "vector"), "node"), verify
    )


def _find_candidate_pairs(
    tile: Tile, index: HammingIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs within the Hamming radius that share no clique or key in an earlier table."""
    n_bits = index.planes.shape[1]
    signs, dedup_keys = [], []
    for side in (tile.left, tile.right):
        codes = layout(side.field("code"))[0].reshape(len(side), -1)
        bits = np.unpackbits(codes, axis=1, count=n_bits)
        signs.append(2 * bits.astype(np.float32) - 1)
        # Give each node without a clique a unique placeholder id.
        clique = pc.coalesce(
            side.field("clique"), pc.bit_wise_not(side.field("node"))
        ).to_numpy()
        dedup_keys.append([clique, *index.keys(bits).T[: tile.key["table_no"]]])
    left, right = tile.pairs(signs[0] @ signs[1].T >= n_bits - 2 * index.radius)
    for left_keys, right_keys in zip(*dedup_keys):
        is_new = left_keys[left] != right_keys[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _rerank(
    tile: Tile, left: np.ndarray, right: np.ndarray, dim: int, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs whose exact cosine similarity is at least ``min_cosine``."""
    rows, row_indices = np.unique(left, return_inverse=True)
    columns, column_indices = np.unique(right, return_inverse=True)
    left_vectors = normalize_rows(to_matrix(tile.left.field("vector").take(rows), dim))
    right_vectors = normalize_rows(
        to_matrix(tile.right.field("vector").take(columns), dim)
    )
    is_similar = (left_vectors @ right_vectors.T)[
        row_indices, column_indices
    ] >= min_cosine
    return left[is_similar], right[is_similar]


def estimate_link_recall(
    embeddings: DataFrame,
    clusters: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    n_probes: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Estimate the fraction of true links that ``cluster_embeddings`` found; 1 if there are none.

    Compares ``n_probes`` hash-sampled vectors with all vectors by brute force. Ids must be unique.
    """
    df = embeddings.select(id_col, F.col(vector_col).alias("vector"))
    df = df.filter(is_valid_vector(F.col("vector")))
    n_rows, dim = get_count_and_dimension(df)
    sample_df = bounded_sample(df, F.xxhash64(id_col), n_probes, n_rows)
    probes = (
        clusters.join(F.broadcast(sample_df), id_col)
        .select("vector", "n_links")
        .toArrow()
    )
    probe_vectors = normalize_rows(to_matrix(probes["vector"], dim))

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = (
                normalize_rows(to_matrix(batch["vector"], dim)) @ probe_vectors.T
                >= min_cosine
            )
            yield pa.record_batch({"n": [int(is_similar.sum())]})

    n_matches = df.mapInArrow(count_matches, "n long").agg(F.sum("n")).first()[0] or 0
    n_true_links = n_matches - len(probe_vectors)
    return (
        sum(probes["n_links"].to_pylist()) / n_true_links if n_true_links > 0 else 1.0
    )
