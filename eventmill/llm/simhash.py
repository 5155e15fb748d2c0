"""SimHash near-duplicate detection using an inverted index of fingerprint bytes.

Two fingerprints within Hamming distance ``k`` have the same byte in at least ``8 - k`` of their
eight positions. Each fingerprint is therefore indexed by its ``(position, byte)`` terms. Pairs in
a posting list that share at least ``8 - k`` bytes become candidates, and are then verified by
their exact Hamming distance.

This bound also means that a pair's first match is within the first ``k + 1`` positions, so only
these are indexed. It helps keep posting lists short, too. There are only 256 lists per position,
and they grow with the corpus, so a list longer than ``list_limit`` is intersected with the lists
of the positions where its pairs can have their next match. Neither optimization loses any pairs.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.llm.links import (
    Tile,
    find_skewed_buckets,
    link_in_tiles,
    with_component_representatives,
    split_skewed_buckets,
)
from eventmill.llm.rows import join_counted, pack_rows, unpack_rows
from eventmill.llm.texts import map_texts, iter_text_windows
from eventmill.operators.skew import HotKeys
from eventmill.sizes import MIB, ensure_parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_POSTING_LIST_SIZE = 2048

_SEED = 42
_FINGERPRINT_BYTES = 8
# A posting list is keyed by a bitmask of shared positions and the byte values at those positions.
_POSTING_LIST_KEYS = ("positions", "bytes")


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text, as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    including duplicates, after ASCII lowercasing. A text shorter than ``shingle_words`` words is a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute(texts: pa.BinaryArray) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return map_texts(text_col, compute, "long")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for window in iter_text_windows(text, MIB):
        words = words[max(len(words) - shingle_words + 1, 0) :] + window.lower().split()
        shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)]))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), _SEED).to_bytes(
            _FINGERPRINT_BYTES, "little"
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are connected components, with an edge between documents whose fingerprints differ in at
    most ``max_distance`` bits. Texts without words all have fingerprint 0 and so share a group.
    Duplicate rows each get an output row. ``component_id`` is null only if all ids in the group
    are null. Empty input produces empty output.
    """
    fingerprints, nodes = _cluster_by_fingerprint(
        docs, shingle_words, max_distance, id_col, text_col
    )
    grouped = join_counted(
        fingerprints,
        materialize(
            nodes.select("node", "n_rows", F.col("leader.id").alias("component_id"))
        ),
        ["node"],
        count="n_rows",
        total=fingerprints.count(),
        spread_by=F.xxhash64("document"),
    )
    return grouped.select(
        F.col("document.id").alias(id_col),
        F.col("node").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row, with the smallest id, per ``find_near_duplicate_groups`` group."""
    fingerprints, nodes = _cluster_by_fingerprint(
        docs, shingle_words, max_distance, id_col, text_col
    )
    representatives = nodes.filter("first = leader").select(
        F.col("leader").alias("document")
    )
    # Cast to the exact materialized type so that the join and the window share one shuffle.
    doc_key = _document_key(id_col, text_col).cast(
        representatives.schema["document"].dataType
    )
    rows = pack_rows(docs, document=doc_key)
    if HotKeys.find(fingerprints, ["document"]).ways:
        # Deduplicating first drops duplicates map-side before the shuffle, at the cost of a sort.
        return unpack_rows(_deduplicate_rows(rows).join(representatives, "document"))
    return unpack_rows(
        _deduplicate_rows(rows.join(representatives, "document", "left_semi"))
    )


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return rows.withColumn("repeat_no", row_number).filter("repeat_no = 1")


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a struct key that identifies a document and sorts by id, with nulls last."""
    return F.struct(
        F.isnull(id_col).alias("lacks_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints, and distinct ones with their component representatives."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints = materialize(
        ensure_parallelism(docs.select(id_col, text_col)).select(
            _document_key(id_col, text_col).alias("document"),
            fingerprint(text_col, shingle_words).alias("node"),
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("document").alias("first"), F.count("*").alias("n_rows")
        )
    )
    return fingerprints, with_component_representatives(
        nodes, link_fingerprints(nodes, max_distance)
    )


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    list_limit: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return ``(node, other)`` edges spanning each connected component of similar fingerprints.

    ``nodes`` has one row per distinct fingerprint, as ``node``, with its ``n_rows``. ``list_limit``
    only affects how the work is partitioned.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("the count filter needs a distance of 0 to 7 bits")
    pending = nodes.selectExpr(
        "node", "n_rows", "0 AS positions", "0L AS bytes", "-1 AS last"
    )
    posting_dfs = []
    for n_shared in range(1, _FINGERPRINT_BYTES - max_distance + 1):
        postings = _extend_posting_keys(pending, latest=max_distance + n_shared - 1)
        skewed = find_skewed_buckets(postings, _POSTING_LIST_KEYS, list_limit)
        n_skewed_entries = skewed.agg(F.sum("n_entries")).first()[0] or 0
        postings = split_skewed_buckets(
            postings, skewed, _POSTING_LIST_KEYS, list_limit, n_skewed_entries
        )
        if not n_skewed_entries or n_shared == _FINGERPRINT_BYTES - max_distance:
            posting_dfs.append(postings)
            break
        postings = materialize(postings)
        posting_dfs.append(postings.filter("n_partners = 1"))
        pending = postings.filter("n_partners > 1")
    index = reduce(DataFrame.unionByName, posting_dfs).drop("last")
    return link_in_tiles(
        index, _POSTING_LIST_KEYS, partial(_find_close_pairs, max_distance=max_distance)
    )


def _extend_posting_keys(postings: DataFrame, latest: int) -> DataFrame:
    """Extend each key by one byte, emitting a row per position from ``last + 1`` to ``latest``."""
    next_position = F.explode(F.sequence(F.col("last") + 1, F.lit(latest)))
    return postings.withColumn("last", next_position).selectExpr(
        "node",
        "n_rows",
        "positions | shiftleft(1, last) AS positions",
        "bytes | node & shiftleft(255L, 8 * last) AS bytes",
        "last",
    )


def _find_close_pairs(tile: Tile, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    left, right = (
        side.field("node").to_numpy().view("<u8") for side in (tile.left, tile.right)
    )
    left_bytes, right_bytes = (
        side.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T.copy()
        for side in (left, right)
    )
    n_shared = np.zeros((len(left), len(right)), np.uint8)
    for left_values, right_values in zip(left_bytes, right_bytes):
        n_shared += (left_values[:, None] == right_values).view(np.uint8)
    left_indices, right_indices = tile.pairs(
        n_shared >= _FINGERPRINT_BYTES - max_distance
    )
    is_close = (
        np.bitwise_count(left[left_indices] ^ right[right_indices]) <= max_distance
    )
    return left_indices[is_close], right_indices[is_close]
