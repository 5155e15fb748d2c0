"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from eventmill.folders import materialize
from eventmill.llm import plans
from eventmill.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
    create_skewed_documents_df,
)
from tests.llm.graphs import find_connected_components
from tests.support.frames import table_rows


def compute_reference_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = [b" ".join(words[start : start + shingle_words]) for start in starts]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bits = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(hashes)] for column in bits), 2
    )


def compute_reference_groups(fingerprints: dict, max_distance: int = 3) -> dict:
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count()
        <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_sample_groups_match_all_pairs_reference(spark, corpus_dir):
    rows = table_rows(corpus_dir, "documents")
    fingerprints = {
        row["doc_id"]: compute_reference_fingerprint(row["text"]) for row in rows
    }
    groups = compute_reference_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(plans.simhash_groups(spark, corpus_dir).collect()) == expected
    assert len(set(groups.values())) < len(rows)


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_prose(random.Random(1), 3000).split()
    texts = [" ".join(words[start:]) for start in range(0, 600, 3)]
    rows = sorted(
        find_near_duplicate_groups(create_documents_df(spark, texts)).collect()
    )
    assert ((rows[0].fingerprint ^ rows[-1].fingerprint) % 2**64).bit_count() > 3
    expected = compute_reference_groups({row.doc_id: row.fingerprint for row in rows})
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert len(set(expected.values())) < 4


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_hashes_edge_case_and_long_texts_without_truncation(spark, shingle_words):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(1), 170_000),
        "far" + " " * 3_000_000 + "apart",
    ]
    result = find_near_duplicate_groups(
        create_documents_df(spark, texts), shingle_words=shingle_words
    ).collect()
    fingerprints = dict(
        enumerate(compute_reference_fingerprint(text, shingle_words) for text in texts)
    )
    assert {row.doc_id: row.fingerprint % 2**64 for row in result} == fingerprints
    assert {row.doc_id: row.component_id for row in result} == compute_reference_groups(
        fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "list_limit"), [(3, 10_000), (3, 8), (0, 10_000), (7, 100)]
)
def test_splitting_oversized_buckets_preserves_components(
    spark, as_if_large, distance, list_limit
):
    rng = random.Random(distance)
    fingerprints = set()
    # Add a pair for each combination of differing bytes, plus a large group that shares five bytes.
    for n_flips in (distance, distance + 1):
        for byte_indices in combinations(range(8), n_flips):
            base = rng.getrandbits(64)
            fingerprints |= {
                base,
                base ^ sum(1 << 8 * i + rng.randrange(8) for i in byte_indices),
            }
    fingerprints |= {rng.getrandbits(24) << 40 | 0xABCDE for _ in range(200)}
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    nodes_df = spark.createDataFrame(
        [(value, 1) for value in signed], "node long, n_rows long"
    )
    edges_df = link_fingerprints(materialize(nodes_df), distance, list_limit).select(
        "node", "other"
    )
    expected = compute_reference_groups(dict(zip(signed, signed)), distance)
    assert find_connected_components(signed, edges_df.collect()) == expected


def test_dense_group_yields_far_fewer_edges_than_pairs(spark):
    fingerprints = [1 << i | 1 << j for i, j in combinations(range(63), 2)]
    nodes_df = spark.createDataFrame(
        [(value, 1) for value in fingerprints], "node long, n_rows long"
    )
    assert link_fingerprints(materialize(nodes_df)).count() <= 4 * len(fingerprints)


def test_keeps_one_full_row_per_group_regardless_of_ids_and_columns(spark, as_if_large):
    first, second, third = (
        generate_prose(random.Random(seed), 200) for seed in range(3)
    )
    texts = [
        first,
        first.upper().replace("É", "é"),
        first,
        second,
        second,
        third,
        None,
        " ",
    ]
    ids = [5, 9, 5, None, None, 9, 3, None]
    docs = with_clashing_columns(
        create_documents_df(spark, texts, ids), "document row repeat_no node"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("hashpartitioning(document") + plan.count("hashpartitioning(cast")
        == 2
    )
    actual = [
        (row.doc_id, row.text) for row in deduped_df.collect() if row.text != texts[1]
    ]
    assert sorted(actual, key=repr) == [
        (3, None),
        (5, first),
        (9, third),
        (None, second),
    ]
    assert find_near_duplicate_groups(docs).count() == len(texts)


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, as_if_large):
    deduped_df = drop_near_duplicates(
        create_skewed_documents_df(spark, 3000, hot_id=None)
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    ids = [row.doc_id for row in deduped_df.collect()]
    assert len(ids) == 2001 and set(ids) == {i if i % 3 else None for i in range(3000)}


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_rejects_max_distance_above_count_filter_limit(spark):
    with pytest.raises(ValueError, match="0 to 7"):
        link_fingerprints(spark.range(1), max_distance=8)
