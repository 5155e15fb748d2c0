"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from eventmill.llm import plans
from eventmill.llm.binary_codes import fit_hamming_index, learn_rotation
from eventmill.llm.embedding_dedup import cluster_embeddings, estimate_link_recall
from eventmill.llm.links import find_skewed_buckets, split_skewed_buckets
from eventmill.llm.vectors import normalize_rows
from tests.llm.corpora import (
    INVALID_VECTORS,
    create_embeddings_df,
    with_clashing_columns,
)
from tests.llm.graphs import find_connected_components
from tests.support.frames import table_rows


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vectors = normalize_rows(vectors)
    directions = rng.normal(size=vectors.shape)
    directions = normalize_rows(
        directions - unit_vectors * np.vecdot(directions, unit_vectors)[:, None]
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * directions


def compute_reference_groups(vectors) -> list[tuple]:
    matrix = np.array(vectors, np.float32).astype(float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_linked = unit_vectors @ unit_vectors.T >= 0.9
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(is_linked).tolist()
    )
    return [
        (vec_id, is_linked[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


def test_sample_clusters_match_brute_force(spark, corpus_dir):
    rows = sorted(table_rows(corpus_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = compute_reference_groups([row["embedding"] for row in rows])
    assert sorted(plans.embedding_duplicates(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize("sample_size", [7, 800], ids=["as tiles", "as a clique"])
def test_counts_links_in_large_clusters_of_near_and_exact_duplicates(
    spark, as_if_large, sample_size
):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(500, 32))
    near_duplicates = rotate_vectors(
        np.repeat(base_vectors[:1], 400, axis=0), 0.995, rng
    )
    below_threshold = rotate_vectors(base_vectors[100:200], 0.899, rng)
    duplicates = np.vstack(
        [
            np.repeat(near_duplicates[:1], 300, axis=0),
            base_vectors[5:9] * 1e-20,
            base_vectors[5:9] * 1e20,
        ]
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, near_duplicates, below_threshold, duplicates])
    )
    result_df = cluster_embeddings(
        create_embeddings_df(spark, vectors), bucket_size=32, sample_size=sample_size
    )
    assert sorted(result_df.collect()) == compute_reference_groups(vectors)


def test_clique_is_compared_with_nearby_vectors(spark):
    rng = np.random.default_rng(5)
    centre = np.repeat(rng.normal(size=(1, 32)), 300, axis=0)
    similarity_bands = [
        rotate_vectors(centre[:n], cosine, rng)
        for n, cosine in [(300, 0.98), (60, 0.93)]
    ]
    vectors = np.vstack([*similarity_bands, rng.normal(size=(300, 32))])
    result = cluster_embeddings(
        create_embeddings_df(spark, vectors), bucket_size=16, recall=1
    ).collect()
    actual_counts, expected_counts = (
        np.array([row[1] for row in sorted(rows)])
        for rows in (result, compute_reference_groups(vectors))
    )
    assert (actual_counts <= expected_counts).all() and actual_counts[
        300:
    ].sum() >= 0.98 * expected_counts[300:].sum()


def test_bucket_split_does_not_replicate_rows_for_intra_clique_pairs(spark):
    entries_df = spark.range(5000).selectExpr(
        "0 key", "id node", "if(id < 20, NULL, 7) clique"
    )
    split_df = split_skewed_buckets(
        entries_df, find_skewed_buckets(entries_df, ["key"], 100), ["key"], 100, 5000
    )
    assert split_df.groupBy().sum("n_partners").first()[0] == 4980 + 20 * 51


@pytest.mark.parametrize("offset", [0, 1])
def test_finds_pairs_near_threshold_without_false_positives(spark, offset):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(1500, 64)) + offset
    vectors = np.vstack([base_vectors, rotate_vectors(base_vectors, 0.901, rng)])
    embeddings_df = create_embeddings_df(spark, vectors)
    clusters_df = cluster_embeddings(embeddings_df, bucket_size=16)
    actual_counts = np.array([row.n_links for row in sorted(clusters_df.collect())])
    expected_counts = np.array([row[1] for row in compute_reference_groups(vectors)])
    assert (actual_counts <= expected_counts).all()
    assert (
        estimate_link_recall(embeddings_df, clusters_df, n_probes=3000)
        == actual_counts.sum() / expected_counts.sum()
        >= 0.97
    )


def test_handles_edge_case_vectors_ids_and_column_names(spark):
    chain = [[np.cos(angle), np.sin(angle)] for angle in (0.4, 0.8)]
    vectors = [
        *INVALID_VECTORS * 2,
        *np.array(chain),
        [3.0],
        [3.0],
        [-1.0, 0.0],
        [-1.0, 0.0],
    ]
    ids = [*range(100, 112), 9, 2, 7, 7, None, 4]
    embeddings_df = with_clashing_columns(
        create_embeddings_df(spark, vectors, ids), "id vector node kept digest"
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(100, 112)]
    expected += [(9, 3, 2, False), (2, 1, 2, True), (7, 2, 2, False), (7, 2, 2, False)]
    expected += [(None, 1, 4, False), (4, 1, 4, True)]
    result = map(tuple, cluster_embeddings(embeddings_df, recall=1).collect())
    assert sorted(result, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("vectors", [[], [[1.0]], [[1.0, 2.0, 3.0], [1.0, 2.0, 3.01]]])
def test_handles_inputs_too_small_to_sample(spark, vectors):
    rows = cluster_embeddings(create_embeddings_df(spark, vectors)).collect()
    assert [row.component_id for row in rows] == [0] * len(vectors)


def test_learned_rotation_has_lower_quantization_error_than_random():
    rng = np.random.default_rng(3)
    true_rotation, random_rotation = (
        np.linalg.qr(rng.normal(size=(6, 6))).Q for _ in range(2)
    )
    points = (
        rng.choice([-1.0, 1.0], (2000, 6)) + rng.normal(0, 0.1, (2000, 6))
    ) @ true_rotation
    learned_rotation = learn_rotation(points, rng)
    errors = [
        np.mean((np.abs(points @ rotation) - 1) ** 2)
        for rotation in (learned_rotation, random_rotation)
    ]
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(6), abs=1e-9)
    assert errors[0] < 0.7 * errors[1]


def test_bits_are_balanced_for_vectors_with_nonzero_mean():
    sample = np.random.default_rng(4).normal(size=(4000, 32)) + 0.8
    index = fit_hamming_index(sample, key_bits=8, min_cosine=0.9, recall=0.99, seed=0)
    assert np.abs(index.bits(normalize_rows(sample)).mean(axis=0) - 0.5).max() < 0.08
    assert index.recall >= 0.985
