"""Test k-means tree nearest-neighbour search against brute-force inner products."""

from collections import defaultdict

import numpy as np
import pytest

from eventmill.llm import plans
from eventmill.llm.kmeans_tree import KMeansTree
from eventmill.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.corpora import (
    INVALID_VECTORS,
    create_embeddings_df,
    with_clashing_columns,
)
from tests.support.frames import table_rows


def validate_and_measure_recall(rows: list, vectors, k: int) -> float:
    """Validate ranks, order and scores for query IDs 0, 20, 40, etc., and return recall@k."""
    matrix = np.array(vectors, np.float32).astype(float)
    neighbours_by_query, n_hits = defaultdict(list), 0
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, len(matrix), 20))
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        expected_order = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        retrieved_ids = {row.vec_id for row in neighbours}
        ranked = enumerate(
            [vec_id for vec_id in expected_order if vec_id in retrieved_ids], start=1
        )
        assert [row[1:4] for row in neighbours] == [
            (rank, vec_id, scores[vec_id]) for rank, vec_id in ranked
        ]
        assert len(neighbours) == k
        n_hits += len(retrieved_ids & set(expected_order[:k]))
    return n_hits / k / len(neighbours_by_query)


def test_sample_queries_meet_target_recall(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    embedding_rows = sorted(
        table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    rows = plans.nearest_vectors(spark, data_dir).collect()
    recall = validate_and_measure_recall(
        rows, [row["embedding"] for row in embedding_rows], 20
    )
    assert recall == pytest.approx(rows[0].probe_recall) and recall >= 0.95


def test_probes_few_leaves_for_clustered_vectors_with_varying_norms(spark, as_if_large):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 24))
    vectors = centres[rng.integers(60, size=6000)] + rng.normal(0, 0.3, (6000, 24))
    vectors *= rng.uniform(0.7, 1.4, (6000, 1))
    embeddings_df = create_embeddings_df(spark, vectors)
    index = build_index(
        embeddings_df, leaf_size=30, branching=6, sample_size=3000, block_rows=500
    )
    rows = find_nearest_neighbours(
        index, embeddings_df.filter("vec_id % 20 = 0"), 10, n_probes=100
    ).collect()
    assert validate_and_measure_recall(rows, vectors, 10) >= 0.9
    assert rows[0].n_leaves < index.layout.value.tree.n_leaves / 5


def test_breaks_ties_by_id_when_duplicates_span_blocks(spark, as_if_large):
    vectors = np.random.default_rng(2).normal(size=(1500, 16))
    vectors[::3] = 2 * vectors[0]
    embeddings_df = create_embeddings_df(spark, vectors)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    index = build_index(embeddings_df, block_rows=100)
    neighbours_df = find_nearest_neighbours(
        index, queries_df, 5, recall=1, queries_per_task=10
    )
    assert validate_and_measure_recall(neighbours_df.collect(), vectors, 5) == 1


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = [*INVALID_VECTORS, [1.0, 2.0], [-1.0], [0.5, 0.5], [0.5, 0.5], [9.0, 9.0]]
    ids = [*range(100, 106), 1, 2, 3, 3, None]
    embeddings_df = with_clashing_columns(
        create_embeddings_df(spark, vectors, ids), "id vector leaf score rank"
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df, 20
    )
    assert sorted(row[:4] for row in neighbours_df.collect()) == [
        (1, 1, 3, 1.5),
        (1, 2, 3, 1.5),
        (1, 3, 2, -1.0),
        (2, 1, 3, -0.5),
        (2, 2, 3, -0.5),
        (2, 3, 1, -1.0),
        (3, 1, 1, 1.5),
        (3, 2, 2, -0.5),
    ]


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates_or_queries(spark, n_vectors, n_queries):
    embeddings_df, queries_df = (
        create_embeddings_df(spark, [[1.0, 2.0]] * n) for n in (n_vectors, n_queries)
    )
    assert (
        find_nearest_neighbours(build_index(embeddings_df), queries_df, 3).collect()
        == []
    )


def test_traversal_visits_each_leaf_once_starting_with_high_scoring_leaf():
    points = np.random.default_rng(3).normal(size=(2000, 8))
    tree = KMeansTree(points, leaf_size=20, branching=4, seed=0)
    visit_order = list(tree.best_bins(points[0]))
    leaf_ids = tree.leaves_of(points)
    assert sorted(visit_order) == list(range(tree.n_leaves))
    first_score, last_score = (
        (points[leaf_ids == leaf] @ points[0]).mean()
        for leaf in (visit_order[0], visit_order[-1])
    )
    assert first_score > np.quantile(points @ points[0], 0.8) > 0 > last_score
