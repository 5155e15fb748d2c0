"""Tests for stratified sharding, using a global sort as the reference."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmill.llm import plans
from eventmill.llm.lots import assign_shuffle_keys
from eventmill.llm.rows import ROW_COL, hash_to_unit_interval
from eventmill.llm.sharding import interleave_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    count_rows_per_task,
    with_clashing_columns,
    create_skewed_documents_df,
)
from tests.support.frames import settings, table_rows
from tests.support.tasks import collect_task_metrics

SOURCES = (
    ["hot"] * 1201 + ["mid"] * 400 + [None] * 83 + [f"tiny {i % 9}" for i in range(30)]
)


@pytest.fixture
def docs(spark):
    return create_documents_df(
        spark, [f"text {i}" for i in range(len(SOURCES))], sources=SOURCES
    )


def assert_shards_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def collect_ordered_doc_ids(sharded_df) -> list[int]:
    return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]


def test_rows_are_ordered_by_fractional_rank(docs, as_if_large):
    source_window = Window.partitionBy("source")
    rank = (
        F.row_number().over(source_window.orderBy(F.xxhash64(F.lit(7), "doc_id"))) - 1
    )
    offset = hash_to_unit_interval(F.xxhash64(F.lit(7), "source"))
    reference_df = docs.withColumn(
        "fraction", (rank + offset) / F.count("*").over(source_window)
    )
    expected = [row.doc_id for row in reference_df.orderBy("fraction").collect()]
    assert (
        collect_ordered_doc_ids(interleave_shards(docs.repartition(5), 6, seed=7))
        == expected
    )
    assert collect_ordered_doc_ids(interleave_shards(docs, 6, seed=8)) != expected


def assert_placement_matches_global_sort(docs) -> None:
    source_window = Window.partitionBy("source")
    rank = F.row_number().over(source_window.orderBy("lot")) - 1
    offset = hash_to_unit_interval(F.xxhash64(F.lit(0), "source"))
    reference_df = assign_shuffle_keys(
        docs, 0, ["doc_id"], "source", "text"
    ).withColumn("fraction", (rank + offset) / F.count("*").over(source_window))
    expected_df = reference_df.orderBy("fraction", "source").select(f"{ROW_COL}.*")
    actual_df = (
        interleave_shards(docs, 5).orderBy("shard", "slot").drop("shard", "slot")
    )
    assert actual_df.collect() == expected_df.collect()


def test_placement_matches_global_sort_with_nulls_and_duplicates(spark, as_if_large):
    texts = EDGE_CASE_TEXTS * 20
    ids = [(None, 1, i, i // 8)[i % 4] for i in range(len(texts))]
    sources = [
        (None, "", "web", "web", f"single {i}")[i % 5] for i in range(len(texts))
    ]
    edge_case_df = create_documents_df(spark, texts, ids, sources)
    assert_placement_matches_global_sort(
        edge_case_df.union(edge_case_df.filter("n_chars < 5"))
    )


def test_placement_matches_global_sort_with_many_ranges_per_task(spark):
    large_df = spark.range(70_000).selectExpr(
        "id AS doc_id", "'' AS text", "id % 7 % 3 AS source"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert_placement_matches_global_sort(large_df)


def test_ranking_a_single_source_avoids_task_skew(spark, as_if_large, tmp_path):
    ids_df = spark.range(16_000, numPartitions=8)
    docs = ids_df.selectExpr("id AS doc_id", "'' AS text", "'web' AS source")
    task_metrics = collect_task_metrics(
        spark, lambda: interleave_shards(docs, 4).collect(), tmp_path / "log"
    )
    records_written = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    ]
    assert max(records_written) < 16_000 / 6
    # Each row is shuffled four times (key, fraction, position, text); ranking shuffles only counts.
    assert sum(records_written) < 4.5 * 16_000


def test_each_shard_preserves_source_distribution(docs):
    rows = interleave_shards(docs, 7).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    shard_source_counts = Counter((row.shard, row.source) for row in rows)
    for source, n_rows in Counter(SOURCES).items():
        assert all(
            abs(shard_source_counts[shard, source] - n_rows / 7) < 3
            for shard in range(7)
        )


def test_document_epochs_spread_across_shards_when_key_includes_epoch(docs):
    repeated_df = docs.withColumn("epoch", F.explode(F.lit([0, 1])))
    sharded_df = interleave_shards(repeated_df, 8, key_cols=["doc_id", "epoch"])
    assert sharded_df.select("doc_id", "shard").distinct().count() > 1.8 * len(SOURCES)


@pytest.mark.parametrize("hot_id", [None, -1])
def test_hot_key_is_distributed_across_tasks_and_shards(spark, as_if_large, hot_id):
    sharded_df = interleave_shards(create_skewed_documents_df(spark, 6000, hot_id), 4)
    assert max(count_rows_per_task(sharded_df)) < 6000 / 6
    rows = sharded_df.collect()
    assert_shards_balanced_and_contiguous(rows, 4)
    hot_key_counts = Counter(row.shard for row in rows if row.doc_id == hot_id)
    assert len(rows) == 6000 and all(
        400 < hot_key_counts[shard] < 600 for shard in range(4)
    )


def test_null_id_placement_is_independent_of_partitioning(docs):
    null_id_df = docs.withColumn("doc_id", F.lit(None).cast("long"))
    first_rows, second_rows = (
        interleave_shards(null_id_df.repartition(n), 3).collect() for n in (2, 7)
    )
    assert Counter(first_rows) == Counter(second_rows)


def test_written_shards_contain_all_sample_texts(spark, corpus_dir):
    rows = plans.stratified_shards(spark, corpus_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in table_rows(corpus_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)


def test_part_files_contain_consecutive_slots(docs, tmp_path):
    write_shards(
        interleave_shards(docs, 2), str(tmp_path / "shards"), rows_per_part=300
    )
    for shard in (0, 1):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part=*/*.parquet"))
        slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
        assert len(files) == 3 and sum(slots, []) == list(range(len(SOURCES) // 2))


@pytest.mark.parametrize("n_shards", [3, 50])
def test_assigns_slots_to_edge_case_and_duplicate_rows(spark, n_shards):
    texts = [*EDGE_CASE_TEXTS * 2, "long " * 1_000_000]
    ids = [(None, 1, 1, i)[i % 4] for i in range(len(texts))]
    edge_case_df = with_clashing_columns(
        create_documents_df(spark, texts, ids), "lot tie position positions shard"
    )
    sharded_df = interleave_shards(edge_case_df, n_shards)
    assert_shards_balanced_and_contiguous(sharded_df.collect(), n_shards)
    assert Counter(sharded_df.drop("shard", "slot").collect()) == Counter(
        edge_case_df.drop("shard").collect()
    )


def test_empty_input_produces_empty_shards(spark, tmp_path):
    sharded_df = interleave_shards(create_documents_df(spark, []), 8)
    assert write_shards(sharded_df, str(tmp_path / "shards")).isEmpty()
