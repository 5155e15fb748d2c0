"""Tests for event table deduplication. All events are synthetic."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventmill.commands.tables import dedupe
from eventmill.folders import materialize
from eventmill.jobs.event_tables import write_events
from eventmill.operators.copies import without_copies
from eventmill.plans.dataset import Dataset
from eventmill.plans.events import dedupe_stored_events
from eventmill.schemas import EVENTS, N_COPIES
from eventmill.sinks.event_table import EventTable
from eventmill.sizes import MIB, repartition_by_range
from tests.support.frames import assert_same_rows, collect_rows, settings, write_dataset
from tests.support.tasks import collect_task_metrics

NULL_EVENT = dict.fromkeys(EVENTS.names)


def generate_sample_events(spark, n_rows: int) -> list[dict]:
    events_df = spark.range(n_rows).selectExpr(
        "nullif(string(id % 37), '0') AS user_id",
        "if(id % 4 = 0, 'csv', 'json') AS source",
        "timestamp_seconds(id * 200) AS event_ts",
    )
    return [NULL_EVENT | row for row in collect_rows(events_df)]


def count_shuffle_records(tasks: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_dedupe_plan_shuffles_each_event_once(spark, tmp_path):
    events = generate_sample_events(spark, 1000)
    data_dir = write_dataset(tmp_path, {"stored_events": events + events[:100]})
    tasks = collect_task_metrics(
        spark, partial(dedupe_stored_events, spark, data_dir), tmp_path / "log"
    )
    assert count_shuffle_records(tasks) == 1100


@pytest.mark.parametrize("by_day", [False, True])
def test_dedupe_command_clusters_partitioned_table_in_one_shuffle(
    spark, tmp_path, by_day
):
    events = generate_sample_events(spark, 1000)
    path = str(tmp_path / "events")
    dataset = Dataset(
        spark, write_dataset(tmp_path, {"stored_events": events + events[:100]})
    )
    write_events(dataset.events(), path, N_COPIES, by_day, user_buckets=3)
    tasks = collect_task_metrics(
        spark, partial(dedupe, spark, path, path), tmp_path / "log"
    )
    assert count_shuffle_records(tasks) == 1100

    table = EventTable(spark, path)
    expected = [row | {"n_copies": 1 + (i < 100)} for i, row in enumerate(events)]
    assert_same_rows(table.read().select(*table.schema.names), expected)
    expected_user_rows = [row for row in expected if row["user_id"] == "7"]
    assert_same_rows(table.lookup("7").select(*table.schema.names), expected_user_rows)
    sort_order = [("user_id", "ascending"), ("event_ts", "ascending")]
    for file in table.files(table.snapshot()):
        keys = (
            pq.ParquetFile(f"{path}/{file}").read(["user_id", "event_ts"]).drop_null()
        )
        assert keys.equals(keys.sort_by(sort_order))


def test_removes_only_exact_duplicates(spark, tmp_path):
    # Spark's hash skips nulls, so all rows with a single "x" have the same hash.
    variants = [{}, {"user_id": ""}, {"user_id": "x"}, {"city": "x"}, {"region": "x"}]
    variants += [{"event_parameters": text} for text in ("", "{}", "{} ", "x", "X")]
    events = [row for count, row in enumerate(variants, 1) for _ in range(count)]
    expected = [
        NULL_EVENT | row | {"n_copies": count} for count, row in enumerate(variants, 1)
    ]
    data_dir = write_dataset(tmp_path / "odd", {"stored_events": events})
    assert_same_rows(dedupe_stored_events(spark, data_dir), expected)
    assert_same_rows(without_copies(spark.createDataFrame(events, EVENTS)), expected)
    assert dedupe_stored_events(spark, write_dataset(tmp_path / "empty", {})).isEmpty()


@pytest.mark.parametrize("n_kinds", [1, 3000])
def test_dedupe_distributes_hot_timestamp_across_tasks(
    spark, as_if_large, tmp_path, n_kinds
):
    hot_event, *other_events = generate_sample_events(spark, 3001)
    variants = [hot_event | {"event_parameters": str(i)} for i in range(n_kinds)]
    events = other_events + variants * (3000 // n_kinds)
    data_dir = write_dataset(tmp_path, {"stored_events": events})
    results = []
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        tasks = collect_task_metrics(
            spark,
            lambda: results.append(dedupe_stored_events(spark, data_dir)),
            tmp_path / "log",
        )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 1500
    )
    expected = [row | {"n_copies": 3000 // n_kinds} for row in variants]
    assert_same_rows(
        results[0], expected + [row | {"n_copies": 1} for row in other_events]
    )


def test_dedupe_keeps_min_lineage_tuple_for_hot_and_regular_keys(spark, as_if_large):
    hot_event, *other_events = generate_sample_events(spark, 200)
    lineages = [
        {"file_id": "b", "pos": 0},
        {"file_id": None, "pos": 9},
        {"file_id": None, "pos": 5},
    ]
    events = [
        row | lineage
        for row in [*other_events, *[hot_event] * 100]
        for lineage in lineages
    ]
    schema = f"{EVENTS.toDDL()}, file_id string, pos bigint"
    df = materialize(spark.createDataFrame(events, schema))
    expected = [row | lineages[2] | {"n_copies": 3} for row in other_events]
    assert_same_rows(
        without_copies(df), [*expected, hot_event | lineages[2] | {"n_copies": 300}]
    )


def test_range_partition_count_scales_with_input_size(spark):
    df = spark.range(10_000)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}):
        small_counts, large_counts = (
            count_rows_per_partition(repartition_by_range(df, ["id"], size * MIB))
            for size in (320, 960)
        )
    assert len(large_counts) == 3 * len(small_counts)
