"""Tests for compaction, user erasure and table registration."""

import base64
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventmill.jobs.compaction import Compaction
from eventmill.jobs.erasure import erase_users
from eventmill.plans.dataset import Dataset
from eventmill.schemas import EVENTS
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.event_table import EventTable
from eventmill.sinks.keyed_table import ProfileTable
from eventmill.warehouse import Warehouse
from tests.support.frames import assert_same_rows, table_rows
from tests.support.scans import get_file_scans
from tests.support.tasks import measure_peak_task_memory, collect_task_metrics


@pytest.fixture
def data(spark, odd_data) -> Dataset:
    return Dataset(spark, odd_data)


def crash(*_):
    raise RuntimeError("made-up crash")


def test_compaction_merges_each_partition_without_blocking_appends(
    data, tmp_path, monkeypatch
):
    table = EventTable.create(data.spark, str(tmp_path / "ü 5%"), user_buckets=2)
    stored_rows = table_rows(data.data_dir, "stored_events")
    for _ in range(2):
        table.append(data.events())
    compaction = Compaction(table)
    snapshot_df = table.read()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(type(table.folder), "write_note", crash)
        compaction.run()
    table.append(data.events(), "meanwhile")
    file_counts = compaction.run()
    assert (
        file_counts.before
        == 2 * file_counts.after
        == get_file_scans(table.read())[0].files
    )
    assert_same_rows(snapshot_df.select(*EVENTS.names), stored_rows * 2)
    assert_same_rows(table.read().select(*EVENTS.names), stored_rows * 3)
    assert Compaction(table).run() == file_counts
    assert Compaction(table).run() == (file_counts.after, file_counts.after)
    assert_same_rows(table.read().select(*EVENTS.names), stored_rows * 3)
    for file in table.files(table.snapshot()):
        user_ids = (
            pq.ParquetFile(f"{table.folder.path}/{file}").read()["user_id"].drop_null()
        )
        assert user_ids.to_pylist() == sorted(user_ids.to_pylist())


def test_compaction_skips_large_files_and_splits_skewed_user(spark, tmp_path):
    table = EventTable.create(spark, str(tmp_path), by_day=False)
    for start, end in [(0, 3000), *[(i * 3000, i * 3000 + 300) for i in range(1, 10)]]:
        events = spark.range(start, end).selectExpr(
            "'hot' user_id", "sha2(string(id), 256) city"
        )
        table.append(events, f"from-{start}")
    large_files = {file for file in table.files(table.snapshot()) if "from-0" in file}
    Compaction(table, target_bytes=64_000).run()
    sizes = dict(
        table.snapshot().rows.select("data_file", "file_bytes").distinct().collect()
    )
    assert large_files <= sizes.keys() and len(sizes) > 2
    assert sum(size < 32_000 for size in sizes.values()) <= 1
    assert (
        table.read().select("city").distinct().count() == table.read().count() == 5700
    )


def test_compaction_bounds_task_memory_with_many_duplicate_rows(spark, tmp_path):
    table = EventTable.create(spark, str(tmp_path / "events"), by_day=False)
    n_rows, row_width = 60_000, 10_000
    # Highly compressible synthetic events; two thirds are duplicates of a single row.
    events = spark.range(n_rows // 2).selectExpr(
        "if(id % 3 = 0, id, 5) AS no",
        "string(no % 101) AS user_id",
        "timestamp_seconds(no) AS event_ts",
        f"rpad(string(no), {row_width}, 'x') AS event_parameters",
    )
    for _ in range(2):
        table.append(events)
    row_hash = F.xxhash64(*EVENTS.names)
    hashes_before = Counter(table.read().select(row_hash).collect())
    assert (
        measure_peak_task_memory(spark, Compaction(table).run, tmp_path / "log")
        < n_rows * row_width / 2
    )
    assert Counter(table.read().select(row_hash).collect()) == hashes_before
    (file,) = table.files(table.snapshot())
    keys = pq.ParquetFile(f"{table.folder.path}/{file}").read(["user_id", "event_ts"])
    assert keys.equals(
        keys.sort_by([("user_id", "ascending"), ("event_ts", "ascending")])
    )


def test_compaction_reads_only_files_to_merge_at_most_twice(spark, tmp_path):
    table = EventTable.create(spark, str(tmp_path / "events"))
    for day in (1, 1, 2):
        event_ts_expr = f"timestamp_seconds({day} * 86400 + id) AS event_ts"
        table.append(
            spark.range(500).selectExpr("string(id) AS user_id", event_ts_expr)
        )

    def measure_records_read(log_name: str) -> int:
        tasks = collect_task_metrics(spark, Compaction(table).run, tmp_path / log_name)
        return sum(task["Input Metrics"]["Records Read"] for task in tasks)

    # Only the first day's rows are read: once to compute range boundaries and once to sort.
    assert 1000 <= measure_records_read("first") <= 2 * 1000
    assert len(table.files(table.snapshot())) == 2
    assert measure_records_read("again") == 0


def test_compaction_balances_wide_rows_across_tasks_by_size(spark, tmp_path):
    table = EventTable.create(spark, str(tmp_path / "events"), by_day=False)
    # Synthetic events where a few rows from one user account for nearly all the bytes.
    events = spark.range(2000).selectExpr(
        "if(id < 16, 'wide', string(id)) AS user_id",
        "timestamp_seconds(id) AS event_ts",
        "if(id < 16, randstr(1000000, 0), '{}') AS event_parameters",
    )
    for _ in range(2):
        table.append(events)
    tasks = collect_task_metrics(spark, Compaction(table).run, tmp_path / "log")
    sort_tasks = [
        task for task in tasks if task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
    ]
    shuffle_read_bytes = [
        task["Shuffle Read Metrics"]["Local Bytes Read"] for task in sort_tasks
    ]
    assert max(shuffle_read_bytes) < sum(shuffle_read_bytes) / 2


def test_compacted_files_stay_sorted_with_edge_case_range_boundaries(spark, tmp_path):
    table = EventTable.create(spark, str(tmp_path), by_day=False, user_buckets=2)
    # Synthetic events with null and duplicate keys, invalid UTF-8 and timestamps past year 9999.
    events = spark.range(3000).selectExpr(
        "array(NULL, '', 'ü', string(X'FF'), string(X'C3'))[id % 5] AS user_id",
        "timestamp_seconds(nullif(id % 7, 0) * 300000000000) AS event_ts",
        "rpad(string(id), 10000, 'x') AS event_parameters",
    )
    for _ in range(2):
        table.append(events)
    row_hash = F.xxhash64(*EVENTS.names, "user_bucket")
    hashes_before = Counter(table.read().select(row_hash).collect())
    assert Compaction(table).run().after == 2
    assert Counter(table.read().select(row_hash).collect()) == hashes_before
    for file in table.files(table.snapshot()):
        file_df = spark.read.parquet(f"{tmp_path}/{file}").select(
            "*", "_metadata.row_index"
        )
        row_indices = (
            file_df.orderBy("user_id", "event_ts", "row_index")
            .select("row_index")
            .collect()
        )
        assert row_indices == sorted(row_indices)


def test_listed_file_sizes_match_snapshot(data, tmp_path):
    table = EventTable.create(
        data.spark, str(tmp_path / "ü 5%; x"), by_day=False, user_buckets=2
    )
    assert table.file_sizes(table.snapshot()) == {}
    table.append(data.events())
    table.append(data.events().filter("user_id IS NULL"))
    assert Compaction(table).run() == (3, 2)
    snapshot = table.snapshot()
    scanned_sizes = snapshot.rows.select("data_file", "file_bytes").distinct().collect()
    assert table.file_sizes(snapshot) == dict(scanned_sizes)


def test_compaction_skips_empty_files_and_preserves_null_and_duplicate_rows(
    spark, tmp_path
):
    table = EventTable.create(spark, str(tmp_path), by_day=False)
    assert Compaction(table).run() == (0, 0)
    nulls_df = spark.range(3).selectExpr("string(NULL) AS user_id")
    for _ in range(2):
        table.append(nulls_df.limit(0))
    assert Compaction(table).run() == (2, 2)
    table.append(nulls_df)
    assert Compaction(table).run() == (3, 3)
    table.append(nulls_df)
    assert Compaction(table).run() == (4, 3)
    assert_same_rows(
        table.read().select(*EVENTS.names), [dict.fromkeys(EVENTS.names)] * 6
    )


def test_erasure_removes_user_from_all_output_files(data, tmp_path, monkeypatch):
    spark = data.spark
    user_id = "u-000000000000"
    path = str(tmp_path / "kept")
    record = json.dumps({"user_id": user_id})
    # Synthetic log lines; the last two are deliberately truncated.
    user_entries = [{"row": {"user_id": "", "profile_id": user_id}}, {"body": record}]
    user_entries += [{"data": base64.b64encode(record.encode()).decode()}]
    other_lines = [
        '{"row":{"user_id":"other"}}',
        '{"row":null}',
        '{"body":"{\\"cut"}',
        '{"row":{"us',
    ]
    lines = spark.createDataFrame(
        zip([*map(json.dumps, user_entries), *other_lines]), "line_text string"
    )
    users = spark.createDataFrame([(user_id,), (user_id,), (None,)], "user_id string")
    sources = data.events(), data.profiles(), lines
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(ErrorLog, "append_lines", crash)
        erase_users(users, *sources, path)
    result = erase_users(users, *sources, path)

    expected = [
        row
        for row in table_rows(data.data_dir, "stored_events")
        if row["user_id"] != user_id
    ]
    assert_same_rows(result.events.read().select(*EVENTS.names), expected)
    assert Counter(row.line_text for row in result.errors.lines().collect()) == Counter(
        other_lines
    )
    assert {row.line_text for row in result.unchecked.lines().collect()} == set(
        other_lines[2:]
    )
    for file in Path(path).rglob("*.parquet"):
        assert user_id not in pq.ParquetFile(file).read()["user_id"].to_pylist()
    with pytest.raises(FileExistsError, match="new folder"):
        erase_users(
            spark.createDataFrame([("other",)], "user_id string"), *sources, path
        )


def test_new_session_reads_current_rows_by_table_name(data, tmp_path):
    events = EventTable.create(data.spark, str(tmp_path / "events"))
    profiles = ProfileTable(data.spark, str(tmp_path / "profiles"))
    Warehouse(data.spark, str(tmp_path / "names")).name_tables(events, profiles)
    for city in ("Before", "After"):
        events.replace(data.events().withColumn("city", F.lit(city)))
        profiles.upsert(data.profiles().withColumn("city", F.lit(city)))

    new_session = data.spark.newSession()
    Warehouse(new_session, str(tmp_path / "names")).attach()
    for name, source in (
        ("unified_events", data.events()),
        ("profiles", data.profiles()),
    ):
        city_counts = new_session.sql(
            f"SELECT city, count(*) FROM {name} GROUP BY city"
        )
        assert city_counts.collect() == [("After", source.count())]
        assert all(row.comment for row in new_session.sql(f"DESCRIBE {name}").take(14))
    single_day_df = new_session.sql(
        "SELECT * FROM unified_events WHERE event_date = '2024-01-31'"
    )
    assert get_file_scans(single_day_df)[0].folders == 1
