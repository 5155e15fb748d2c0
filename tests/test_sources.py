"""Tests for reading CSV files, ZIP archives and JSON arrays from tables and directories."""

import io
import json
import random
import tracemalloc
import zipfile
from itertools import repeat

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from eventmill.jobs.exports import extract_prefixes, split_arrays
from eventmill.schemas import BIGINT, TEXT, columns
from eventmill.sinks.error_log import ErrorLog
from eventmill.sources.buckets import FolderBucket, TableBucket, to_inline_objects
from eventmill.sources.exports import read_arrays
from eventmill.sources.tables import read_table, stream_table
from eventmill.streaming.runner import Schedule, finish, start_stream
from tests.brute_force import formats
from tests.brute_force.uploads import pieces_of, prefixes_of
from tests.support.frames import assert_same_rows, collect_rows, write_table
from tests.support.json_texts import array_texts, corrupt_text
from tests.support.scans import get_file_scans


def create_folder_bucket(spark, bucket_dir, files: dict[str, bytes]) -> FolderBucket:
    for name, content in files.items():
        (bucket_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (bucket_dir / name).write_bytes(content)
    return FolderBucket(spark, str(bucket_dir))


@pytest.mark.parametrize("block_bytes", [2, 7, 64])
@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(array_texts, min_size=40, max_size=40), seed=st.integers())
def test_blockwise_array_read_matches_whole_file_parse(spark, block_bytes, texts, seed):
    rng = random.Random(seed)
    texts = texts + [
        json.dumps(["\\" * count + '",', 1, {"a": "\\" * count}]) for count in range(9)
    ]
    texts += [corrupt_text(text, rng) for text in texts * 3] + [
        "[1,,2]",
        "[,1]",
        "[1,]",
        "[1],[2]",
    ]
    files_df = spark.createDataFrame(enumerate(texts), "file_id string, content string")
    arrays = read_arrays(to_inline_objects(files_df), block_bytes=block_bytes)
    parsed = {
        str(i): formats.parse_json_array(text.encode()) for i, text in enumerate(texts)
    }
    expected_statuses = {file_id: status for file_id, (status, _) in parsed.items()}
    assert dict(arrays.files.collect()) == expected_statuses
    expected = [
        {"file_id": file_id, "pos": pos, "text": text, "end_byte": end_byte}
        for file_id, (_, elements) in parsed.items()
        for pos, (text, end_byte) in enumerate(elements)
    ]
    assert_same_rows(arrays.elements.drop("summed_bytes"), expected)


RECORDS = [{"n": n, "t": "é]," * (n % 7)} for n in range(300)]
# All exports are synthetic, including the truncated file.
EXPORTS = {
    "in/big one.json": json.dumps(RECORDS, indent=1).encode(),
    "in/numbers.json": b"[" + b"1" * 99 + b"," + b"2" * 898 + b"e+5]",
    "in/cut.json": b'[{"a":1},{"b":',
    "object.json": b'{"a":[1,2]}',
}


@pytest.mark.parametrize(
    ("job", "expect", "logged"),
    [
        (
            split_arrays,
            pieces_of,
            ["broken_file in/cut.json", "not_an_array object.json"],
        ),
        (extract_prefixes, prefixes_of, ["no_complete_record object.json"] * 2),
    ],
)
def test_export_jobs_write_array_files_and_log_errors(
    spark, tmp_path, job, expect, logged
):
    objects_df = create_folder_bucket(spark, tmp_path / "exports", EXPORTS).objects()
    error_log = ErrorLog(spark, str(tmp_path / "errors"))
    result_df = job(
        objects_df, str(tmp_path / "out"), error_log, [100, 1000], block_bytes=128
    )
    expected = [
        row
        for name, content in EXPORTS.items()
        for row in expect(name, content, [100, 1000])
    ]
    assert_same_rows(result_df, expected)
    manifest_df = spark.read.json(
        [str(path) for path in tmp_path.glob("out/_manifest/*.json")]
    )
    written = [
        (f.file_id, (tmp_path / "out" / f.path).read_bytes())
        for f in manifest_df.collect()
    ]
    assert sorted(written) == sorted(
        (r["file_id"], r["array_json"].encode()) for r in expected
    )
    entries = error_log.entries("file_id string").collect()
    assert sorted(f"{entry.error} {entry.file_id}" for entry in entries) == logged


def test_split_arrays_does_not_overwrite_existing_files(spark, tmp_path):
    objects_df = create_folder_bucket(spark, tmp_path / "exports", EXPORTS).objects()
    with pytest.raises(FileExistsError):
        split_arrays(
            objects_df,
            str(tmp_path / "exports"),
            ErrorLog(spark, str(tmp_path / "errors")),
        )


def test_large_table_bucket_scans_only_files_with_requested_objects(
    spark, as_if_large, tmp_path
):
    for part in range(4):
        rows = [{"file_id": f"{i}-{part}", "content": b"x"} for i in range(150)]
        write_table(
            tmp_path / "objects.parquet" / f"{part}.parquet", "bucket_objects", rows
        )
    bucket = TableBucket(spark, str(tmp_path / "objects.parquet"))
    notifications_df = spark.range(151).selectExpr(
        "'text/csv' AS content_type", "id || '-2' AS file_id"
    )
    objects_df = bucket.fetch(notifications_df)
    assert [
        scan.files for scan in get_file_scans(objects_df) if "content" in scan.columns
    ] == [1]
    assert dict(objects_df.groupBy("n_bytes").count().collect()) == {1: 150, None: 1}


def test_batch_and_streaming_reads_preserve_partition_column(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = columns(file_id=TEXT, row_id=BIGINT)
    df = spark.createDataFrame([("007", 1), (None, 2)], schema)
    df.withColumn("day", F.lit(1)).write.partitionBy("day", "file_id").parquet(path)
    assert_same_rows(read_table(spark, path, schema), collect_rows(df))

    stream_df = stream_table(spark, path, schema)
    rows = []
    schedule = Schedule(str(tmp_path / "progress"))
    finish(
        start_stream(
            stream_df, lambda batch, _: rows.extend(collect_rows(batch)), schedule
        )
    )
    assert_same_rows(rows, collect_rows(df))
