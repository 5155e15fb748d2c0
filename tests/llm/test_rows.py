"""Test the helpers that limit skew and memory use in corpus operators."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventmill.llm.fitting import minimize
from eventmill.llm.rows import (
    ROWS_PER_RANGE,
    bounded_sample,
    repartition_by_hash_range,
    join_counted,
    pack_rows,
    hash_to_unit_interval,
    unpack_rows,
)
from eventmill.llm.sharing import PortableBroadcast
from eventmill.llm.texts import iter_bounded_slices, layout, iter_text_windows
from eventmill.llm.token_counts import UnigramCounter
from tests.support.frames import settings


def test_pack_and_unpack_preserve_special_and_duplicate_column_names(spark):
    df = spark.range(1).selectExpr(
        "1 AS row", "2 AS `a.b`", "3 AS x", "4 AS x", "map(1, 2) AS m"
    )
    result_df = unpack_rows(pack_rows(df, x=F.lit(5)), row=F.col("x"), new=F.lit(6))
    assert result_df.columns == ["row", "a.b", "x", "x", "m", "new"]
    assert tuple(result_df.first()) == (5, 2, 3, 4, {1: 2}, 6)


def test_hashes_map_into_the_unit_interval(spark):
    hashes_df = spark.createDataFrame([(-(2**63),), (0,), (2**63 - 1,)], "lot long")
    low, middle, high = (
        row[0]
        for row in hashes_df.select(hash_to_unit_interval(F.col("lot"))).collect()
    )
    assert (low, middle) == (0, 0.5) and 0.999 < high < 1


@pytest.mark.parametrize("n_rows", [0, 7, 50_000])
def test_bounded_sample_returns_rows_with_lowest_hashes(spark, n_rows):
    df = spark.range(n_rows)
    hash_col = F.xxhash64("id")
    assert bounded_sample(df, hash_col, 20, n_rows).collect() == df.orderBy(
        hash_col
    ).take(20)


def test_hash_range_size_stays_bounded_for_large_tables(spark):
    n_rows = 2_000_000
    partitioned_df = repartition_by_hash_range(
        spark.range(n_rows), F.xxhash64("id"), n_rows
    )
    range_sizes = [
        size for _, size in partitioned_df.groupBy("dealt_range").count().collect()
    ]
    assert sum(range_sizes) == n_rows
    assert max(range_sizes) < 1.2 * ROWS_PER_RANGE


def test_skewed_join_key_is_distributed_across_tasks(spark, as_if_large):
    df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_counted(
            df,
            df.groupBy("key").count(),
            ["key"],
            count="count",
            total=30_000,
            spread_by=F.xxhash64("id"),
        )
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 4


def test_portable_broadcast_deserializes_without_package_installed(spark):
    broadcast = PortableBroadcast(spark, UnigramCounter({"a": -1.0, "aa": -1.0}))
    script = """if True:
        import pickle, sys, pyarrow
        sys.modules["eventmill"] = None
        print(pickle.load(sys.stdin.buffer).count(pyarrow.array([b"aaa"]))[0])"""
    payload = Path(broadcast._broadcast._path).read_bytes()
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=payload) == b"2\n"
    )


def test_slices_and_windows_preserve_all_text():
    texts = pa.array([b"skipped", *[b"word " * 100_000] * 9, b"", b"end"])[1:]
    slices = list(iter_bounded_slices(texts, layout(texts)[1]))
    assert len(slices) > 1 and pa.concat_arrays(slices) == texts
    assert list(iter_text_windows(b"ab cd\nefgh i", 1)) == [
        b"ab ",
        b"cd\n",
        b"efgh ",
        b"i",
    ]


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 100.0, 10_000.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def compute_loss_and_gradient(point):
        return curvature @ (point - optimum) ** 2 / 2, curvature * (point - optimum)

    assert minimize(compute_loss_and_gradient, np.zeros(3), 100) == pytest.approx(
        optimum, abs=1e-2
    )
