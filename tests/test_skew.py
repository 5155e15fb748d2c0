"""Test that skew-aware operators match the standard ones and distribute hot keys across tasks."""

import random
from collections import Counter
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmill.analytics import journeys
from eventmill.folders import materialize
from eventmill.functions.times import HOUR, MINUTE
from eventmill.operators import ordered
from eventmill.operators.as_of import as_of_join
from eventmill.operators.components import connected_components
from eventmill.operators.skew import HotKeys, lookup_join
from eventmill.plans.dataset import Dataset
from tests.brute_force.catalog import EXPECTED
from tests.support.frames import assert_same_rows, collect_rows, settings


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the keys are 0 and a tenth of the rest are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 500 END"
    return spark.range(30_000, numPartitions=16).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def dimension(spark):
    return spark.range(0, 500, 2).selectExpr("id AS key", "id * 7 AS value")


def get_max_hot_key_share(df) -> float:
    """Return the largest fraction of hot-key rows handled by a single task in the final stage."""
    rows = collect_rows(df.withColumn("task", F.spark_partition_id()))
    counts_by_task = Counter(row["task"] for row in rows if row["key"] == 0)
    return max(counts_by_task.values()) / counts_by_task.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(as_if_large, facts, dimension, how):
    assert len(HotKeys.find(facts, ["key"]).ways) == 2
    expected = collect_rows(facts.join(dimension, "key", how))
    assert_same_rows(lookup_join(facts, dimension, ["key"], how), expected)


def test_salted_join_distributes_hot_key_across_tasks(
    spark, as_if_large, facts, dimension
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (facts, facts.coalesce(1)):
            assert get_max_hot_key_share(lookup_join(df, dimension, ["key"])) < 0.5


def test_small_dimension_is_broadcast_without_salt(facts, dimension):
    plan = (
        lookup_join(facts, dimension, ["key"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.fixture
def series(spark):
    rng = random.Random(3)
    amounts = [None, Decimal("0.000000001"), Decimal(-2), Decimal(5)]
    rows = [
        (
            rng.choice(["hot", "hot", "a", "b", None]),
            rng.randrange(-50, 200),
            i,
            rng.choice(amounts),
        )
        for i in range(600)
    ]
    return spark.createDataFrame(
        rows, "key string, time long, no long, amount decimal(38,9)"
    )


def test_sliced_scans_match_standard_window_functions(as_if_large, series):
    amount, row_id = F.col("amount"), F.col("no")
    window = Window.partitionBy("key").orderBy("time", "no")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "last": (
            ordered.last_before(amount),
            F.last(amount, ignorenulls=True).over(preceding),
        ),
        "previous": (ordered.last_before(row_id), F.lag(row_id).over(window)),
        "least": (ordered.min_before(amount), F.min(amount).over(preceding)),
        "count": (ordered.running_count(row_id), F.sum(row_id).over(window)),
        "overall": (
            ordered.total_count(row_id),
            F.sum(row_id).over(Window.partitionBy("key")),
        ),
        "summed": (
            ordered.running_amount(amount),
            F.zeroifnull(F.sum(amount).over(window)),
        ),
        "next": (ordered.next_value(row_id), F.lead(row_id).over(window)),
    }
    scans = {name: scan for name, (scan, _) in cases.items()}
    expected_df = series.withColumns({name: expr for name, (_, expr) in cases.items()})
    sliced_df = ordered.SlicedWindow(["key"], ["time", "no"]).apply(series, **scans)
    assert_same_rows(sliced_df, collect_rows(expected_df))


def test_sliced_window_distributes_hot_key_across_tasks(spark, as_if_large, facts):
    window = ordered.SlicedWindow(["key"], ["id"])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_hot_key_share(
                window.apply(facts, n=ordered.running_count(F.lit(1)))
            )
            < 0.5
        )


@pytest.mark.parametrize("within", [None, HOUR, 7 * MINUTE])
def test_as_of_join_matches_brute_force(spark, as_if_large, within):
    rng = random.Random(5)

    def generate_rows(count):
        keys = ["hot", "a", "b", None]
        return [
            (i, rng.choice(keys), rng.randrange(-99, 900) * MINUTE)
            for i in range(count)
        ]

    hot_rows = [(i, "hot", 500 * MINUTE) for i in range(1000, 1400)]
    probes = generate_rows(600) + hot_rows
    changes = generate_rows(90)
    dfs = [create_materialized_df(spark, rows) for rows in (probes, changes)]
    time_col = F.col("time")
    joined_df = as_of_join(*dfs, "key", time_col, time_col, F.col("no"), within)

    def find_match(key, ts):
        candidates = [(t, i) for i, k, t in changes if key and k == key and t <= ts]
        return max(
            (c for c in candidates if not within or ts - c[0] <= within), default=[None]
        )[-1]

    assert (
        "CASE WHEN (xxhash64" in joined_df._jdf.queryExecution().analyzed().toString()
    )
    assert_same_rows(
        joined_df,
        [dict(no=i, key=k, time=t, match=find_match(k, t)) for i, k, t in probes],
    )


def create_materialized_df(spark, rows):
    return materialize(spark.createDataFrame(rows, "no long, key string, time long"))


@pytest.mark.parametrize("edges_per_task", [16, 100, 10**6])
def test_connected_components_of_chain_star_and_isolated_node(
    spark, as_if_large, edges_per_task
):
    chain = [(f"chain-{i}", f"chain-{i + 1}") for i in range(200)]
    star = [(f"star-{i}", "star-centre") for i in range(300)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (None, "loner-0")], "node string, other string"
    )
    labels = dict(connected_components(edges_df, edges_per_task).collect())
    assert len(labels) == 201 + 301 + 1
    assert len(set(labels.values())) == 3
    assert all(
        node.split("-")[0] == label.split("-")[0] for node, label in labels.items()
    )


def test_purchase_probabilities_when_event_names_exceed_matrix_limit(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.001")
    expected = list(EXPECTED["journey_purchase_probability"](data_dir))
    result_df = journeys.compute_purchase_probabilities(
        Dataset(spark, data_dir).events(), len(expected) // 2
    )
    assert_same_rows(result_df, expected)


def test_long_markov_chain_is_solved_in_few_passes(spark, monkeypatch):
    chain = [(f"n{i}", f"n{i + 1}", 999, 0) for i in range(1999)]
    exits = [(f"n{i}", None, 1, int(i == 1999)) for i in range(2000)]
    self_loop = [("loop", "loop", 5, 0), ("loop", None, 1, 0)]
    schema = "event_name string, next_name string, n long, n_direct long"
    transitions_df = materialize(
        spark.createDataFrame([*chain, *exits, *self_loop], schema)
    )
    blocks_spy = Mock(wraps=journeys._independent_blocks)
    monkeypatch.setattr(journeys, "_independent_blocks", blocks_spy)
    result_df = journeys.solve_absorption_probabilities(
        transitions_df, names_per_task=500
    )
    actual = dict(result_df.select("event_name", "purchase_probability").collect())
    assert actual.pop("loop") == 0
    assert actual == pytest.approx(
        {f"n{i}": 0.999 ** (1999 - i) for i in range(2000)}, rel=1e-9
    )
    assert blocks_spy.call_count <= 4
