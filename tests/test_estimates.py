"""Validate sketches against exact counts and models against held-out outcomes."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmill.models.churn import churn_scores
from eventmill.models.newcomers import conversion_scores, value_estimates
from eventmill.models.regression import fit_and_score
from eventmill.models.segments import ACTIVITIES
from eventmill.plans import estimates
from eventmill.plans.dataset import Dataset
from tests.brute_force import formats
from tests.brute_force.profiles import get_sorted_valid_messages
from tests.brute_force.rows import (
    DAY,
    FIRST_EVENT_NAMES,
    PURCHASE_EVENT_NAMES,
    SECOND,
    group_by_user,
    read_distinct_stored_events,
    groups,
    parse_event_parameters,
)
from tests.support.frames import (
    assert_same_rows,
    collect_rows,
    table_rows,
    write_dataset,
)


@pytest.fixture(params=["large", "odd"])
def data_dir(request, sample_data, odd_data) -> str:
    return str(sample_data / "sf0.1") if request.param == "large" else odd_data


def events_by_user(data_dir: str, distinct: bool = False) -> dict[str, list[dict]]:
    if distinct:
        return group_by_user(read_distinct_stored_events(data_dir))
    return group_by_user(table_rows(data_dir, "stored_events"))


def index_by_key(df, n_key_columns: int) -> dict:
    """Collect rows into a dict keyed by the first ``n_key_columns`` columns."""
    return {itemgetter(*range(n_key_columns))(row): row for row in df.collect()}


def test_approx_reach_is_within_five_percent(spark, data_dir):
    users_by_key = defaultdict(list)
    for user_id, rows in events_by_user(data_dir).items():
        for row in rows:
            day = row["event_ts"].date()
            for period in (("day", day), ("month", day.replace(day=1)), ("all", None)):
                users_by_key[row["event_name"], *period].append(user_id)
    result = index_by_key(estimates.approx_event_reach(spark, data_dir), 3)
    assert result.keys() == users_by_key.keys()
    for key, user_ids in users_by_key.items():
        assert result[key].n_rows == len(user_ids)
        assert result[key].approx_users == pytest.approx(len(set(user_ids)), rel=0.05)


def test_delay_percentiles_are_within_rank_tolerance(spark, data_dir):
    messages_by_name = groups(
        get_sorted_valid_messages(data_dir), itemgetter("event_name")
    )
    result = index_by_key(estimates.approx_trigger_delay(spark, data_dir), 1)
    assert result.keys() == messages_by_name.keys()
    for name, messages in messages_by_name.items():
        delays = sorted(
            (row["publish_time"] - row["event_ts"]) // SECOND for row in messages
        )
        assert result[name].n_messages == len(delays)
        for percentile in (50, 90, 99):
            estimate = result[name][f"p{percentile}_seconds"]
            tolerance = 0.002 * len(delays) + 1
            min_rank = bisect_left(delays, estimate) + 1
            max_rank = bisect_right(delays, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(delays)
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_heavy_users_and_no_light_users(spark, data_dir):
    counts, totals = Counter(), Counter()
    for user_id, rows in events_by_user(data_dir).items():
        for row in rows:
            week = (row["event_ts"] - row["event_ts"].weekday() * DAY).date()
            counts[row["source"], week, user_id] += 1
            totals[row["source"], week] += 1
    result = index_by_key(estimates.approx_heavy_users(spark, data_dir), 3)
    assert {
        key for key, n in counts.items() if n >= 0.01 * totals[key[:2]]
    } <= result.keys()
    for key, row in result.items():
        assert row.n_total == totals[key[:2]]
        assert counts[key] >= 0.005 * row.n_total >= abs(row.approx_rows - counts[key])


def test_parameter_cardinalities_are_within_five_percent(spark, data_dir):
    values_by_key = defaultdict(list)
    for row in table_rows(data_dir, "stored_events"):
        for key, value in parse_event_parameters(row).items():
            if (text := formats.as_text(value)) is not None:
                values_by_key[key].append(text)
    result = index_by_key(estimates.approx_parameter_cardinality(spark, data_dir), 1)
    assert result.keys() == values_by_key.keys()
    for key, values in values_by_key.items():
        assert result[key].n_values == len(values)
        assert result[key].approx_distinct == pytest.approx(len(set(values)), rel=0.05)


def assert_min_roc_auc(scores: list[float], labels: list[bool], min_auc: float) -> None:
    """Assert scores are in [0, 1] and, given 100+ samples per class, ROC AUC >= ``min_auc``."""
    scores = np.array(scores)
    labels = np.array(labels, bool)
    assert ((scores >= 0) & (scores <= 1)).all()
    if min(labels.sum(), (~labels).sum()) >= 100:
        pairwise_signs = np.sign(np.subtract.outer(scores[labels], scores[~labels]))
        assert (pairwise_signs.mean() + 1) / 2 >= min_auc


def get_event_timestamps(rows: list[dict], *event_names: str) -> list[datetime]:
    return [row["event_ts"] for row in rows if row["event_name"] in event_names]


def test_churn_scores_predict_next_month_churn(spark, data_dir):
    cutoff = estimates.CHURN_CUTOFF
    min_ts = datetime.min.replace(tzinfo=UTC)
    expected = []
    for user_id, rows in events_by_user(data_dir).items():
        payment_times = get_event_timestamps(
            rows, "subscription_started", "subscription_renewed"
        )
        prior_payments = [t for t in payment_times if t < cutoff]
        churn_times = get_event_timestamps(
            rows, "subscription_cancelled", "subscription_expired"
        )
        if prior_payments and max(prior_payments) >= max(
            (t for t in churn_times if t < cutoff), default=min_ts
        ):
            churned = any(cutoff <= t < cutoff + 30 * DAY for t in churn_times)
            expected.append({"user_id": user_id, "churned": churned})
    rows = collect_rows(estimates.predict_churn(spark, data_dir))
    scores = [row.pop("churn_score") for row in rows]
    assert_min_roc_auc(scores, [row["churned"] for row in rows], 0.65)
    assert_same_rows(rows, expected)


def iter_new_users(data_dir: str, start: datetime, end: datetime):
    for user_id, rows in events_by_user(data_dir, distinct=True).items():
        if (
            start
            <= (
                opened_at := min(
                    get_event_timestamps(rows, *FIRST_EVENT_NAMES), default=end
                )
            )
            < end
        ):
            yield {"user_id": user_id, "opened_at": opened_at}, rows


def test_conversion_scores_predict_held_out_cohort(spark, data_dir):
    expected = []
    for user, rows in iter_new_users(data_dir, *estimates.CONVERSION_COHORT):
        delays = [
            ts - user["opened_at"]
            for ts in get_event_timestamps(rows, *PURCHASE_EVENT_NAMES)
        ]
        time_to_purchase = min(delays, default=timedelta.max)
        if time_to_purchase >= DAY:
            expected.append(user | {"converted": time_to_purchase < 30 * DAY})
    rows = collect_rows(estimates.predict_conversion(spark, data_dir))
    scores = [row.pop("conversion_score") for row in rows]
    assert_min_roc_auc(scores, [row["converted"] for row in rows], 0.6)
    assert_same_rows(rows, expected)


def test_lifetime_value_identifies_top_quintile_and_approximates_total(spark, data_dir):
    expected = []
    for user, rows in iter_new_users(data_dir, *estimates.VALUE_COHORT):
        window_rows = [
            row
            for row in rows
            if 7 * DAY <= row["event_ts"] - user["opened_at"] < 45 * DAY
        ]
        expected.append(
            user | {"actual_usd": sum(row["proceeds_usd"] or 0 for row in window_rows)}
        )
    result_df = estimates.predict_lifetime_value(spark, data_dir)
    rows = collect_rows(result_df.orderBy(F.desc("predicted_usd"), "user_id"))
    predicted = np.array([row.pop("predicted_usd") for row in rows])
    actual = np.array([float(row["actual_usd"]) for row in rows])
    assert_same_rows(rows, expected)
    assert (np.isfinite(predicted) & (predicted >= 0)).all()
    if len(rows) >= 500:
        assert actual[: len(rows) // 5].sum() >= 0.4 * actual.sum()
        assert 0.5 <= predicted.sum() / actual.sum() <= 2


@pytest.mark.parametrize(
    ("model", "dates", "observed_days"),
    [
        (churn_scores, [estimates.CHURN_CUTOFF], None),
        (conversion_scores, estimates.CONVERSION_COHORT, 1),
        (value_estimates, estimates.VALUE_COHORT, 7),
    ],
)
def test_scores_have_no_future_data_leakage(
    spark, sample_data, model, dates, observed_days
):
    events_df = Dataset(spark, sample_data / "sf0.01").events()
    is_known = F.col("event_ts") < dates[0]
    if observed_days:
        is_observed = F.expr(f"event_ts < opened + INTERVAL {24 * observed_days} HOURS")
        is_known |= (F.col("opened") >= dates[0]) & is_observed
    first_events_df = events_df.filter(F.col("event_name").isin(*FIRST_EVENT_NAMES))
    first_opens_df = first_events_df.groupBy("user_id").agg(
        F.min("event_ts").alias("opened")
    )
    past_df = (
        events_df.join(first_opens_df, "user_id", "left")
        .filter(is_known)
        .drop("opened")
    )
    full_scores, past_scores = (
        {row[0]: row[-1] for row in model(df, *dates).collect()}
        for df in (events_df, past_df)
    )
    assert len(set(full_scores.values())) > 10
    assert past_scores == pytest.approx(full_scores, rel=1e-9)


def test_segments_have_low_variance_and_correct_centroid_distances(spark, data_dir):
    counts = {
        user_id: np.array(
            [
                sum(r["event_name"] == a and r["source"] == "json" for r in rows)
                for a in ACTIVITIES
            ]
        )
        for user_id, rows in events_by_user(data_dir, distinct=True).items()
    }
    result = estimates.segment_users(spark, data_dir).collect()
    active_users = [(user_id, n.sum()) for user_id, n in counts.items() if n.sum() >= 5]
    assert sorted(row[:2] for row in result) == sorted(active_users)
    points = np.array([counts[row.user_id] / row.n_events for row in result])
    segments = np.array([row.segment for row in result])
    centroids = {
        segment: points[segments == segment].mean(axis=0) for segment in set(segments)
    }
    distances = np.linalg.norm(
        points - [centroids[segment] for segment in segments], axis=1
    )
    assert [row.centre_distance for row in result] == pytest.approx(distances)
    assert len({(*point, s) for point, s in zip(points, segments)}) == len(
        set(map(tuple, points))
    )
    if len(result) >= 100:
        assert centroids.keys() == {0, 1, 2, 3}
        assert (distances**2).sum() <= 0.55 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("searches", [[1], [1, 1], [1, 2, 3]])
def test_one_segment_per_distinct_point_when_fewer_than_k(spark, tmp_path, searches):
    events = [
        {
            "user_id": f"u-{i}",
            "source": "json",
            "event_name": name,
            "event_datetime": ts,
        }
        for i, count in enumerate(searches)
        for ts, name in enumerate([*ACTIVITIES, *["search"] * count])
    ]
    result_df = estimates.segment_users(
        spark, write_dataset(tmp_path, {"stored_events": events})
    )
    rows = result_df.collect()
    assert len({row.segment for row in rows}) == len(set(searches))
    assert [row.centre_distance for row in rows] == [0] * len(searches)


@pytest.mark.parametrize(
    ("family", "label"),
    [
        ("binomial", "id >= 20"),
        ("binomial", "id = 39"),
        ("poisson", "if(id = 39, 1e28, 0)"),
        ("poisson", "if(id = 7, 1e15, id % 3)"),
        ("poisson", "if(id = 39, 1e-9, 0)"),
    ],
)
def test_scores_stay_in_range_for_separable_and_extreme_labels(spark, family, label):
    features = {"x": "double(id)", "same_x": "double(id)", "rare": "double(id = 39)"}
    users_df = spark.range(-50, 5000).withColumns(
        {name: F.expr(x) for name, x in features.items()}
    )
    train_df = users_df.filter("id BETWEEN 0 AND 39").selectExpr(
        "*", f"double({label}) AS label"
    )
    max_label = train_df.agg(F.max("label")).first()[0]
    scored_rows = fit_and_score(train_df, users_df, list(features), family).collect()
    assert all(0 <= row.score <= max_label for row in scored_rows)


def test_predicted_total_matches_actual_with_skewed_labels(spark):
    users_df = spark.range(1000).selectExpr(
        "double(id % 10 = 0) AS is_keen",
        "double(id % 7) AS x",
        "1 + 299 * is_keen AS label",
    )
    scored_df = fit_and_score(users_df, users_df, ["is_keen", "x"], "poisson")
    assert scored_df.agg(F.sum("score")).first()[0] == pytest.approx(30_900, rel=0.01)


def test_poisson_regression_handles_extreme_outlier(spark):
    users_df = spark.range(20_000).selectExpr(
        "id = 0 AS is_shared",
        "double(id % 10 = 0) AS is_keen",
        "log1p(if(is_shared, 100000, int(id % 101 = 1))) AS crashes",
        "if(is_shared, 100000, 20 * is_keen) AS label",
    )
    scored_df = fit_and_score(users_df, users_df, ["is_keen", "crashes"], "poisson")
    scores = dict(scored_df.groupBy("label").avg("score").collect())
    assert scores == pytest.approx({0: 0, 20: 20, 100_000: 100_000}, rel=0.01, abs=0.01)
