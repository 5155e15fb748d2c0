"""Conversion and revenue prediction for new users, based on their first days of activity.

To avoid data leakage, both models are trained only on users whose outcome window had closed by
the time the first scored user arrived.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.analytics.revenue import get_payment_events
from eventmill.folders import materialize
from eventmill.functions.amounts import total
from eventmill.functions.times import DAY, HOUR, timestamp_literal, to_micros
from eventmill.models.regression import USAGE_EVENTS, fit_and_score, log_count
from eventmill.operators.skew import lookup_join
from eventmill.vocabulary import APP, CANCELLED, EXPIRED, FIRST_EVENTS, PURCHASES


def conversion_scores(
    events: DataFrame,
    opened_from: datetime,
    opened_before: datetime,
    observed_days: int = 1,
    horizon_days: int = 30,
) -> DataFrame:
    """Predict conversion by the horizon for users with no purchase in the observation window."""
    observation_us = observed_days * DAY
    horizon = horizon_days * DAY
    features = _usage_features(observation_us)
    first_purchase = F.min(F.when(F.col("event_name").isin(*PURCHASES), F.col("age")))
    new_users = materialize(
        _filter_to_horizon(events, events, opened_before, horizon)
        .groupBy("user_id", "opened_at")
        .agg(
            first_purchase.alias("bought"),
            *[v.alias(name) for name, v in features.items()],
        )
        .filter(F.isnull("bought") | (F.col("bought") >= observation_us))
        .selectExpr(
            "*",
            "bought IS NOT NULL AS converted",
            "double(bought IS NOT NULL) AS label",
        )
    )
    scored = _train_and_score_cohort(
        new_users, opened_from, horizon, features, "binomial"
    )
    return scored.selectExpr(
        "user_id", "opened_at", "converted", "score AS conversion_score"
    )


def value_estimates(
    events: DataFrame,
    opened_from: datetime,
    opened_before: datetime,
    observed_days: int = 7,
    horizon_days: int = 45,
) -> DataFrame:
    """Return predicted and actual proceeds per new user, from end of observation to the horizon."""
    observation_us = observed_days * DAY
    horizon = horizon_days * DAY
    early_usd = f"double(sum(if(age < {observation_us}, proceeds_usd, NULL)))"
    features = {
        **_usage_features(observation_us),
        **{
            name: F.expr(
                f"double(count_if(age < {observation_us} AND event_name = '{name}') > 0)"
            )
            for name in (*PURCHASES, CANCELLED, EXPIRED)
        },
        "early_proceeds": F.expr(f"log1p(greatest({early_usd}, 0))"),
    }
    # Only payments need deduplication, which avoids shuffling the far more numerous app events.
    non_payments = events.filter(F.isnull("proceeds_usd")).drop("event_parameters")
    later_usd = total(F.when(F.col("age") >= observation_us, F.col("proceeds_usd")))
    new_users = materialize(
        _filter_to_horizon(
            non_payments.unionByName(get_payment_events(events)),
            events,
            opened_before,
            horizon,
        )
        .groupBy("user_id", "opened_at")
        .agg(
            later_usd.alias("actual_usd"),
            *[v.alias(name) for name, v in features.items()],
        )
        .selectExpr("*", "greatest(double(actual_usd), 0) AS label")
    )
    scored = _train_and_score_cohort(
        new_users, opened_from, horizon, features, "poisson"
    )
    return scored.selectExpr(
        "user_id", "opened_at", "actual_usd", "score AS predicted_usd"
    )


def _filter_to_horizon(
    df: DataFrame, events: DataFrame, opened_before: datetime, horizon: int
) -> DataFrame:
    """Keep rows before each user's horizon, adding ``opened_at`` and ``age`` relative to it."""
    end = to_micros(opened_before)
    first_opens = (
        events.filter(
            F.col("event_name").isin(*FIRST_EVENTS)
            & (F.col("event_ts") < timestamp_literal(end))
        )
        .groupBy("user_id")
        .agg(F.min("event_ts").alias("opened_at"))
    )
    candidates = df.filter(F.col("event_ts") < timestamp_literal(end + horizon))
    return (
        lookup_join(candidates, first_opens, ["user_id"], "inner")
        .withColumn("age", F.unix_micros("event_ts") - F.unix_micros("opened_at"))
        .filter(F.col("age") < horizon)
    )


def _usage_features(observation_us: int) -> dict[str, Column]:
    in_window = f"age < {observation_us}"
    last_use = f"max(if({in_window} AND source = '{APP}', age, 0))"
    return {
        **{
            name: log_count(f"{in_window} AND event_name = '{name}'")
            for name in USAGE_EVENTS
        },
        "app_events": log_count(f"{in_window} AND source = '{APP}'"),
        "hours_to_last_use": F.expr(f"log1p(greatest({last_use}, 0) / {HOUR})"),
    }


def _train_and_score_cohort(
    new_users: DataFrame,
    opened_from: datetime,
    horizon: int,
    features: dict,
    family: str,
) -> DataFrame:
    start = to_micros(opened_from)
    train_df = new_users.filter(
        F.col("opened_at") <= timestamp_literal(start - horizon)
    )
    scoring_df = new_users.filter(F.col("opened_at") >= timestamp_literal(start))
    return fit_and_score(train_df, scoring_df, list(features), family)
