"""Churn prediction: score subscribers by their risk of cancellation or expiry."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.functions.times import DAY, timestamp_literal, to_micros
from eventmill.models.regression import USAGE_EVENTS, fit_and_score, log_count
from eventmill.vocabulary import (
    APP,
    BILLING_ISSUE,
    CANCELLED,
    EXPIRED,
    ONE_TIME_PURCHASE,
    RENEWED,
    STARTED,
)

_ACTIVE_CONDITION = f"event_name IN ('{STARTED}', '{RENEWED}')"
_CHURN_CONDITION = f"event_name IN ('{CANCELLED}', '{EXPIRED}')"
_RECENT_DAYS = 21
_DEFAULT_RECENCY_DAYS = 365


def churn_scores(
    events: DataFrame, cutoff: datetime, horizon_days: int = 30, past_cutoffs: int = 4
) -> DataFrame:
    """Return churn probability and outcome within the horizon for each subscriber at the cutoff.

    The model is trained on snapshots at earlier cutoffs, spaced one horizon apart, whose labels
    are all known by ``cutoff``. All snapshots are computed in a single pass over the events.
    """
    cutoff_us = to_micros(cutoff)
    horizon = horizon_days * DAY
    cutoffs = [
        cutoff_us - steps_back * horizon for steps_back in range(past_cutoffs + 1)
    ]
    features = _features()
    subscribers = materialize(
        events.filter(
            F.isnotnull("user_id")
            & (F.col("event_ts") < timestamp_literal(cutoff_us + horizon))
        )
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .withColumn("age", F.col("cutoff") - F.unix_micros("event_ts"))
        .filter(F.col("age") > -horizon)
        .groupBy("user_id", "cutoff")
        .agg(
            F.expr(f"{_recency_expr(_ACTIVE_CONDITION)} AS good_age"),
            F.expr(f"{_recency_expr(_CHURN_CONDITION)} AS bad_age"),
            F.expr(f"count_if(age <= 0 AND {_CHURN_CONDITION}) > 0 AS churned"),
            *[value.alias(name) for name, value in features.items()],
        )
        .filter("good_age <= coalesce(bad_age, good_age)")
    )
    train_df = subscribers.filter(F.col("cutoff") < cutoff_us).selectExpr(
        "*", "double(churned) AS label"
    )
    scoring_df = subscribers.filter(F.col("cutoff") == cutoff_us)
    scored = fit_and_score(train_df, scoring_df, list(features), "binomial")
    return scored.selectExpr("user_id", "churned", "score AS churn_score")


def _recency_expr(condition: str) -> str:
    return f"min(if(age > 0 AND {condition}, age, NULL))"


def _features() -> dict[str, Column]:
    """Build feature aggregates over the events before a cutoff (those with a positive ``age``)."""

    def log_days(age_expr: str) -> Column:
        return F.expr(f"log1p(least({age_expr} / {DAY}, {_DEFAULT_RECENCY_DAYS}))")

    is_recent = f"age BETWEEN 1 AND {_RECENT_DAYS * DAY}"
    avg_price = f"avg(if(age > 0 AND {_ACTIVE_CONDITION}, double(proceeds_usd), NULL))"
    return {
        **{
            name: log_count(f"{is_recent} AND event_name = '{name}'")
            for name in USAGE_EVENTS
        },
        "billing_issues": log_count(f"{is_recent} AND event_name = '{BILLING_ISSUE}'"),
        "recent_payments": log_count(f"{is_recent} AND {_ACTIVE_CONDITION}"),
        "payments": log_count(f"age > 0 AND {_ACTIVE_CONDITION}"),
        "extra_purchases": log_count(f"age > 0 AND event_name = '{ONE_TIME_PURCHASE}'"),
        "earlier_churns": log_count(f"age > 0 AND {_CHURN_CONDITION}"),
        "app_events": log_count(f"age > 0 AND source = '{APP}'"),
        "idle_days": log_days(_recency_expr(f"source = '{APP}'")),
        "days_since_payment": log_days(_recency_expr(_ACTIVE_CONDITION)),
        "days_since_first_payment": log_days(
            f"max(if(age > 0 AND {_ACTIVE_CONDITION}, age, NULL))"
        ),
        "price": F.expr(f"log1p(greatest({avg_price}, 0))"),
    }
