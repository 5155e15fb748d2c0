"""Approximate aggregations that merge fixed-size sketches instead of shuffling raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.functions.flatten import top_level_leaves
from eventmill.functions.times import seconds_between, utc_day, utc_week
from eventmill.operators.triggers import decode_messages, filter_valid_messages
from eventmill.sizes import ensure_parallelism

# 2^14 registers give distinct counts a standard error of 0.8 percent.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Enough counters to keep the frequency error below 0.1 percent of the total row count.
_MAX_TRACKED_USERS = 3000


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Build a row count and HLL sketch of users per event name and day. Persist these for reuse."""
    return (
        events.filter(F.isnotnull("user_id"))
        .groupBy("event_name", utc_day("event_ts").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_BITS).alias("users"),
        )
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per event name by day, by month and overall.

    Only the output of ``build_daily_reach_sketches`` is required.
    """
    periods_sql = """stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', date(NULL))
        AS (grain, period_start)"""
    return (
        daily_sketches.selectExpr("event_name", "n_rows", "users", periods_sql)
        .groupBy("event_name", "grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_trigger_latency(
    messages: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of event-to-trigger-message latency in seconds, per event name."""
    delay = seconds_between("event_ts", "publish_time").alias("delay")
    quantiles = F.percentile_approx(
        "delay", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_valid_messages(decode_messages(messages))
        .select("message_id", "event_name", delay)
        .distinct()
        .groupBy("event_name")
        .agg(
            F.count("*").alias("n_messages"),
            *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users who account for at least ``min_share`` of the rows per feed and week.

    The result may include false positives, but none with less than half of ``min_share``.
    """
    threshold = 0.75 * min_share
    k = int(1 / threshold) + 1
    top_k = F.expr(f"approx_top_k(user_id, {k}, {max(_MAX_TRACKED_USERS, 20 * k)})")
    return (
        events.filter(F.isnotnull("user_id"))
        .groupBy("source", utc_week("event_ts").alias("week_start"))
        .agg(top_k.alias("top"), F.count("*").alias("n_total"))
        .selectExpr(
            "source", "week_start", "inline(top) AS (user_id, approx_rows)", "n_total"
        )
        .filter(F.col("approx_rows") >= threshold * F.col("n_total"))
    )


def estimate_parameter_cardinalities(events: DataFrame) -> DataFrame:
    """Compute the non-null count and approximate distinct count per flattened parameter key."""
    parameters = ensure_parallelism(events.select("event_parameters").dropna())
    sketch = F.hll_sketch_agg(F.xxhash64("value_text"), _HLL_BITS)
    return (
        parameters.select(F.inline(top_level_leaves("event_parameters")))
        .filter(F.isnotnull("value_text"))
        .groupBy("flat_key")
        .agg(
            F.count("*").alias("n_values"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )
    )
