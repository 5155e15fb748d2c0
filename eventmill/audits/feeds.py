"""Ingestion latency and completeness checks for the app and billing feeds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.functions.times import seconds_between, utc_day
from eventmill.operators.ordered import SlicedWindow, total_count, running_count
from eventmill.operators.records import parse_app_events, parse_billing_events
from eventmill.schemas import EVENTS

LATE_THRESHOLD_SECONDS = 86_400


def compute_ingestion_latency(
    subscription_rows: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute exact percentiles of ingestion latency in seconds, per landing date and feed.

    Percentiles come from a cumulative histogram of delays to avoid holding a full day in memory.
    """
    group_keys = ["landed_date", "source"]
    delay = F.col("delay")
    latency_cols = [
        utc_day("landed_at").alias("landed_date"),
        "source",
        seconds_between("event_ts", "landed_at").alias("delay"),
    ]
    histogram = (
        parse_billing_events(subscription_rows)
        .select(*latency_cols)
        .union(parse_app_events(records).select(*latency_cols))
        .groupBy(*group_keys, "delay")
        .count()
    )
    event_count = F.col("count")
    ranked = SlicedWindow(group_keys, ["delay"]).apply(
        histogram, rank=running_count(event_count), n=total_count(event_count)
    )

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, event_count).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("rank") * 100 >= F.col("n") * percent, delay))

    return ranked.groupBy(*group_keys).agg(
        F.sum(event_count).alias("n_events"),
        count_events_if(delay < 0).alias("n_future"),
        count_events_if(delay > LATE_THRESHOLD_SECONDS).alias("n_late"),
        percentile(50).alias("p50_seconds"),
        percentile(95).alias("p95_seconds"),
        F.max(delay).alias("max_seconds"),
    )


def check_daily_volumes(
    events: DataFrame,
    baseline_weeks: int = 4,
    tolerance: float = 1.5,
    max_duplicate_rate: float = 0.25,
) -> DataFrame:
    """Check each feed's daily row counts, from its first date to the latest date of any feed.

    The baseline is the median count of the previous ``baseline_weeks`` non-empty days on the same
    weekday, so an outage of any length does not lower it. ``status`` is the first rule that matches:

    * ``repeated``: the fraction of duplicate rows exceeds ``max_duplicate_rate``.
    * ``no_history``: fewer than half of the ``baseline_weeks`` are available for comparison.
    * ``missing``, ``low``, ``high``: there are no rows, or the count deviates from the baseline by
      more than a factor of ``tolerance``.
    * ``normal``.
    """
    row_hash = F.unhex(
        F.md5(F.to_json(F.struct(*EVENTS.names, F.unix_micros("event_ts"))))
    )
    daily_counts = materialize(
        events.groupBy("source", utc_day("event_ts").alias("event_date")).agg(
            F.count("*").alias("n_events"),
            (F.count("*") - F.count_distinct(row_hash)).alias("n_repeats"),
        )
    )
    last_day = daily_counts.select(F.max("event_date")).scalar()
    date_spine = (
        daily_counts.groupBy("source")
        .agg(F.min("event_date").alias("first_day"))
        .withColumn("last_day", last_day)
        .select(
            "source", F.explode(F.sequence("first_day", "last_day")).alias("event_date")
        )
    )
    weekday_window = Window.partitionBy("source", F.weekday("event_date")).orderBy(
        "event_date"
    )
    recent_counts = F.collect_list("n_events").over(
        weekday_window.rowsBetween(1 - baseline_weeks, 0)
    )
    prior_counts = F.last("recent", True).over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    median_sql = "(get(earlier, (size(earlier) - 1) div 2) + get(earlier, size(earlier) div 2)) / 2"
    n_events = F.col("n_events")
    baseline = F.col("usual_events")
    status = (
        F.when(F.col("n_repeats") > n_events * max_duplicate_rate, "repeated")
        .when(baseline.isNull(), "no_history")
        .when(n_events == 0, "missing")
        .when(n_events * tolerance < baseline, "low")
        .when(n_events > baseline * tolerance, "high")
        .otherwise("normal")
    )
    return (
        date_spine.join(
            daily_counts.withColumn("recent", recent_counts),
            ["source", "event_date"],
            "left",
        )
        .fillna({"n_events": 0, "n_repeats": 0})
        .withColumn("earlier", F.sort_array(prior_counts))
        .withColumn(
            "usual_events",
            F.when(F.size("earlier") * 2 >= baseline_weeks, F.expr(median_sql)),
        )
        .select(
            "source",
            "event_date",
            n_events,
            "n_repeats",
            baseline,
            status.alias("status"),
        )
    )
