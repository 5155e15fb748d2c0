"""Engagement metrics: active users, retention, sessions, purchase funnel and version health."""

from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.functions.json_fields import FieldType, with_parsed_json
from eventmill.functions.times import (
    MAX_EPOCH_MICROS,
    MINUTE,
    WEEK,
    floor_div,
    period_index,
    utc_day,
    utc_week,
)
from eventmill.operators.copies import deduplicate_events
from eventmill.operators.skew import lookup_join
from eventmill.sizes import ensure_parallelism
from eventmill.vocabulary import (
    APP,
    CHECKOUT,
    CRASH,
    FIRST_EVENTS,
    PAYWALL_VIEW,
    PURCHASES,
)

ACTIVE_WINDOWS_DAYS = (1, 7, 28)
SESSION_GAP = 30 * MINUTE
FUNNEL_STEPS = {
    "opened": FIRST_EVENTS,
    "paywall": (PAYWALL_VIEW,),
    "checkout": (CHECKOUT,),
    "purchased": PURCHASES,
}


def filter_app_events(events: DataFrame) -> DataFrame:
    """Return app events with a non-null ``user_id``."""
    return events.filter((F.col("source") == APP) & F.isnotnull("user_id"))


def count_rolling_active_users(
    events: DataFrame, windows_days: tuple[int, ...] = ACTIVE_WINDOWS_DAYS
) -> DataFrame:
    """Compute exact active user counts over trailing windows for each day with activity.

    Each active day covers the following days until that user's next active day. This avoids double
    counting, and only a small histogram is exploded across dates instead of per-user rows.
    """
    max_days = max(windows_days)
    next_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    return (
        filter_app_events(events)
        .select("user_id", utc_day("event_ts").alias("day"))
        .distinct()
        .select(
            "day", F.least(F.datediff(next_day, "day"), F.lit(max_days)).alias("reach")
        )
        .groupBy("day", "reach")
        .count()
        .selectExpr("day", "count", "explode(sequence(0, reach - 1)) AS age")
        .groupBy(F.date_add("day", "age").alias("event_date"))
        .agg(
            F.min("age").alias("least_age"),
            *[
                F.expr(f"sum(if(age < {days}, count, 0)) AS users_{days}d")
                for days in windows_days
            ],
        )
        .filter("least_age = 0")
        .drop("least_age")
    )


def compute_cohort_retention(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Compute retention per weekly install cohort for each 7-day period since install."""
    installs = profiles.filter(
        F.col("install_date").between(0, MAX_EPOCH_MICROS)
    ).select(
        "user_id",
        "install_date",
        utc_week(F.timestamp_micros("install_date")).alias("cohort_week"),
    )
    # A 7-day bucket overlaps at most two retention periods, so its first and last events suffice.
    event_micros = F.unix_micros("event_ts")
    weekly_bounds = (
        filter_app_events(events)
        .groupBy("user_id", period_index("event_ts", WEEK))
        .agg(F.array(F.min(event_micros), F.max(event_micros)).alias("moments"))
    )
    time_since_install = F.col("moment") - F.col("install_date")
    active_counts = (
        weekly_bounds.join(installs, "user_id")
        .withColumn("moment", F.explode("moments"))
        .filter(time_since_install >= 0)
        .groupBy(
            "cohort_week",
            floor_div(time_since_install, WEEK).cast("int").alias("week_no"),
        )
        .agg(F.count_distinct("user_id").alias("n_active"))
    )
    cohort_sizes = installs.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    return active_counts.join(cohort_sizes, "cohort_week").selectExpr(
        "cohort_week",
        "week_no",
        "cohort_size",
        "n_active",
        "n_active / cohort_size AS retention",
    )


def compute_funnel_by_os(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the users who reach each step of ``FUNNEL_STEPS`` in order, per operating system.

    A narrow projection of the funnel events is materialized so the event table is scanned once.
    """
    name = F.col("event_name")
    step_exprs = [
        F.when(name.isin(*names), step) for step, names in FUNNEL_STEPS.items()
    ]
    funnel_events = events.filter(
        name.isin(*chain(*FUNNEL_STEPS.values())) & F.isnotnull("user_id")
    )
    steps = materialize(
        funnel_events.select(
            "user_id", "event_ts", F.coalesce(*step_exprs).alias("step")
        )
    )
    users_by_step = []
    for step in FUNNEL_STEPS:
        step_events = steps.filter(F.col("step") == step)
        if users_by_step:
            step_events = lookup_join(
                step_events, users_by_step[-1], ["user_id"], "inner"
            )
            step_events = step_events.filter("event_ts >= reached_at")
        users_by_step.append(
            step_events.groupBy("user_id").agg(F.min("event_ts").alias("reached_at"))
        )
    step_times = [
        users.toDF("user_id", step) for step, users in zip(FUNNEL_STEPS, users_by_step)
    ]
    user_funnels = reduce(
        lambda left, right: left.join(right, "user_id", "left"), step_times
    )
    return (
        user_funnels.join(profiles.select("user_id", "os"), "user_id", "left")
        .groupBy(F.upper("os").alias("os"))
        .agg(*[F.count(step).alias(f"n_{step}") for step in FUNNEL_STEPS])
        .selectExpr("*", "n_purchased / n_opened AS conversion")
    )


def sessionize_events(events: DataFrame, gap_micros: int = SESSION_GAP) -> DataFrame:
    """Group each user's app events into sessions, splitting on gaps longer than ``gap_micros``.

    Events in the same ``gap_micros``-wide time bucket always share a session, so each bucket is
    pre-aggregated to one row. Rows per user are then bounded by the time range, not event volume.
    """
    buckets = (
        deduplicate_events(filter_app_events(events))
        .groupBy("user_id", period_index("event_ts", gap_micros))
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("event_name") == PAYWALL_VIEW).alias("n_paywalls"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    idle_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(user_window)
    )
    return (
        buckets.withColumn("pause", idle_micros)
        .withColumn(
            "session_no", F.count_if(F.col("pause") > gap_micros).over(user_window)
        )
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            (F.sum("n_paywalls") > 0).alias("saw_paywall"),
        )
        .drop("session_no")
    )


def compute_version_health(events: DataFrame) -> DataFrame:
    """Compute adoption and crash-free user rates per week, platform and app version."""
    app_events = ensure_parallelism(filter_app_events(events))
    json_schema = {"platform": FieldType.TEXT, "app_info_version": FieldType.TEXT}
    platform_keys = ["week_start", "platform"]
    version_keys = [*platform_keys, "app_version"]
    users = (
        with_parsed_json(app_events, "app", "event_parameters", json_schema)
        .select(
            utc_week("event_ts").alias("week_start"),
            F.upper("app.platform").alias("platform"),
            F.col("app.app_info_version").alias("app_version"),
            "user_id",
            "event_name",
        )
        .groupingSets(
            [[*version_keys, "user_id"], [*platform_keys, "user_id"]],
            *version_keys,
            "user_id",
        )
        .agg(
            F.grouping("app_version").alias("is_platform"),
            F.bool_or(F.col("event_name") == CRASH).alias("crashed"),
        )
    )
    platform_window = Window.partitionBy(*platform_keys)
    platform_users = F.max(F.col("n_users") * F.col("is_platform")).over(
        platform_window
    )
    return (
        users.groupBy(*version_keys, "is_platform")
        .agg(F.count("*").alias("n_users"), F.count_if("crashed").alias("n_crashed"))
        .withColumn("adoption", F.col("n_users") / platform_users)
        .filter("is_platform = 0")
        .selectExpr("* EXCEPT (is_platform)", "1 - n_crashed / n_users AS crash_free")
    )
