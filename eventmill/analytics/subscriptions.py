"""Subscription lifecycle reports: periods, survival, churn, cancellations and plan switches."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmill.functions.amounts import total
from eventmill.functions.times import (
    DAY,
    WEEK,
    floor_div,
    timestamp_literal,
    to_micros,
    utc_month,
)
from eventmill.operators.as_of import as_of_join
from eventmill.operators.copies import deduplicate_events
from eventmill.operators.ordered import SlicedWindow, last_before, running_count
from eventmill.operators.records import parse_billing_events
from eventmill.vocabulary import BILLING_ISSUE, CANCELLED, EXPIRED, RENEWED, STARTED


def build_subscription_periods(events: DataFrame) -> DataFrame:
    """Build each user's subscription periods, from a start or renewal to the next expiry.

    Timestamp ties are broken alphabetically by event name, so an expiry is applied before a
    simultaneous renewal. Cancellations do not end a period.
    """
    name = F.col("event_name")
    event_ts = F.col("event_ts")
    is_payment = name.isin(STARTED, RENEWED)
    is_lifecycle_event = name.isin(CANCELLED, EXPIRED, RENEWED, STARTED) & F.isnotnull(
        "user_id"
    )
    lifecycle_events = (
        deduplicate_events(events.filter(is_lifecycle_event))
        .groupBy("user_id", "event_ts", "event_name")
        .agg(
            F.count_if(name == RENEWED).alias("n_renewals"),
            F.sum("proceeds_usd").alias("usd"),
        )
    )
    user_window = SlicedWindow(["user_id"], ["event_ts", "event_name"])
    is_open_after = F.when(name != CANCELLED, is_payment)
    lifecycle_events = user_window.scan(
        user_window.cut(lifecycle_events), was_open=last_before(is_open_after)
    )
    was_open = F.col("was_open").eqNullSafe(True)
    period_number = running_count((~was_open).cast("int"))
    return (
        user_window.scan(
            lifecycle_events.filter(is_payment | was_open), period_no=period_number
        )
        .groupBy("user_id", "period_no")
        .agg(
            F.min(event_ts).alias("started_at"),
            F.min(F.when(name == CANCELLED, event_ts)).alias("cancelled_at"),
            F.min(F.when(name == EXPIRED, event_ts)).alias("expired_at"),
            F.sum("n_renewals").alias("n_renewals"),
            total(F.when(is_payment, F.col("usd"))).alias("proceeds_usd"),
        )
    )


def compute_survival_curves(events: DataFrame, cutoff_time: datetime) -> DataFrame:
    """Compute a weekly Kaplan-Meier curve for the subscription periods started in each month.

    A period is at risk in every full week it is observed to survive, and in the week it expires.
    Periods still open at ``cutoff_time`` are right-censored at their last complete week. The result
    has a row for every week with at least one period at risk.
    """
    cutoff_ts = timestamp_literal(to_micros(cutoff_time))
    duration = F.unix_micros(F.coalesce("expired_at", cutoff_ts)) - F.unix_micros(
        "started_at"
    )
    last_week = floor_div(duration, WEEK).cast("int") - F.isnull("expired_at").cast(
        "int"
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("week_no")
    return (
        build_subscription_periods(events.filter(F.col("event_ts") < cutoff_ts))
        .groupBy(
            utc_month("started_at").alias("cohort_month"), last_week.alias("last_week")
        )
        .agg(F.count("*").alias("n_periods"), F.count("expired_at").alias("n_ended"))
        .filter("last_week >= 0")
        .withColumn("week_no", F.expr("explode(sequence(0, last_week))"))
        .groupBy("cohort_month", "week_no")
        .agg(
            F.sum("n_periods").alias("n_at_risk"),
            F.expr("sum(if(week_no = last_week, n_ended, 0)) AS n_expired"),
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("n_expired") / F.col("n_at_risk")).over(cohort_window),
        )
    )


def compute_monthly_churn(events: DataFrame) -> DataFrame:
    """Compute monthly churn with opening, new, reactivated, churned and closing subscriber counts.

    Events are aggregated to one row per user and month, and then to one row per month, so window
    functions only run on pre-aggregated data.
    """
    name = F.col("event_name")
    # Encode as 2 * timestamp + subscribed flag, so the maximum gives the month's final status.
    encoded_status = F.unix_micros("event_ts") * 2 + (name != EXPIRED).cast("int")
    was_subscribed = F.col("was_subscribed")
    is_subscribed = F.col("is_subscribed")
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    net_change = F.col("n_new") + F.col("n_returned") - F.col("n_lost")
    return (
        events.filter(name.isin(STARTED, RENEWED, EXPIRED) & F.isnotnull("user_id"))
        .groupBy("user_id", utc_month("event_ts").alias("month_start"))
        .agg((F.max(encoded_status) % 2 != 0).alias("is_subscribed"))
        .withColumn("was_subscribed", F.lag(is_subscribed).over(user_window))
        .groupBy("month_start")
        .agg(
            F.count_if(is_subscribed & was_subscribed.isNull()).alias("n_new"),
            F.count_if(is_subscribed & ~was_subscribed).alias("n_returned"),
            F.count_if(was_subscribed & ~is_subscribed).alias("n_lost"),
        )
        .withColumn("n_closing", F.sum(net_change).over(Window.orderBy("month_start")))
        .withColumn("n_opening", F.col("n_closing") - net_change)
        .selectExpr(
            "month_start",
            "n_opening",
            "* EXCEPT (month_start, n_opening)",
            "try_divide(n_lost, n_opening) AS churn_rate",
        )
    )


def count_cancellations_by_reason(events: DataFrame) -> DataFrame:
    """Count cancellations per month and normalized (trimmed, lowercased) reason."""
    reason = F.nullif(F.lower(F.trim("cancellation_reason")), F.lit(""))
    reason_counts = (
        deduplicate_events(events.filter(F.col("event_name") == CANCELLED))
        .groupBy(utc_month("event_ts").alias("month_start"), reason.alias("reason"))
        .agg(
            F.count("*").alias("n_cancellations"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    monthly_totals = reason_counts.groupBy("month_start").agg(
        F.sum("n_cancellations").alias("n_month")
    )
    return reason_counts.join(monthly_totals, "month_start").selectExpr(
        "* EXCEPT (n_month)", "n_cancellations / n_month AS share_of_month"
    )


def count_billing_issue_outcomes(events: DataFrame, within_days: int = 30) -> DataFrame:
    """Count monthly failed charges by outcome within ``within_days``: recovered, expired or open.

    Failed charges are deduplicated by user and timestamp. The user's next payment or expiry
    determines the outcome, and the payment takes precedence if their timestamps are equal.
    """
    name = F.col("event_name")
    issues = (
        events.filter(name == BILLING_ISSUE)
        .select("user_id", "event_ts")
        .dropna()
        .distinct()
    )
    outcome_events = events.filter(name.isin(STARTED, RENEWED, EXPIRED))
    negated_ts = -F.unix_micros("event_ts")
    is_recovered = F.col("match")
    issue_outcomes = as_of_join(
        issues,
        outcome_events,
        "user_id",
        negated_ts,
        negated_ts,
        name != EXPIRED,
        within_days * DAY,
    )
    return (
        issue_outcomes.groupBy(utc_month("event_ts").alias("month_start"))
        .agg(
            F.count("*").alias("n_issues"),
            F.count_if(is_recovered).alias("n_recovered"),
            F.count_if(~is_recovered).alias("n_expired"),
            F.count_if(is_recovered.isNull()).alias("n_open"),
        )
        .selectExpr("*", "n_recovered / n_issues AS recovery_rate")
    )


def summarize_product_switches(subscription_rows: DataFrame) -> DataFrame:
    """Count product switches between a user's consecutive starts or renewals, with the mean gap."""
    payments = (
        parse_billing_events(subscription_rows, [STARTED, RENEWED])
        .selectExpr(
            "user_id", "unix_micros(event_ts) AS time", "origin_id", "vendor_product_id"
        )
        .dropna()
    )
    previous_payment = last_before(F.struct("vendor_product_id", "time"))
    return (
        SlicedWindow(["user_id"], ["time", "origin_id"])
        .apply(payments, previous=previous_payment)
        .filter("previous.vendor_product_id <> vendor_product_id")
        .groupBy(
            F.col("previous.vendor_product_id").alias("from_product"),
            F.col("vendor_product_id").alias("to_product"),
        )
        .agg(
            F.count("*").alias("n_switches"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg((F.col("time") - F.col("previous.time")) / DAY).alias(
                "mean_gap_days"
            ),
        )
    )
