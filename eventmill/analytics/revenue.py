"""Revenue reports: rollups, install cohort LTV, top payers and marketing channels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.functions.amounts import total
from eventmill.functions.json_fields import FieldType, with_parsed_json
from eventmill.functions.times import DAY, to_micros, utc_month
from eventmill.operators.copies import deduplicate_events
from eventmill.operators.skew import lookup_join
from eventmill.sizes import ensure_parallelism
from eventmill.vocabulary import FIRST_EVENTS

HORIZONS_DAYS = (7, 30, 90)

_VALUE_PER_USER = "double(proceeds_usd) / n_users AS value_per_user"


def get_payment_events(events: DataFrame) -> DataFrame:
    """Return deduplicated events with non-null proceeds, including refunds."""
    return deduplicate_events(events.filter(F.isnotnull("proceeds_usd")))


def compute_revenue_rollup(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roll up net proceeds and payer counts by month, country and operating system."""
    amount = F.col("proceeds_usd")
    rollup_keys = ["month_start", "country", "os"]
    user_months = (
        get_payment_events(events)
        .groupBy("user_id", utc_month("event_ts").alias("month_start"))
        .agg(
            F.sum(amount).alias("net_usd"),
            total(F.when(amount < 0, amount)).alias("refunds_usd"),
            F.count("*").alias("n_events"),
            F.bool_or(amount > 0).alias("has_paid"),
        )
    )
    user_dimensions = profiles.select("user_id", "country", F.upper("os").alias("os"))
    return (
        user_months.join(user_dimensions, "user_id", "left")
        .rollup(*rollup_keys)
        .agg(
            (len(rollup_keys) - F.bit_count(F.grouping_id())).alias("group_level"),
            F.sum("net_usd").alias("proceeds_usd"),
            F.sum("refunds_usd").alias("refunds_usd"),
            F.sum("n_events").alias("n_events"),
            F.count_distinct(F.when(F.col("has_paid"), F.col("user_id"))).alias(
                "n_payers"
            ),
        )
        .selectExpr("group_level", "* EXCEPT (group_level)")
    )


def compute_cohort_ltv(
    profiles: DataFrame,
    events: DataFrame,
    cutoff_time: datetime,
    horizons_days: tuple[int, ...] = HORIZONS_DAYS,
) -> DataFrame:
    """Compute proceeds per user for each monthly install cohort at each horizon after install.

    Each horizon includes only the users for whom it has fully elapsed by ``cutoff_time``.
    """
    cutoff_micros = to_micros(cutoff_time)
    install_micros = F.when(
        F.col("install_date").between(0, cutoff_micros), F.col("install_date")
    )
    installs = profiles.select("user_id", install_micros.alias("installed"))
    cohort_keys = ["cohort_month", "horizon_days"]

    def explode_elapsed_horizons(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("horizon_days", F.explode(F.lit(list(horizons_days))))
            .withColumn("cohort_month", utc_month(F.timestamp_micros("installed")))
            .withColumn("deadline", F.col("installed") + F.col("horizon_days") * DAY)
            .filter(F.col("deadline") <= cutoff_micros)
        )

    cohort_sizes = (
        explode_elapsed_horizons(installs)
        .groupBy(*cohort_keys)
        .agg(F.count("*").alias("n_users"))
    )
    payments = explode_elapsed_horizons(
        lookup_join(get_payment_events(events), installs, ["user_id"], "inner")
    )
    user_proceeds = _aggregate_proceeds(
        payments.filter("unix_micros(event_ts) < deadline"), *cohort_keys, "user_id"
    )
    return (
        cohort_sizes.unionByName(user_proceeds, allowMissingColumns=True)
        .groupBy(*cohort_keys)
        .agg(F.sum("n_users").alias("n_users"), *_revenue_agg_exprs())
        .selectExpr("*", _VALUE_PER_USER)
    )


def get_top_payers(
    events: DataFrame, profiles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` users with the highest positive net proceeds in each country.

    Spark applies the rank limit within each task first, so no single task sorts a whole country.
    """
    country_window = Window.partitionBy("country").orderBy(
        F.desc("proceeds_usd"), "user_id"
    )
    return (
        get_payment_events(events.filter(F.isnotnull("user_id")))
        .groupBy("user_id")
        .agg(F.sum("proceeds_usd").alias("proceeds_usd"))
        .filter("proceeds_usd > 0")
        .join(profiles.select("user_id", "country", "state"), "user_id", "left")
        .withColumn("rank_no", F.row_number().over(country_window))
        .filter(F.col("rank_no") <= top_n)
        .select("user_id", "country", "rank_no", "proceeds_usd", "state")
    )


def compute_channel_revenue(events: DataFrame) -> DataFrame:
    """Aggregate proceeds to date by the month and traffic medium of each user's first open."""
    open_events = events.filter(
        F.col("event_name").isin(*FIRST_EVENTS) & F.isnotnull("user_id")
    )
    open_struct = F.struct(
        "event_ts", F.col("flat.traffic_source_medium").alias("channel")
    )
    first_opens = (
        with_parsed_json(
            ensure_parallelism(open_events),
            "flat",
            "event_parameters",
            {"traffic_source_medium": FieldType.TEXT},
        )
        .groupBy("user_id")
        .agg(F.min(open_struct).alias("opened"))
    )
    return (
        first_opens.join(
            _aggregate_proceeds(get_payment_events(events), "user_id"),
            "user_id",
            "left",
        )
        .groupBy(utc_month("opened.event_ts").alias("cohort_month"), "opened.channel")
        .agg(F.count("*").alias("n_users"), *_revenue_agg_exprs())
        .selectExpr("*", _VALUE_PER_USER)
    )


def _aggregate_proceeds(payments: DataFrame, *keys: str) -> DataFrame:
    has_paid = F.bool_or(F.col("proceeds_usd") > 0).alias("has_paid")
    return payments.groupBy(*keys).agg(F.sum("proceeds_usd").alias("net_usd"), has_paid)


def _revenue_agg_exprs() -> list[Column]:
    return [
        F.count_if("has_paid").alias("n_payers"),
        total("net_usd").alias("proceeds_usd"),
    ]
