"""Plans for sketch-based approximations and machine learning models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventmill.analytics import sketches
from eventmill.jobs.reach import daily_reach_table, store_daily_reach
from eventmill.models.churn import churn_scores
from eventmill.models.newcomers import conversion_scores, value_estimates
from eventmill.models.segments import usage_segments
from eventmill.plans.dataset import Dataset, Workspace

# Default cutoff and cohort date ranges for the prediction plans.
CHURN_CUTOFF = datetime(2024, 6, 1, tzinfo=UTC)
CONVERSION_COHORT = (datetime(2024, 5, 1, tzinfo=UTC), datetime(2024, 6, 1, tzinfo=UTC))
VALUE_COHORT = (datetime(2024, 4, 15, tzinfo=UTC), datetime(2024, 5, 15, tzinfo=UTC))


def approx_event_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per event name by day, by month and overall.

    Distinct counts are not additive, but sketches can be merged. One sketch is stored per event
    name and day, and all periods are estimated from these alone, with about 1% error.
    """
    table = daily_reach_table(spark, Workspace(spark, "reach").path("daily"))
    store_daily_reach(Dataset(spark, data_dir).events(), table)
    return sketches.estimate_reach_by_period(table.read())


def approx_trigger_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles from an event to its trigger message, per event name.

    This measures how far the profiles lag behind user activity.
    """
    return sketches.estimate_trigger_latency(
        Dataset(spark, data_dir).read("trigger_messages")
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: user IDs that send at least 1% of a feed's events in any week.

    Examples include shared or test accounts. IDs between 0.5% and 1% may also be returned.
    """
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).events())


def approx_parameter_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each parameter's cardinality to help decide which to promote to columns."""
    return sketches.estimate_parameter_cardinalities(Dataset(spark, data_dir).events())


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: datetime = CHURN_CUTOFF
) -> DataFrame:
    """Predict each subscriber's probability of cancelling or expiring within 30 days of the cutoff.

    A logistic regression is trained on app usage and billing history before the cutoff. The
    actual outcome is returned with each score for model evaluation.
    """
    return churn_scores(Dataset(spark, data_dir).events(), cutoff)


def predict_conversion(
    spark: SparkSession,
    data_dir: str,
    opened_from: datetime = CONVERSION_COHORT[0],
    opened_before: datetime = CONVERSION_COHORT[1],
) -> DataFrame:
    """Predict each new user's probability of purchasing within 30 days from first-day activity.

    Users who purchased on their first day are excluded. A logistic regression is trained on
    earlier cohorts, and the actual outcome is returned with each score.
    """
    return conversion_scores(
        Dataset(spark, data_dir).events(), opened_from, opened_before
    )


def predict_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    opened_from: datetime = VALUE_COHORT[0],
    opened_before: datetime = VALUE_COHORT[1],
) -> DataFrame:
    """Predict each new user's proceeds from day 7 to day 45 based on first-week activity.

    A Poisson regression is trained on earlier cohorts. Actual proceeds are also returned.
    """
    return value_estimates(
        Dataset(spark, data_dir).events(), opened_from, opened_before
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four app usage segments with k-means.

    The features are the proportions of six activities, so users with similar habits cluster
    together regardless of event volume. Users with fewer than five such events are excluded.
    """
    return usage_segments(Dataset(spark, data_dir).events())
