"""Plans for product and revenue reports. Duplicate events are counted once."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventmill.analytics import engagement, journeys, revenue, subscriptions
from eventmill.plans.dataset import Dataset

EVENTS_END = datetime(2024, 7, 1, tzinfo=UTC)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact daily and rolling 7-day and 28-day active users for each day with app events."""
    return engagement.count_rolling_active_users(Dataset(spark, data_dir).events())


def install_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly install cohort in each subsequent week.

    Retention weeks are relative to each user's install time, not calendar weeks.
    """
    dataset = Dataset(spark, data_dir)
    return engagement.compute_cohort_retention(dataset.profiles(), dataset.events())


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel of first open, paywall, checkout and purchase per operating system.

    A step counts only if it occurs at or after the previous step, with no time limit.
    """
    dataset = Dataset(spark, data_dir)
    return engagement.compute_funnel_by_os(dataset.events(), dataset.profiles())


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's app events, splitting on inactivity gaps longer than 30 minutes."""
    return engagement.sessionize_events(Dataset(spark, data_dir).events())


def app_version_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly adoption and crash-free users per app version to assess release health.

    Platform and version come from each event, not from the user's original install.
    """
    return engagement.compute_version_health(Dataset(spark, data_dir).events())


def journey_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each app event eventually leads to a first purchase.

    Event transitions from all users are pooled into one Markov chain, with purchase and drop-off
    as its absorbing states.
    """
    return journeys.compute_purchase_probabilities(Dataset(spark, data_dir).events())


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net proceeds, refunds and payers by month, country and OS, with subtotals.

    ``group_level`` is the number of dimensions that a row is grouped by.
    """
    dataset = Dataset(spark, data_dir)
    return revenue.compute_revenue_rollup(dataset.events(), dataset.profiles())


def cohort_lifetime_value(
    spark: SparkSession, data_dir: str, known_until: datetime = EVENTS_END
) -> DataFrame:
    """Compute proceeds per installed user after 7, 30 and 90 days for each monthly cohort.

    A horizon includes only users for whom it has elapsed, to avoid understating recent cohorts.
    """
    dataset = Dataset(spark, data_dir)
    return revenue.compute_cohort_ltv(dataset.profiles(), dataset.events(), known_until)


def acquisition_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, payers and proceeds by the month and marketing channel of the first open.

    The value per user is the channel's break-even cost per install to date.
    """
    return revenue.compute_channel_revenue(Dataset(spark, data_dir).events())


def top_payers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by net proceeds in each country, with their current state."""
    dataset = Dataset(spark, data_dir)
    return revenue.get_top_payers(dataset.events(), dataset.profiles())


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's subscription periods, with renewals, cancellation and proceeds.

    A period runs from start to expiry. Cancelling does not end it, as the user has paid until then.
    """
    return subscriptions.build_subscription_periods(Dataset(spark, data_dir).events())


def subscription_survival(
    spark: SparkSession, data_dir: str, known_until: datetime = EVENTS_END
) -> DataFrame:
    """Compute weekly survival curves for subscriptions, grouped by start month.

    Active subscriptions are right-censored at ``known_until``, so cohorts of any age can be
    compared.
    """
    return subscriptions.compute_survival_curves(
        Dataset(spark, data_dir).events(known_until), known_until
    )


def monthly_subscriber_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening, new, reactivated, churned and closing subscriber counts per month."""
    return subscriptions.compute_monthly_churn(Dataset(spark, data_dir).events())


def cancellation_reason_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly cancellations by reason, ignoring case and leading or trailing spaces."""
    return subscriptions.count_cancellations_by_reason(
        Dataset(spark, data_dir).events()
    )


def billing_issue_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed charges per month that were followed by a payment or expiry within 30 days.

    This measures involuntary churn, which payment retries and reminders can reduce.
    """
    return subscriptions.count_billing_issue_outcomes(Dataset(spark, data_dir).events())
