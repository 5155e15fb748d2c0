"""Plans that build, repair and audit the event table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.audits.feeds import check_daily_volumes
from eventmill.audits.tables import (
    compute_daily_control_totals,
    reconcile_revenue,
    find_users_without_profile,
)
from eventmill.functions.times import timestamp_literal, to_micros
from eventmill.jobs.erasure import erase_users, count_rows_per_user
from eventmill.jobs.event_tables import migrate_events, refresh_events, write_events
from eventmill.jobs.profile_tables import merge_backlog
from eventmill.operators.copies import without_copies
from eventmill.operators.enrichment import enrich
from eventmill.operators.parameters import extract_named_parameters
from eventmill.operators.skew import lookup_join
from eventmill.plans.dataset import Dataset, Workspace
from eventmill.schemas import EVENTS, HAS_PROFILE, N_COPIES
from eventmill.sources.stored import read_user_events
from eventmill.warehouse import Warehouse

DEMO_USER = "u-000000000000"
LAST_REFRESH = datetime(2024, 6, 24, tzinfo=UTC)
RETAIN_FROM = datetime(2024, 3, 1, tzinfo=UTC)

# Compare the state stored on events with the current profile state to measure staleness.
STATE_COMPARISON_SQL = """
    SELECT e.source, e.state AS event_state, p.state AS profile_state,
        p.user_id IS NOT NULL AS has_profile,
        coalesce(sum(e.n_events), 0) AS n_events, count(p.user_id) AS n_profiles,
        coalesce(sum(e.proceeds_usd), 0) AS proceeds_usd
    FROM (
        SELECT user_id, source, state, count(*) AS n_events, sum(proceeds_usd) AS proceeds_usd
        FROM unified_events
        GROUP BY ALL
    ) e FULL JOIN profiles p ON e.user_id = p.user_id
    GROUP BY ALL
"""


def create_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored events into a table partitioned by day and clustered by user.

    The table has an explicit schema with column comments, and is committed only if its row count
    matches the input. Returns control totals per day and source, computed from the new table.
    """
    path = Workspace(spark, "migration").path("events")
    return compute_daily_control_totals(
        migrate_events(Dataset(spark, data_dir).events(), path).read()
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all stored events enriched with their users' current profile columns.

    Denormalizing avoids a join in reports. Stale values are overwritten, with nulls if the user
    has no profile.
    """
    dataset = Dataset(spark, data_dir)
    path = Workspace(spark, "enriched").path("events")
    table = write_events(
        enrich(dataset.events(), dataset.profiles()), path, HAS_PROFILE
    )
    return table.read().select(*table.schema.names)


def refresh_changed_events(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_REFRESH
) -> DataFrame:
    """Refresh a copy of the event table for the users whose profile changed after ``last_run``.

    This incremental enrichment is intended for scheduled runs and rewrites only the files
    containing those users' events. Returns the full table with those events flagged ``refreshed``.
    """
    dataset = Dataset(spark, data_dir)
    path = Workspace(spark, "refresh").path("events")
    table = write_events(dataset.events(), path)
    changed_df = refresh_events(table, dataset.profiles(), last_run).select(
        "user_id", "updated_at"
    )
    joined_df = lookup_join(table.read(), changed_df, ["user_id"])
    return joined_df.select(*EVENTS.names, F.isnotnull("updated_at").alias("refreshed"))


def query_named_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str = STATE_COMPARISON_SQL,
    last_run: datetime = LAST_REFRESH,
) -> DataFrame:
    """Run SQL against ``unified_events`` and ``profiles`` after a simulated maintenance run.

    Copies of both tables are registered under these names. The events are then refreshed and the
    trigger messages merged into the profiles, so the query sees the updated rows.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "named-tables")
    event_table = write_events(dataset.events(), workspace.path("events"))
    profile_table = workspace.profiles(copy_of=dataset.profiles())
    warehouse = Warehouse(spark, workspace.path("names"))
    warehouse.name_tables(event_table, profile_table)
    refresh_events(event_table, profile_table.read(), last_run)
    merge_backlog(dataset.read("trigger_messages"), profile_table, workspace.errors())
    return warehouse.sql(statement)


def erase_user_data(
    spark: SparkSession, data_dir: str, retain_from: datetime = RETAIN_FROM
) -> DataFrame:
    """Erase users last seen before ``retain_from`` and return row counts before and after.

    Events, profiles and error lines are rewritten to new stores without these users, so no output
    file ever contains their rows. Counts cover every user in each store, and the post-erasure
    counts are read back from the new stores.
    """
    dataset = Dataset(spark, data_dir)
    source_dfs = dataset.events(), dataset.profiles(), dataset.error_lines()
    last_seen_df = (
        dataset.events().groupBy("user_id").agg(F.max("event_ts").alias("last_seen"))
    )
    inactive_df = last_seen_df.filter(
        F.col("last_seen") < timestamp_literal(to_micros(retain_from))
    )
    stores = erase_users(
        inactive_df, *source_dfs, Workspace(spark, "erasure").path("kept")
    )
    after_df = count_rows_per_user(
        stores.events.read(), stores.profiles.read(), stores.errors.lines()
    )
    return (
        count_rows_per_user(*source_dfs)
        .selectExpr("store_name", "user_id", "count AS n_before", "0L AS n_after")
        .union(after_df.selectExpr("store_name", "user_id", "0L", "count"))
        .groupBy("store_name", "user_id")
        .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
    )


def dedupe_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stored events without the duplicates caused by redelivered files.

    Only rows that match in every column are deduplicated; ``n_copies`` is their original count.
    """
    path = Workspace(spark, "deduplicated").path("events")
    table = write_events(
        Dataset(spark, data_dir).events(), path, N_COPIES, through=without_copies
    )
    return table.read().select(*table.schema.names)


def user_event_lookup(
    spark: SparkSession, data_dir: str, user_id: str = DEMO_USER
) -> DataFrame:
    """Return one user's full history from both feeds, for support or a data access request."""
    return read_user_events(
        spark, Dataset(spark, data_dir).path("stored_events"), user_id
    ).select(
        "user_id",
        "event_ts",
        "source",
        "event_name",
        "event_datetime",
        "event_parameters",
        "proceeds_usd",
        "profile_total_revenue_usd",
        "cancellation_reason",
    )


def event_params_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the common parameters of stored app events into named, typed columns.

    Flattened keys are positional, so the key for a parameter such as ``screen`` varies by event.
    """
    return extract_named_parameters(Dataset(spark, data_dir).events())


def users_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who have events but no profile, along with the affected revenue.

    Users with ``has_first_event`` can be restored by ``repair_missing_profiles``.
    """
    dataset = Dataset(spark, data_dir)
    return find_users_without_profile(dataset.events(), dataset.profiles())


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each user's reported running revenue with their cumulative proceeds.

    They diverge when a billing event is lost or duplicated; the first failed check shows when.
    """
    return reconcile_revenue(Dataset(spark, data_dir).events())


def feed_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's daily event count with the same weekday in the previous four weeks.

    A missing upload logs no error and shows up only as a day with low or no volume. A repeated
    upload shows up as duplicate rows or high volume. The result includes every day.
    """
    return check_daily_volumes(Dataset(spark, data_dir).events())
