"""Plans that process trigger messages and maintain the profile table."""

from pyspark.sql import DataFrame, SparkSession

from eventmill.audits.tables import find_drifted_profiles
from eventmill.audits.triggers import find_out_of_order_conflicts, find_ignored_messages
from eventmill.jobs.profile_tables import (
    insert_missing_profiles,
    merge_backlog,
    migrate_profiles,
    quarantine_invalid_messages,
    write_cancellation_reasons,
)
from eventmill.operators.history import build_profile_history
from eventmill.operators.triggers import build_change_log, count_unhandled_events
from eventmill.plans.dataset import Dataset, Workspace
from eventmill.streaming.profile_updater import start_profile_updater
from eventmill.streaming.runner import finish
from eventmill.streaming.totals import (
    daily_proceeds_table,
    start_daily_proceeds,
    start_state_counts,
    state_counts_table,
)


def apply_triggers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trigger messages into an empty profile table and return the profiles.

    A user's earliest first-open event inserts the profile. After that, purchases update state and
    revenue, renewals update revenue, and expirations and cancellations update state. Updates are
    ordered by event time, so late and duplicate deliveries are safe. Unusable messages are logged.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "profile-updater")
    messages_df = dataset.stream("trigger_messages")
    profile_table = workspace.profiles()
    finish(
        start_profile_updater(
            messages_df, profile_table, workspace.errors(), workspace.schedule()
        )
    )
    return profile_table.read().drop("updated_at", "created_by")


def merge_triggers_into_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a backlog of trigger messages into a copy of the stored profiles in one batch.

    Use this to catch up after an outage; it applies the same rules as the stream. Each profile's
    ``outcome`` indicates whether it was inserted, updated or unchanged.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "profile-merge")
    profile_table = workspace.profiles(copy_of=dataset.profiles())
    merged_df = merge_backlog(
        dataset.read("trigger_messages"), profile_table, workspace.errors()
    )
    return merged_df.drop("updated_at", "created_by")


def create_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the stored profiles into a table that enforces their primary key.

    Duplicate profiles would fan out a user's events in every join. The first insert is kept;
    later inserts and rows without a user ID are quarantined.
    """
    stored_df = Dataset(spark, data_dir).read("stored_profiles")
    workspace = Workspace(spark, "profiles")
    return migrate_profiles(stored_df, workspace.profiles(), workspace.errors()).drop(
        "created_by"
    )


def fill_cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill cancellation reasons, which no trigger sets, in a copy of the stored profiles.

    Each profile takes the latest reason from the user's billing events, or keeps its existing
    value if there is none.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "reasons")
    return write_cancellation_reasons(
        dataset.events(), workspace.profiles(copy_of=dataset.profiles())
    )


def repair_missing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the profiles that are missing because a trigger message was lost.

    Updates for users without a profile are ignored. If the user's first-open event is in the
    event table, the profile is built from it and inserted into a copy of the stored profiles.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "profile-repair")
    return insert_missing_profiles(
        dataset.events(), workspace.profiles(copy_of=dataset.profiles())
    )


def decode_trigger_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the trigger topic into a typed change log with one row per valid message.

    Flags distinguish setting a value to null from leaving it unchanged.
    """
    return build_change_log(Dataset(spark, data_dir).read("trigger_messages"))


def rejected_trigger_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid trigger messages, unmodified so they can be replayed.

    The reason is the first that applies of ``undecodable``, ``no_user``, ``bad_time`` and
    ``bad_revenue``.
    """
    messages_df = Dataset(spark, data_dir).read("trigger_messages")
    return quarantine_invalid_messages(
        messages_df, Workspace(spark, "unsound").errors()
    )


def unhandled_trigger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages for each event name that has no handler, such as new or misspelled names."""
    return count_unhandled_events(Dataset(spark, data_dir).read("trigger_messages"))


def profile_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each profile's state and revenue, with validity intervals.

    The profile table stores only current values. Here, each message that changes a value closes
    one version and opens the next, which enables point-in-time lookups.
    """
    return build_profile_history(Dataset(spark, data_dir).read("trigger_messages"))


def ignored_trigger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid messages that are ignored because the profile is missing or already exists.

    They raise no error, but an ignored purchase leaves a paying user in the wrong state.
    """
    dataset = Dataset(spark, data_dir)
    return find_ignored_messages(dataset.read("trigger_messages"), dataset.profiles())


def arrival_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose profile would be incorrect if messages were applied in arrival order.

    Each row has the final state and revenue under both event-time and publish-time ordering.
    """
    return find_out_of_order_conflicts(
        Dataset(spark, data_dir).read("trigger_messages")
    )


def profile_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored profiles whose state or revenue differs from their latest billing events.

    Lost or out-of-order updates cause this drift.
    """
    dataset = Dataset(spark, data_dir)
    return find_drifted_profiles(dataset.profiles(), dataset.events())


def stream_daily_proceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trigger messages into payment, refund and proceeds totals per day and product.

    Redelivered messages are counted once, and late messages update the day of their event time.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "daily-proceeds")
    table = daily_proceeds_table(spark, workspace.path("proceeds"))
    finish(
        start_daily_proceeds(
            dataset.stream("trigger_messages"), table, workspace.schedule()
        )
    )
    return table.read()


def stream_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trigger messages into running user counts per subscription state.

    Each user is counted once, under the state of their latest event; no profile is required.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "state-counts")
    table = state_counts_table(spark, workspace.path("counts"))
    finish(
        start_state_counts(
            dataset.stream("trigger_messages"), table, workspace.schedule()
        )
    )
    return table.read().filter("n_users > 0")
