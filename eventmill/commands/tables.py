"""Commands that create, maintain and read the stored tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from eventmill.analytics.sketches import estimate_reach_by_period
from eventmill.folders import Folder
from eventmill.jobs import erasure, event_tables, profile_tables
from eventmill.jobs.compaction import TARGET_FILE_BYTES, Compaction
from eventmill.jobs.reach import daily_reach_table, store_daily_reach
from eventmill.operators import enrichment
from eventmill.operators.copies import without_copies
from eventmill.schemas import (
    HAS_PROFILE,
    LINEAGE,
    N_COPIES,
    STORED_PROFILES,
    TRIGGER_MESSAGES,
)
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.event_table import EventTable
from eventmill.sinks.keyed_table import KeyedTable, ProfileTable
from eventmill.sinks.versions import VersionLog, get_active_versions
from eventmill.sinks.wide_table import WideTable
from eventmill.sources.stored import (
    read_error_lines,
    read_events,
    read_profiles,
    read_user_events,
)
from eventmill.sources.tables import read_table
from eventmill.streaming import checkouts, loader, totals
from eventmill.vocabulary import TRIGGERS, TriggerNames
from eventmill.warehouse import Warehouse

TABLE_KINDS = {
    "events": EventTable,
    "profiles": ProfileTable,
    "parameters": WideTable,
    "event-counts": totals.hourly_counts_table,
    "proceeds": totals.daily_proceeds_table,
    "states": totals.state_counts_table,
    "checkouts": checkouts.checkout_outcomes_table,
    "user-states": totals.user_states_table,
    "receipts": loader.receipts_table,
    "reach": daily_reach_table,
}


def create_event_table(
    spark: SparkSession,
    events: str,
    source: str | None = None,
    user_buckets: int | None = None,
) -> None:
    """Create an event table partitioned by day and clustered by user, empty or from a source."""
    if source:
        event_tables.migrate_events(read_events(spark, source), events, user_buckets)
    else:
        EventTable.create(spark, events, LINEAGE, user_buckets=user_buckets)


def create_profile_table(
    spark: SparkSession, source: str, profiles: str, errors: str
) -> None:
    """Migrate profiles into a table that enforces their primary key."""
    source_profiles = read_table(spark, source, STORED_PROFILES)
    profile_tables.migrate_profiles(
        source_profiles, ProfileTable(spark, profiles), ErrorLog(spark, errors)
    )


def merge_triggers(
    spark: SparkSession,
    topic: str,
    profiles: str,
    errors: str,
    trigger_names: TriggerNames = TRIGGERS,
    label: str | None = None,
) -> None:
    """Apply a backlog of trigger messages to the profile table."""
    messages = read_table(spark, topic, TRIGGER_MESSAGES)
    table = ProfileTable(spark, profiles)
    error_log = ErrorLog(spark, errors)
    profile_tables.merge_backlog(messages, table, error_log, trigger_names, label)


def quarantine_triggers(
    spark: SparkSession, topic: str, errors: str, label: str | None = None
) -> None:
    """Write invalid trigger messages to the error log."""
    messages = read_table(spark, topic, TRIGGER_MESSAGES)
    profile_tables.quarantine_invalid_messages(messages, ErrorLog(spark, errors), label)


def fill_reasons(spark: SparkSession, events: str, profiles: str) -> None:
    """Backfill the profiles' cancellation reasons from the event table."""
    table = ProfileTable(spark, profiles)
    profile_tables.write_cancellation_reasons(read_events(spark, events), table)


def repair_profiles(spark: SparkSession, events: str, profiles: str) -> None:
    """Insert missing profiles for users whose first event is in the event table."""
    profile_tables.insert_missing_profiles(
        read_events(spark, events), ProfileTable(spark, profiles)
    )


def enrich(spark: SparkSession, source: str, profiles: str, events: str) -> None:
    """Write events enriched with their users' current profile columns."""
    transform = partial(enrichment.enrich, profiles=read_profiles(spark, profiles))
    event_tables.rewrite_events(spark, source, events, transform, HAS_PROFILE)


def refresh(
    spark: SparkSession, events: str, profiles: str, since: datetime | None = None
) -> None:
    """Propagate profile changes since the last run to the affected users' events."""
    event_tables.refresh_events(
        EventTable(spark, events), read_profiles(spark, profiles), since
    )


def dedupe(spark: SparkSession, source: str, events: str) -> None:
    """Deduplicate the source events and write them to an event table."""
    event_tables.rewrite_events(
        spark, source, events, extra=N_COPIES, through=without_copies
    )


def compact(
    spark: SparkSession, events: str, file_size: int = TARGET_FILE_BYTES
) -> None:
    """Compact an event table's small files to speed up reads."""
    file_counts = Compaction(EventTable(spark, events), file_size).run()
    print(f"{file_counts.before} files before, {file_counts.after} after")


def merge_upserts(spark: SparkSession, kind: str, table: str) -> None:
    """Compact a keyed table's upserts into its buckets, so that its stream reads less data."""
    keyed_table = TABLE_KINDS[kind](spark, _require_existing_path(spark, table))
    if not isinstance(keyed_table, KeyedTable):
        raise ValueError(f"a table of {kind} has no upserts")
    keyed_table.compact()


def erase_users(
    spark: SparkSession,
    users: str,
    events: str,
    profiles: str,
    errors: str,
    output: str,
) -> None:
    """Write new copies of the event table, profile table and error log without the given users."""
    user_ids = spark.read.text(users).toDF("user_id")
    tables = read_events(spark, events), read_profiles(spark, profiles)
    result = erasure.erase_users(
        user_ids, *tables, read_error_lines(spark, errors), output
    )
    unchecked_log = result.unchecked
    print(
        f"{unchecked_log.lines().count()} unreadable log lines stay; see {unchecked_log.folder.path}"
    )
    print(
        f"Point all jobs to {output}, and then delete {events}, {profiles} and {errors}."
    )


def name_tables(
    spark: SparkSession, warehouse: str, events: str, profiles: str
) -> None:
    """Register an event table as unified_events and a profile table as profiles."""
    tables = EventTable(spark, events), ProfileTable(
        spark, _require_existing_path(spark, profiles)
    )
    Warehouse(spark, warehouse).name_tables(*tables)


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a SQL query against the current rows of unified_events and profiles."""
    return Warehouse(spark, warehouse).sql(statement)


def sketch_reach(
    spark: SparkSession, events: str, table: str, since: datetime | None = None
) -> None:
    """Store a distinct-user sketch per event name and day, optionally from a start date."""
    store_daily_reach(
        read_events(spark, events), daily_reach_table(spark, table), since
    )


def estimate_reach(spark: SparkSession, table: str) -> DataFrame:
    """Estimate daily, monthly and overall distinct users per event name from stored sketches."""
    return estimate_reach_by_period(
        daily_reach_table(spark, _require_existing_path(spark, table)).read()
    )


def superseded(spark: SparkSession, table: str) -> None:
    """Print a table's superseded paths, which no new reader needs and its owner may delete."""
    version_log = VersionLog(Folder(spark, _require_existing_path(spark, table)))
    for version in version_log.superseded():
        print(version_log.folder_of(version).path)
    if EventTable.exists(spark, table):
        for file in EventTable(spark, table).replaced_files(
            get_active_versions(version_log.all())
        ):
            print(version_log.folder.child(file).path)


def lookup(spark: SparkSession, events: str, user_id: str) -> DataFrame:
    """Fetch one user's events, oldest first."""
    return read_user_events(spark, events, user_id).orderBy("event_ts")


def read(spark: SparkSession, kind: str, table: str) -> DataFrame:
    """Read the current rows of a stored table for inspection or export."""
    return TABLE_KINDS[kind](spark, _require_existing_path(spark, table)).read()


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """Return the path or raise if it is missing, as a mistyped path would read as empty."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"no table at {path}")
    return path
