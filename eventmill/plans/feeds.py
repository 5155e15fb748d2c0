"""Plans that read landed subscription rows, landed app records or the error log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.analytics.identities import stitch_identities
from eventmill.analytics.paywalls import (
    attribute_purchases,
    extract_paywall_views,
    compute_placement_metrics,
)
from eventmill.analytics.subscriptions import summarize_product_switches
from eventmill.audits.feeds import compute_ingestion_latency
from eventmill.jobs.event_tables import write_events
from eventmill.jobs.landed import backfill, load_subscription_rows, replay_errors
from eventmill.operators.error_lines import summarize_errors
from eventmill.operators.history import join_state_as_of_event
from eventmill.operators.parameters import build_key_catalog, explode_record_leaves
from eventmill.operators.profiles import build_initial_profiles
from eventmill.operators.records import AMOUNTS, parse_app_events, with_parameters
from eventmill.operators.triggers import with_parsed_payload
from eventmill.plans.dataset import Dataset, Workspace
from eventmill.schemas import ENRICHED_COLUMNS, LINEAGE
from eventmill.sinks.wide_table import WideTable
from eventmill.sources.stored import open_profile_table
from eventmill.streaming.checkouts import (
    checkout_outcomes_table,
    start_checkout_matcher,
)
from eventmill.streaming.feeds import (
    start_enricher,
    start_publisher,
    start_wide_table_writer,
)
from eventmill.streaming.runner import finish
from eventmill.streaming.totals import hourly_counts_table, start_hourly_counts
from eventmill.vocabulary import FIRST_EVENTS

_EVENT_KEY = ("user_id", "event_name", "event_datetime")


def validate_subscription_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid subscription rows as events, quarantine the rest and return each row's result.

    Rows are rejected for ``bad_time`` or ``bad_amount``. Rejected rows keep any successfully
    parsed values, which helps diagnose upstream changes in the billing system.
    """
    raw_df = Dataset(spark, data_dir).read("subscription_rows")
    workspace = Workspace(spark, "rows-load")
    validated_df = load_subscription_rows(
        raw_df, workspace.events(), workspace.errors()
    )
    return validated_df.selectExpr(
        "origin_id AS row_id", *_EVENT_KEY, *AMOUNTS, "cancellation_reason", "reason"
    )


def backfill_missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the event table from both feeds and return the inserted events.

    Exports overlap with each other and with the stored events. Events are deduplicated by source,
    user, name and time, so the backfill is idempotent.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "backfill")
    event_table = write_events(
        dataset.events(), workspace.path("events"), LINEAGE, by_day=True
    )
    inserted_df = backfill(*dataset.feeds(), event_table, workspace.errors())
    detail_cols = ("event_ts", "event_parameters", *AMOUNTS, "cancellation_reason")
    return inserted_df.select("source", "origin_id", *_EVENT_KEY, *detail_cols)


def publish_trigger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream profile-changing events from both feeds to a topic and return the decoded messages.

    Each message is one unified event as JSON, plus the product and gross revenue required by the
    profile updater. Duplicate events and events without a user are also published.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "publisher")
    topic = workspace.topic()
    finish(start_publisher(*dataset.feed_streams(), topic, workspace.schedule()))
    payload_cols = [
        f"payload.{key}"
        for key in (*_EVENT_KEY, "vendor_product_id", "total_revenue_usd")
    ]
    return with_parsed_payload(topic.read()).selectExpr(
        "payload.source", "origin.pos AS origin_id", *payload_cols, "message"
    )


def stream_enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into an event table, enriching each event with profile columns.

    Events can be grouped by location, platform and state as soon as they are written. The profile
    columns are null for users without a profile, and invalid records are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "enricher")
    feeds = dataset.feed_streams()
    event_table = workspace.events()
    profile_table = open_profile_table(spark, dataset.path("stored_profiles"))
    finish(
        start_enricher(
            *feeds, profile_table, event_table, workspace.errors(), workspace.schedule()
        )
    )
    event_cols = ("source", "origin_id", "user_id", "event_name", "event_ts")
    return event_table.read().select(*event_cols, *ENRICHED_COLUMNS)


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream app records into running counts per event-time hour and event name.

    Duplicate records are counted once, and late records update the hour of their event time.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "hourly-counts")
    table = hourly_counts_table(spark, workspace.path("counts"))
    finish(
        start_hourly_counts(dataset.stream("app_records"), table, workspace.schedule())
    )
    return table.read()


def stream_checkout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into a table that tracks whether each checkout was paid or abandoned.

    A checkout is matched to the user's first purchase within an hour. It is marked abandoned
    until that purchase arrives, with no limit on lateness.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "checkouts")
    table = checkout_outcomes_table(spark, workspace.path("outcomes"))
    finish(start_checkout_matcher(*dataset.feed_streams(), table, workspace.schedule()))
    return table.read()


def parameters_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream app records into a wide table with one typed column per flattened parameter.

    Analysts can query it without parsing JSON. It has one row per valid record, and schema
    evolution adds a column for each new key, or each new type of an existing key.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "wide-table")
    table = WideTable(spark, workspace.path("parameters"))
    finish(
        start_wide_table_writer(
            dataset.stream("app_records"), table, workspace.schedule()
        )
    )
    return table.read()


def flatten_app_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten well-formed app records into one row per leaf, with its key, JSON type and text.

    The flattened key concatenates the keys and array indexes in the leaf's path, as in
    ``geo_city`` or ``event_params_0_key``. Records may have any structure and nesting depth.
    """
    return explode_record_leaves(Dataset(spark, data_dir).read("app_records"))


def parameter_key_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the app feed's schema as a catalog of flattened keys and types per event name.

    A key's first and last occurrences show when an app release added or removed it.
    """
    return build_key_catalog(Dataset(spark, data_dir).read("app_records"))


def first_open_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's initial profile from their earliest first-open record.

    The ``device`` column holds the marketing name on Android and the model name on iOS.
    """
    first_opens_df = parse_app_events(
        Dataset(spark, data_dir).read("app_records"), FIRST_EVENTS
    )
    return build_initial_profiles(
        with_parameters(first_opens_df), order=["event_ts", "origin_id"]
    )


def events_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each app event to the user's subscription state as of the event time.

    Enrichment applies the current state to past events, which would count pre-purchase activity as
    subscriber activity. This as-of join uses the latest billing event at or before the app event.
    """
    return join_state_as_of_event(*Dataset(spark, data_dir).feeds())


def paywall_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last paywall viewed within a one-day lookback window."""
    subscription_rows_df, app_records_df = Dataset(spark, data_dir).feeds()
    return attribute_purchases(
        subscription_rows_df, extract_paywall_views(app_records_df)
    )


def paywall_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, attributed purchases and attributed proceeds per paywall placement.

    This distinguishes placements that convert from those that only have high traffic.
    """
    return compute_placement_metrics(*Dataset(spark, data_dir).feeds())


def plan_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often, and after how many days, subscribers switch between products.

    A switch is a start or renewal whose product differs from the user's previous one.
    """
    return summarize_product_switches(
        Dataset(spark, data_dir).read("subscription_rows")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ingestion latency percentiles per landing day and feed.

    Also counts events more than a day late, which change previously published reports, and
    future-dated events, which indicate clock skew.
    """
    return compute_ingestion_latency(*Dataset(spark, data_dir).feeds())


def stitch_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively linked user, billing and device IDs into connected components.

    Reinstalls and shared devices give one person several IDs. Returns one row per ID, labelled
    with the smallest ID in its component.
    """
    return stitch_identities(*Dataset(spark, data_dir).feeds())


def error_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the error log by day and error type to show the start and scope of a failure.

    Unparseable lines are counted in a single row with no day or error type.
    """
    return summarize_errors(Dataset(spark, data_dir).error_lines())


def replay_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged CSV rows with lenient date parsing and flag which were recovered.

    Leading and trailing spaces, three-letter months and ISO timestamps are accepted. Recovered
    rows are loaded as events; rows that still fail are written to a new error log.
    """
    error_lines_df = Dataset(spark, data_dir).error_lines()
    workspace = Workspace(spark, "replay")
    replayed_df = replay_errors(error_lines_df, workspace.loader_outputs(publish=False))
    return replayed_df.select(
        "line_text", *_EVENT_KEY, *AMOUNTS, F.isnull("reason").alias("recovered")
    )
