"""Streaming jobs that publish triggers and enrich events from the two landed feeds."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmill.folders import staged
from eventmill.operators.enrichment import enrich
from eventmill.operators.records import (
    LANDED_POSITION,
    filter_valid,
    parse_app_events,
    validate_records,
    union_landed_records,
    filter_rejected,
    with_parameters,
    drop_valid_raw_fields,
)
from eventmill.operators.triggers import to_messages
from eventmill.session import run_concurrently
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.event_table import EventTable
from eventmill.sinks.keyed_table import ProfileTable
from eventmill.sinks.topic import Topic
from eventmill.sinks.wide_table import WideTable
from eventmill.sizes import ensure_parallelism
from eventmill.streaming.runner import Schedule, start_stream
from eventmill.vocabulary import TRIGGERS, TriggerNames


def start_publisher(
    subscription_rows: DataFrame,
    records: DataFrame,
    topic: Topic,
    schedule: Schedule,
    trigger_names: TriggerNames = TRIGGERS,
) -> StreamingQuery:
    """Publish every valid event that changes a profile, with its landed id as ``origin.pos``."""
    origin_cols = {"member_no": F.lit(None).cast("int"), "pos": F.col("origin_id")}
    validated = validate_records(
        union_landed_records(subscription_rows, records, trigger_names.handled)
    )
    return start_stream(
        to_messages(validated.withColumns(origin_cols), trigger_names),
        topic.publish,
        schedule,
    )


def start_enricher(
    subscription_rows: DataFrame,
    records: DataFrame,
    profiles: ProfileTable,
    events: EventTable,
    quarantine: ErrorLog,
    schedule: Schedule,
) -> StreamingQuery:
    """Append valid events enriched with profiles as of processing time; quarantine the rest."""

    def process_batch(batch: DataFrame, label: str) -> None:
        with staged(
            drop_valid_raw_fields(validate_records(ensure_parallelism(batch)))
        ) as validated:
            users = filter_valid(validated).select("user_id").distinct()
            enriched = enrich(filter_valid(validated), profiles.read(among=users))
            run_concurrently(
                events.spark,
                partial(events.append, with_parameters(enriched), label),
                partial(
                    quarantine.append,
                    filter_rejected(validated, LANDED_POSITION),
                    label,
                ),
            )

    return start_stream(
        union_landed_records(subscription_rows, records), process_batch, schedule
    )


def start_wide_table_writer(
    records: DataFrame, table: WideTable, schedule: Schedule
) -> StreamingQuery:
    """Append valid app records to the wide table, evolving its schema as new keys arrive."""

    def process_batch(batch: DataFrame, label: str) -> None:
        table.append(
            parse_app_events(batch).withColumnRenamed("origin_id", "record_id"), label
        )

    return start_stream(records, process_batch, schedule)
