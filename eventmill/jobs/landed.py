"""Load rows and records landed as raw text, and replay rows from the error log."""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize, staged
from eventmill.jobs.outputs import LoaderOutputs
from eventmill.operators.copies import find_missing_events
from eventmill.operators.error_lines import retry_rejected_rows
from eventmill.operators.records import (
    LANDED_POSITION,
    filter_valid,
    to_billing_records,
    validate_records,
    union_landed_records,
    filter_rejected,
    with_parameters,
    drop_valid_raw_fields,
)
from eventmill.session import run_concurrently
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.event_table import EventTable


def load_subscription_rows(
    subscriptions_df: DataFrame,
    event_table: EventTable,
    quarantine: ErrorLog,
    zone: str = "UTC",
    label: str | None = None,
) -> DataFrame:
    """Append valid rows, quarantine invalid ones, and return all rows with validation results."""
    validated_df = materialize(
        drop_valid_raw_fields(
            validate_records(to_billing_records(subscriptions_df), zone)
        )
    )
    run_concurrently(
        event_table.spark,
        partial(event_table.append, filter_valid(validated_df), label),
        partial(
            quarantine.append, filter_rejected(validated_df, LANDED_POSITION), label
        ),
    )
    return validated_df


def backfill(
    subscriptions_df: DataFrame,
    records_df: DataFrame,
    event_table: EventTable,
    quarantine: ErrorLog,
    label: str | None = None,
) -> DataFrame:
    """Append and return the events from both feeds that are missing from the table.

    The append is atomic and the job is idempotent: a rerun adds no events and skips rows that are
    already quarantined.
    """
    label = label or uuid.uuid4().hex
    validated_df = drop_valid_raw_fields(
        validate_records(union_landed_records(subscriptions_df, records_df))
    )
    quarantined_df = quarantine.entries("source string, origin_id bigint")
    with staged(validated_df) as staged_df:
        new_rejects_df = filter_rejected(staged_df, LANDED_POSITION).join(
            quarantined_df, ["source", "origin_id"], "anti"
        )
        run_concurrently(
            event_table.spark,
            partial(
                event_table.append,
                with_parameters(find_missing_events(staged_df, event_table.read())),
                label,
            ),
            partial(quarantine.append, new_rejects_df, label),
        )
    return event_table.read(label)


def replay_errors(
    log_lines_df: DataFrame,
    outputs: LoaderOutputs,
    zone: str = "UTC",
    label: str | None = None,
) -> DataFrame:
    """Load the logged rows that pass lenient date parsing, and copy the rest to the error log.

    Returns all logged rows with their new validation results.
    """
    retried_df = materialize(retry_rejected_rows(log_lines_df, zone))
    # Message IDs derive from the source position. A logged row has only its line, so hash that.
    publish_df = retried_df.selectExpr(
        "*",
        "string(NULL) AS file_id",
        "int(NULL) AS member_no",
        "xxhash64(line_text) AS pos",
    )
    run_concurrently(
        log_lines_df.sparkSession,
        partial(outputs.events.append, filter_valid(retried_df), label),
        partial(
            outputs.errors.append_lines, retried_df.filter(F.isnotnull("reason")), label
        ),
        partial(outputs.publish, publish_df, label),
    )
    return retried_df
