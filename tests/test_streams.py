"""Streaming results match batch results across arrival orders, batching, restarts and failures."""

import json
import random
import time
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventmill.catalog import PLANS
from eventmill.jobs.profile_tables import write_cancellation_reasons
from eventmill.plans import dataset
from eventmill.plans.dataset import Dataset, Workspace
from eventmill.sinks.keyed_table import KeyedTable
from eventmill.sinks.wide_table import WideTable
from eventmill.streaming.feeds import start_wide_table_writer
from eventmill.streaming.profile_updater import start_profile_updater
from eventmill.streaming.runner import Schedule, finish
from tests.brute_force.catalog import EXPECTED
from tests.brute_force.formats import datetime_to_micros
from tests.brute_force.profiles import all_messages
from tests.brute_force.rows import (
    FIRST_EVENT_NAMES,
    UPDATE_EVENT_NAMES,
    group_by_user,
    landed_app,
    read_landed_events,
    select_fields,
    filter_valid_events,
)
from tests.support.frames import assert_same_rows, table_rows, write_table

FEEDS = ("subscription_rows", "app_records")
NUM_BATCHES = 3


@pytest.fixture
def work(spark, tmp_path, monkeypatch) -> Workspace:
    """Share one working directory across plan runs so each resumes from the previous run."""
    monkeypatch.setattr(dataset, "work_folder", lambda *_: str(tmp_path / "work"))
    return Workspace(spark, "test")


@pytest.fixture
def inbox(tmp_path, odd_data) -> Path:
    """Create an input directory with the static tables; tests add streaming input in batches."""
    for name in ("bucket_objects", "stored_profiles"):
        write_table(
            tmp_path / "inbox" / f"{name}.parquet", name, table_rows(odd_data, name)
        )
    return tmp_path / "inbox"


def write_input_batch(
    input_dir: Path, odd_data: str, table_names: tuple[str, ...], batch_id: int
) -> None:
    for name in table_names:
        rows = table_rows(odd_data, name)
        shuffled = random.Random(name).sample(rows, len(rows))
        write_table(
            input_dir / f"{name}.parquet" / f"{batch_id}.parquet",
            name,
            shuffled[batch_id::NUM_BATCHES],
        )


def crash(*_):
    raise RuntimeError("made-up crash")


@pytest.mark.parametrize("failing_key", ["user_id", "state"])
def test_state_counts_recover_from_failure_between_upserts(
    spark, work, inbox, odd_data, monkeypatch, failing_key
):
    original_upsert = KeyedTable.upsert
    for batch_id in range(NUM_BATCHES):
        write_input_batch(inbox, odd_data, ("trigger_messages",), batch_id)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                KeyedTable,
                "upsert",
                lambda table, *args: (
                    crash if failing_key in table.keys else original_upsert
                )(table, *args),
            )
            PLANS["stream_state_counts"](spark, str(inbox))
        result = PLANS["stream_state_counts"](spark, str(inbox))
    assert_same_rows(result, EXPECTED["stream_state_counts"](odd_data))


def test_updater_merges_into_existing_profiles_and_logs_rejected_messages(
    spark, work, inbox, odd_data
):
    data = Dataset(spark, odd_data)
    profiles = work.profiles()
    profiles.replace(data.profiles())
    for batch_id in range(NUM_BATCHES):
        write_input_batch(inbox, odd_data, ("trigger_messages",), batch_id)
        result = PLANS["apply_triggers_stream"](spark, str(inbox))
        if batch_id == 0:
            reasons_df = write_cancellation_reasons(data.events(), profiles)
    reasons = {row.user_id: row.cancellation_reason for row in reasons_df.collect()}
    expected = [
        select_fields(
            row,
            " ".join(result.columns),
            cancellation_reason=reasons.get(row["user_id"]),
        )
        for row in EXPECTED["merge_triggers_into_profiles"](odd_data)
    ]
    assert_same_rows(result, expected)

    handled_event_names = (*FIRST_EVENT_NAMES, *UPDATE_EVENT_NAMES)
    errors_df = work.errors().entries("message_id long").select("message_id", "error")
    assert sorted(errors_df.collect()) == sorted(
        (message["message_id"], message["reason"] or "unhandled_name")
        for message in all_messages(odd_data)
        if message["reason"] or message["event_name"] not in handled_event_names
    )


def test_running_updater_consumes_published_messages(spark, work, odd_data):
    profiles = work.profiles()
    schedule = Schedule(work.path("updater"), every="1 second")
    query = start_profile_updater(
        work.topic().subscribe(), profiles, work.errors(), schedule
    )
    try:
        PLANS["publish_trigger_events"](spark, odd_data)
        deadline = time.monotonic() + 120
        while not profiles.history.all() and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        query.stop()
    first_events_by_user = group_by_user(
        filter_valid_events(read_landed_events(odd_data), *FIRST_EVENT_NAMES)
    )
    assert Counter(row.user_id for row in profiles.read().collect()) == Counter(
        list(first_events_by_user)
    )


def test_late_purchase_completes_checkout_from_previous_month(spark, work, tmp_path):
    checkout_ts = datetime(2024, 1, 31, 23, 30, tzinfo=UTC)
    body = {
        "event_name": "begin_checkout",
        "user_id": "u-1",
        "event_timestamp": datetime_to_micros(checkout_ts),
    }
    purchase = {
        "row_id": 7,
        "user_id": "u-1",
        "event_name": "subscription_started",
        "event_datetime": "February 1, 2024, 12:30 AM",
    }
    batches = [
        {"app_records": [{"record_id": 1, "body": json.dumps(body)}]},
        {"subscription_rows": [purchase]},
    ]
    outcomes = []
    for batch_id, batch in enumerate(batches):
        for name in FEEDS:
            write_table(
                tmp_path / name / f"{batch_id}.parquet", name, batch.get(name, [])
            )
        result = PLANS["stream_checkout_outcomes"](spark, str(tmp_path))
        outcomes += result.select("row_id", "abandoned").collect()
    assert outcomes == [(None, True), (7, False)]


def test_wide_table_schema_evolves_by_key_and_type(spark, work, tmp_path):
    bodies = [
        '{"event_timestamp":1,"a":{"b":"x"},"none":null}',
        '{"event_timestamp":2,"a_b":1.5,"A.b":true,"record_id":99999999999999999999}',
        '{"event_timestamp":3,"a_b":"y","late":7}',
    ]
    table = WideTable(spark, work.path("wide"))
    for record_id, body in enumerate(bodies):
        path = tmp_path / "app_records.parquet" / f"{record_id}.parquet"
        write_table(path, "app_records", [{"record_id": record_id, "body": body}])
        records = Dataset(spark, tmp_path).stream("app_records")
        finish(start_wide_table_writer(records, table, work.schedule()))
    column_names = {
        (column.flat_key, column.sql_type): column.name
        for column in table.parameter_columns()
    }
    rows = table.read().orderBy("record_id").collect()
    assert {
        key_and_type: [row[name] for row in rows]
        for key_and_type, name in column_names.items()
    } == {
        ("event_timestamp", "bigint"): [1, 2, 3],
        ("a_b", "string"): ["x", None, "y"],
        ("a_b", "double"): [None, 1.5, None],
        ("A.b", "boolean"): [None, True, None],
        ("record_id", "string"): [None, "99999999999999999999", None],
        ("late", "bigint"): [None, None, 7],
    }


@pytest.mark.parametrize("n_batches", [1, 3])
def test_wide_table_creates_typed_columns_for_many_keys(spark, work, n_batches):
    bodies = [
        json.dumps({f"k{key}": key for key in range(offset, 1200, 3)})
        for offset in range(3)
    ]
    table = WideTable(spark, work.path("wide"))
    for batch_id in range(n_batches):
        rows = [(record_id, None, body) for record_id, body in enumerate(bodies)][
            batch_id::n_batches
        ]
        table.append(
            spark.createDataFrame(
                rows, "record_id long, event_ts timestamp, body string"
            )
        )
    rows = sorted(table.read().collect())
    assert [rows[key % 3][f"k{key}"] for key in range(1200)] == list(range(1200))


@pytest.mark.parametrize("is_odd", [False, True])
def test_wide_table_preserves_all_values(spark, work, sample_data, odd_data, is_odd):
    data_dir = odd_data if is_odd else str(sample_data / "sf0.01")
    rows = {
        row.record_id: row
        for row in PLANS["parameters_wide_table"](spark, data_dir).collect()
    }
    columns = WideTable(spark, work.path("parameters")).parameter_columns()
    events = filter_valid_events(landed_app(data_dir))
    assert len(rows) == len(events)
    for event in events:
        row = rows[event["record_id"]]
        stored_values = {
            column.flat_key: row[column.name]
            for column in columns
            if row[column.name] is not None
        }
        assert stored_values.keys() == {
            key for key, leaf in event["flat"].items() if leaf is not None
        }
        for key, value in stored_values.items():
            leaf = event["flat"][key]
            assert value == type(value)(getattr(leaf, "written", leaf))
