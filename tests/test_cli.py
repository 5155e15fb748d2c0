"""End-to-end tests for the command-line interface."""

import hashlib
import shlex
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from eventmill.catalog import COMMANDS, PLANS
from eventmill.cli import build_parser, byte_size, main
from eventmill.sinks.error_log import ErrorLog
from tests.brute_force.catalog import EXPECTED
from tests.brute_force.profiles import all_messages
from tests.brute_force.rows import (
    landed_app,
    landed_billing,
    read_landed_events,
    filter_valid_events,
)
from tests.support.frames import assert_same_rows, collect_rows, table_rows, write_table
from tests.support.odd_rows import build_zip_archive

# Synthetic uploads: one user signs up and purchases, and one row has an invalid date format.
SIGNUP = (
    '[{"event_name":"signup","event_timestamp":1,"user_id":"007","geo":{"city":"Ely"}}]'
)
PURCHASE = """Event_Name,profile_id,event_datetime,vendor_product_id,total_revenue_usd
subscription_started,007,"March 5, 2024, 9:00 AM",monthly,9.99
subscription_renewed,007,2024-04-05T00:00:00Z,monthly,19.98
"""


@pytest.fixture
def run(spark, tmp_path, odd_data):
    """Run a CLI command, expanding ``~`` to ``tmp_path`` and ``@name`` to an input table path."""

    def expand_arg(arg: str) -> str:
        if arg.startswith("@"):
            return f"{odd_data}/{arg[1:]}.parquet"
        return arg.replace("~", str(tmp_path))

    return lambda command: main([expand_arg(arg) for arg in shlex.split(command)])


@pytest.fixture
def fetch(spark, run, tmp_path_factory):
    """Run a CLI command and return its output as a DataFrame."""

    def fetch_output(command: str):
        output_path = tmp_path_factory.mktemp("fetched") / "rows"
        run(f"{command} --output {output_path}")
        return spark.read.parquet(str(output_path))

    return fetch_output


def upload(base_dir: Path, name: str, content: bytes) -> None:
    path = base_dir / "bucket" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_help_shows_docstring_for_every_command_and_plan(capsys):
    commands = {name.replace("_", "-"): command for name, command in COMMANDS.items()}
    commands |= {f"plan {name}": plan for name, plan in PLANS.items()}
    parser = build_parser()
    for command_line, handler in commands.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command_line.split(), "--help"])
        assert handler.__doc__.splitlines()[0] in capsys.readouterr().out


def test_byte_size_parses_unit_suffixes():
    assert [byte_size(text) for text in ("17", "2k", "3M", "1g")] == [
        17,
        2048,
        3 << 20,
        1 << 30,
    ]


@pytest.mark.parametrize(
    ("option", "value"),
    [("--zone", "Asia/Tokio"), ("--trigger-names", '{"inserts": "signup"}')],
)
def test_rejects_invalid_option_values(capsys, option, value):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["run-system", option, value])
    assert f"argument {option}:" in capsys.readouterr().err


def test_run_system_builds_profiles_and_enriched_events(run, fetch, tmp_path, capsys):
    system_command = """run-system --bucket ~/bucket --events ~/events --topic ~/topic --errors ~/errors
        --profiles ~/profiles --checkpoint ~/progress --zone Asia/Tokyo
        --trigger-names '{"inserts": ["signup"]}'"""
    upload(tmp_path, "billing/märz 5%.csv", PURCHASE.encode())
    run(system_command)
    assert fetch("read --kind profiles --table ~/profiles").isEmpty()
    upload(tmp_path, "app/day.zip", build_zip_archive({"events.json": SIGNUP}))
    run(system_command)
    run("replay-errors --source ~/errors --events ~/events --errors ~/remaining")
    run("refresh --events ~/events --profiles ~/profiles")
    run("compact --events ~/events")

    history_df = fetch("lookup --events ~/events --user-id 007")
    assert sorted(history_df.select("event_datetime", "city", "state").collect()) == [
        (timestamp, "Ely", "monthly") for timestamp in (1, 1709596800, 1712275200)
    ]
    capsys.readouterr()
    run("superseded --table ~/events")
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_multi_bucket_ingestion_is_queryable_with_sql(run, fetch, tmp_path):
    archive = build_zip_archive({"events.json": SIGNUP.replace("signup", "first_open")})
    upload(tmp_path / "east", "in/ü *.gz", PURCHASE.encode())
    upload(tmp_path / "west", "in/ü *.gz", archive)
    failures = {
        "billing/gone": "missing_object",
        "billing/in": "missing_object",
        None: "bad_id",
    }
    failures |= {
        "Billing/in/ü *.gz": "unknown_bucket",
        "billing/../bucket/in/ü *.gz": "bad_id",
    }
    files = [("application/zip", "app/in/ü *.gz"), ("text/csv", "billing/in/ü *.gz")]
    files += [("text/csv", file_id) for file_id in failures]
    notifications = [
        {"message_id": message_id, "content_type": content_type, "file_id": file_id}
        for message_id, (content_type, file_id) in enumerate(files)
    ]
    write_table(
        tmp_path / "announced" / "0.parquet", "file_notifications", notifications * 2
    )
    inputs = (
        "--roots billing=~/east/bucket app=~/west/bucket --notifications ~/announced"
    )
    tables = "--events ~/events --profiles ~/profiles"
    run(
        f"run-system {inputs} {tables} --topic ~/topic --errors ~/errors --checkpoint ~/progress"
    )
    run(f"name-tables --warehouse ~/names {tables}")
    run(
        f"fetch-uploads {inputs} --table ~/receipts --errors ~/failed --checkpoint ~/fetcher"
    )
    run("merge-upserts --kind profiles --table ~/profiles")

    query = (
        "SELECT file_id, p.state FROM unified_events JOIN profiles p USING (user_id)"
    )
    result_df = fetch(f"sql --warehouse ~/names --statement '{query}'")
    assert sorted(result_df.collect()) == [
        (file_id, "monthly") for _, file_id in files[:2]
    ]
    error_log = ErrorLog(result_df.sparkSession, str(tmp_path / "errors"))
    entries = (
        error_log.entries("file_id string, cause string")
        .dropna(subset="cause")
        .collect()
    )
    assert {entry.file_id: entry.cause for entry in entries} == failures
    receipts = (
        fetch("read --kind receipts --table ~/receipts").orderBy("message_id").collect()
    )
    assert [row.status for row in receipts] == [
        "fetched",
        "fetched",
        *failures.values(),
    ]
    assert receipts[0].sha256 == hashlib.sha256(archive).hexdigest()


def test_erase_users_deletes_users_listed_in_file(run, fetch, tmp_path, odd_data):
    (tmp_path / "requests.txt").write_text("0029\nu-000000000000\n")
    sources = (
        "--events @stored_events --profiles @stored_profiles --errors @error_lines"
    )
    run(f"erase-users --users ~/requests.txt {sources} --output ~/kept")
    remaining_rows = fetch("read --kind events --table ~/kept/stored_events").collect()
    original_user_ids = {
        row["user_id"] for row in table_rows(odd_data, "stored_events")
    }
    assert original_user_ids - {row.user_id for row in remaining_rows} == {
        "0029",
        "u-000000000000",
    }


def test_deduplicates_bulk_loads_in_place(run, fetch, tmp_path):
    upload(tmp_path, "march.csv", PURCHASE.encode())
    upload(tmp_path, "day.zip", build_zip_archive({"events.json": SIGNUP}))
    run("create-event-table --events ~/events --user-buckets 3")
    for command in ("load-csv", "load-zip", "load-zip --strict"):
        run(f"{command} --bucket ~/bucket --events ~/events --errors ~/errors")
    run("dedupe --source ~/events --events ~/events")
    events_df = fetch("read --kind events --table ~/events").select(
        "file_id", "event_name"
    )
    assert dict(events_df.collect()) == {
        "day.zip": "signup",
        "march.csv": "subscription_started",
    }
    assert events_df.count() == 2


def test_bulk_loads_and_replays_update_profiles_via_topic(run, fetch, tmp_path):
    short_month_csv = PURCHASE.replace("2024-04-05T00:00:00Z", '"Apr 5, 2024, 9:00 AM"')
    upload(tmp_path, "march.csv", short_month_csv.encode())
    upload(
        tmp_path,
        "day.zip",
        build_zip_archive({"events.json": SIGNUP.replace("signup", "first_open")}),
    )
    outputs = "--events ~/events --topic ~/topic"
    run(f"load-zip --bucket ~/bucket {outputs} --errors ~/errors --strict")
    run(f"load-csv --bucket ~/bucket {outputs} --errors ~/errors --zone Asia/Tokyo")
    run(
        f"replay-errors --source ~/errors {outputs} --errors ~/remaining --zone Asia/Tokyo"
    )
    run("merge-triggers --topic ~/topic --profiles ~/profiles --errors ~/errors")

    [profile] = fetch("read --kind profiles --table ~/profiles").collect()
    assert (profile.city, profile.profile_total_revenue_usd) == (
        "Ely",
        Decimal("19.98"),
    )
    history = fetch("lookup --events ~/events --user-id 007").collect()
    assert max(event.event_datetime for event in history) == 1712275200


def test_migrated_tables_support_maintenance_and_reporting(run, fetch, odd_data):
    events = "--events ~/stored_events"
    profiles = "--profiles ~/stored_profiles"
    run(f"create-event-table --source @stored_events {events}")
    run(f"create-profile-table --source @stored_profiles {profiles} --errors ~/errors")
    run(
        f"backfill --rows @subscription_rows --records @app_records {events} --errors ~/errors"
    )
    run(f"repair-profiles {events} {profiles}")
    run(f"merge-triggers --topic @trigger_messages {profiles} --errors ~/errors")
    run(f"fill-reasons {events} {profiles}")
    run(f"enrich --source ~/stored_events {events} {profiles}")

    backfilled_rows = list(EXPECTED["backfill_missing_events"](odd_data))
    events_df = fetch("read --kind events --table ~/stored_events")
    assert events_df.count() == len(table_rows(odd_data, "stored_events")) + len(
        backfilled_rows
    )
    assert events_df.filter("city = 'Stale'").isEmpty()
    assert (
        fetch("plan users_without_profile --data-dir ~")
        .filter("has_first_event")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("kind", "inputs", "plan"),
    [
        ("event-counts", "--records @app_records", "stream_hourly_event_counts"),
        ("proceeds", "--topic @trigger_messages", "stream_daily_proceeds"),
        ("states", "--topic @trigger_messages", "stream_state_counts"),
        (
            "checkouts",
            "--rows @subscription_rows --records @app_records",
            "stream_checkout_outcomes",
        ),
    ],
)
def test_live_tables_can_be_read_back(run, fetch, odd_data, kind, inputs, plan):
    run(f"live-{kind} {inputs} --table ~/table --checkpoint ~/progress")
    assert_same_rows(
        fetch(f"read --kind {kind} --table ~/table"), list(EXPECTED[plan](odd_data))
    )


def test_landed_feeds_update_profiles_and_produce_enriched_events(run, fetch, odd_data):
    feeds = "--rows @subscription_rows --records @app_records"
    tables = "--profiles ~/profiles --errors ~/errors"
    run(f"publish-triggers {feeds} --topic ~/topic --checkpoint ~/publisher")
    run(f"update-profiles --topic ~/topic {tables} --checkpoint ~/updater")
    run(f"enrich-feeds {feeds} {tables} --events ~/events --checkpoint ~/enricher")
    events_df = fetch("read --kind events --table ~/events")
    assert events_df.count() == len(filter_valid_events(read_landed_events(odd_data)))
    assert not events_df.filter("city = 'Ely'").isEmpty()


def test_recomputing_recent_sketches_does_not_double_count(run, fetch, odd_data):
    run("sketch-reach --events @stored_events --table ~/reach")
    run("sketch-reach --events @stored_events --table ~/reach --since 2024-01-30T12:00")
    expected = collect_rows(fetch(f"plan approx_event_reach --data-dir {odd_data}"))
    assert_same_rows(fetch("estimate-reach --table ~/reach"), expected)


def test_rejected_rows_and_messages_share_error_log(run, fetch, odd_data):
    run("load-rows --rows @subscription_rows --events ~/events --errors ~/error_lines")
    run("quarantine-triggers --topic @trigger_messages --errors ~/error_lines")
    failures = [
        row
        for row in landed_billing(odd_data) + all_messages(odd_data)
        if row["reason"]
    ]
    counts_df = (
        fetch("plan error_log_summary --data-dir ~")
        .groupBy("error_kind")
        .sum("n_lines")
    )
    assert dict(counts_df.collect()) == Counter(row["reason"] for row in failures)


def test_read_requires_existing_table(run, fetch, odd_data):
    with pytest.raises(FileNotFoundError):
        run("read --kind parameters --table ~/wide")
    run(
        "widen-parameters --records @app_records --table ~/wide --checkpoint ~/progress"
    )
    parameters_df = fetch("read --kind parameters --table ~/wide")
    assert parameters_df.count() == len(filter_valid_events(landed_app(odd_data)))
