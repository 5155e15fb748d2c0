"""Helpers for dict rows, and parsers that turn billing and app records into validated events."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import timedelta
from functools import cache
from operator import itemgetter

from tests.brute_force import formats
from tests.support.frames import table_rows

FIRST_EVENT_NAMES = ("first_open", "first_event")
PURCHASE_EVENT_NAMES = ("subscription_started", "non_subscription_purchase")
END_STATE_BY_EVENT = {
    "subscription_expired": "Expired",
    "subscription_cancelled": "Cancelled",
}
REVENUE_EVENT_NAMES = (*PURCHASE_EVENT_NAMES, "subscription_renewed")
UPDATE_EVENT_NAMES = (*REVENUE_EVENT_NAMES, *END_STATE_BY_EVENT)
AMOUNT_COLUMNS = ("proceeds_usd", "profile_total_revenue_usd")
ENRICHMENT_COLUMNS = ("city", "region", "country", "os", "app_version", "state")
SECOND, MINUTE, HOUR, DAY = (timedelta(seconds=n) for n in (1, 60, 3600, 86400))


def select_fields(row: dict, names: str, **extra_fields) -> dict:
    return {name: row.get(name) for name in names.split()} | extra_fields


def groups(rows: Iterable, key: Callable) -> dict:
    grouped = defaultdict(list)
    for row in rows:
        grouped[key(row)].append(row)
    return grouped


def group_by_user(events: list[dict]) -> dict:
    return groups(
        [e for e in events if e["user_id"] is not None], itemgetter("user_id")
    )


def normalize_json(value):
    """Convert a parsed JSON object to a hashable form that ignores key order."""
    if isinstance(value, dict):
        return frozenset((key, normalize_json(child)) for key, child in value.items())
    return value


def normalize_row(row: dict) -> dict:
    """Normalize a result row's JSON columns, parsing the amounts in `message` as numbers."""
    row = dict(row)
    for name in row.keys() & {"event_parameters", "row_json", "message"}:
        value = formats.parse_object(row[name])
        if name == "message":
            value |= {
                column: formats.amount_of(formats.as_text(value[column]))
                for column in AMOUNT_COLUMNS
            }
        row[name] = normalize_json(value)
    return row


def parse_billing_event(fields: dict, parse_seconds=formats.seconds_of) -> dict:
    seconds = parse_seconds(fields.get("event_datetime"))
    amounts = {name: formats.amount_of(fields.get(name)) for name in AMOUNT_COLUMNS}
    amount_error = "bad_amount" if formats.INVALID in amounts.values() else None
    return select_fields(
        fields,
        "cancellation_reason vendor_product_id total_revenue_usd",
        source="csv",
        user_id=fields.get("user_id") or fields.get("profile_id"),
        event_name=fields.get("Event_Name"),
        event_datetime=seconds,
        event_ts=(
            None if seconds is None else formats.micros_to_datetime(seconds * 10**6)
        ),
        reason="bad_time" if seconds is None else amount_error,
        row_json=normalize_json(fields),
        **{
            name: None if value == formats.INVALID else value
            for name, value in amounts.items()
        },
    )


def app_event(body: str | None) -> dict:
    record = formats.parse_object(body)
    if record is None:
        return {"reason": "not_object"}
    micros = formats.as_integer(record.get("event_timestamp"))
    flattened = formats.flatten_json(record)
    return {
        "source": "json",
        "user_id": formats.as_text(record.get("user_id")),
        "event_name": formats.as_text(record.get("event_name")),
        "event_datetime": micros,
        "event_ts": formats.micros_to_datetime(micros),
        "reason": None if formats.micros_to_datetime(micros) else "bad_time",
        "record": record,
        "flat": flattened,
        "event_parameters": normalize_json(flattened),
        "n_parameters": len(flattened),
    }


def filter_valid_events(events: Iterable[dict], *names: str) -> list[dict]:
    return [
        e for e in events if not e["reason"] and (not names or e["event_name"] in names)
    ]


@cache
def landed_billing(data: str) -> list[dict]:
    events = []
    for row in table_rows(data, "subscription_rows"):
        fields = {name: value or None for name, value in row.items()}
        event = parse_billing_event(fields | {"Event_Name": fields["event_name"]})
        events.append(
            event | select_fields(row, "row_id landed_at", origin_id=row["row_id"])
        )
    return events


@cache
def landed_app(data: str) -> list[dict]:
    rows = table_rows(data, "app_records")
    return [
        row | app_event(row["body"]) | {"origin_id": row["record_id"]} for row in rows
    ]


def read_landed_events(data: str) -> list[dict]:
    return landed_billing(data) + landed_app(data)


def read_distinct_stored_events(data: str) -> list[dict]:
    return list(
        {tuple(row.values()): row for row in table_rows(data, "stored_events")}.values()
    )


def parse_event_parameters(event: dict) -> dict:
    return formats.parse_object(event["event_parameters"]) or {}
