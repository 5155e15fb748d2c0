"""Reference implementations of the profile plans, applying messages sequentially."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from decimal import Decimal
from functools import cache
from operator import itemgetter

from tests.brute_force import formats
from tests.brute_force.rows import (
    END_STATE_BY_EVENT,
    FIRST_EVENT_NAMES,
    PURCHASE_EVENT_NAMES,
    UPDATE_EVENT_NAMES,
    REVENUE_EVENT_NAMES,
    group_by_user,
    groups,
    landed_app,
    select_fields,
    parse_event_parameters,
    filter_valid_events,
)
from tests.brute_force.uploads import load_notified_records
from tests.support.frames import table_rows


def build_profile(user_id: str, flat: dict) -> dict:
    fields = {key: formats.as_text(value) for key, value in flat.items()}
    device_keys = {
        "android": "device_mobile_marketing_name",
        "ios": "device_mobile_model_name",
    }
    return {
        "user_id": user_id,
        "city": fields.get("geo_city"),
        "region": fields.get("geo_region"),
        "country": fields.get("geo_country"),
        "os": fields.get("platform"),
        "app_version": fields.get("app_info_version"),
        "install_date": formats.as_integer(flat.get("user_first_touch_timestamp")),
        "device": fields.get(device_keys.get((fields.get("platform") or "").lower())),
        "os_version": fields.get("device_operating_system_version"),
    }


def get_profile_updates(
    event_name: str | None, product_id: str | None, revenue
) -> dict:
    updates = (
        {"profile_total_revenue_usd": revenue}
        if event_name in REVENUE_EVENT_NAMES
        else {}
    )
    if event_name in PURCHASE_EVENT_NAMES or event_name in END_STATE_BY_EVENT:
        updates["state"] = END_STATE_BY_EVENT.get(event_name, product_id)
    return updates


NULL_UPDATE_FIELDS = dict.fromkeys(
    ("profile_total_revenue_usd", "cancellation_reason", "state")
)


def replay(messages: Iterable[dict], profiles: dict[str, dict]) -> dict[str, dict]:
    for message in messages:
        user_id = message["user_id"]
        if user_id in profiles:
            profiles[user_id] = profiles[user_id] | message["sets"]
        elif message["event_name"] in FIRST_EVENT_NAMES:
            profiles[user_id] = (
                build_profile(user_id, message.get("flat", {})) | NULL_UPDATE_FIELDS
            )
    return profiles


def parse_message(row: dict) -> dict:
    payload = formats.decode_message(row["data"])
    if payload is None:
        return row | {"reason": "undecodable"}
    fields = {key: formats.as_text(value) for key, value in payload.items()}
    event_ts = formats.as_integer(payload.get("event_datetime"))
    if event_ts is not None:
        event_ts = formats.micros_to_datetime(
            event_ts * (10**6 if fields.get("source") == "csv" else 1)
        )
    revenue = formats.amount_of(fields.get("total_revenue_usd"))
    if revenue is None:
        revenue = formats.amount_of(fields.get("profile_total_revenue_usd"))
    updates = get_profile_updates(
        fields.get("event_name"), fields.get("vendor_product_id"), revenue
    )
    rejection_checks = {
        "no_user": fields.get("user_id") is None,
        "bad_time": event_ts is None,
        "bad_revenue": updates.get("profile_total_revenue_usd") == formats.INVALID,
    }
    parameters = payload.get("event_parameters")
    return row | select_fields(
        fields,
        "user_id event_name vendor_product_id proceeds_usd",
        event_ts=event_ts,
        sets=updates,
        flat=parameters if isinstance(parameters, dict) else {},
        reason=next(
            (reason for reason, failed in rejection_checks.items() if failed), None
        ),
    )


@cache
def all_messages(data: str) -> list[dict]:
    deliveries = groups(table_rows(data, "trigger_messages"), itemgetter("message_id"))
    return [
        parse_message(rows[0]) | {"n_deliveries": len(rows)}
        for rows in deliveries.values()
    ]


def get_sorted_valid_messages(data: str, timestamp_col: str = "event_ts") -> list[dict]:
    return sorted(
        filter_valid_events(all_messages(data)),
        key=itemgetter(timestamp_col, "message_id"),
    )


def stored_profiles(data: str) -> dict[str, dict]:
    rows = sorted(
        table_rows(data, "stored_profiles"), key=itemgetter("insert_id"), reverse=True
    )
    return {row["user_id"]: row for row in rows if row["user_id"] is not None}


INITIAL_PROFILE_FIELDS = (
    "user_id city region country os app_version install_date device os_version"
)


def uploads_to_profiles(data):
    def to_message(event):
        revenue = formats.amount_of(event.get("total_revenue_usd"))
        revenue = event.get("profile_total_revenue_usd") if revenue is None else revenue
        return event | {
            "sets": get_profile_updates(
                event["event_name"], event.get("vendor_product_id"), revenue
            )
        }

    events = [
        to_message(e)
        for e in filter_valid_events(load_notified_records(data))
        if e["user_id"] is not None
    ]
    events = [
        e
        for e in events
        if e["sets"].get("profile_total_revenue_usd") != formats.INVALID
    ]
    events.sort(
        key=lambda e: (e["event_ts"], e["file_id"], e.get("member_no", 0), e["pos"])
    )
    fields = f"{INITIAL_PROFILE_FIELDS} profile_total_revenue_usd state"
    return [select_fields(profile, fields) for profile in replay(events, {}).values()]


def apply_triggers_stream(data):
    return replay(get_sorted_valid_messages(data), {}).values()


def merge_triggers_into_profiles(data):
    existing = stored_profiles(data)
    for user_id, profile in replay(
        get_sorted_valid_messages(data), dict(existing)
    ).items():
        outcome = "unchanged" if profile == existing.get(user_id) else "updated"
        fields = f"{INITIAL_PROFILE_FIELDS} {' '.join(NULL_UPDATE_FIELDS)}"
        yield select_fields(
            profile, fields, outcome=outcome if user_id in existing else "inserted"
        )


def first_open_profiles(data):
    open_events = sorted(
        filter_valid_events(landed_app(data), *FIRST_EVENT_NAMES),
        key=itemgetter("event_ts", "record_id"),
    )
    for user_id, (first_open, *_) in groups(open_events, itemgetter("user_id")).items():
        if user_id is not None:
            yield build_profile(user_id, first_open["flat"]) | {
                "opened_at": first_open["event_ts"]
            }


def decode_trigger_messages(data):
    for message in get_sorted_valid_messages(data):
        name = message["event_name"]
        updates = message["sets"]
        yield select_fields(
            message,
            "message_id user_id event_name event_ts",
            operation=(
                "insert"
                if name in FIRST_EVENT_NAMES
                else "update" if name in UPDATE_EVENT_NAMES else "none"
            ),
            sets_state="state" in updates,
            new_state=updates.get("state"),
            sets_revenue="profile_total_revenue_usd" in updates,
            new_revenue=updates.get("profile_total_revenue_usd"),
        )


def rejected_trigger_messages(data):
    fields = "message_id publish_time reason data n_deliveries"
    return [
        select_fields(message, fields)
        for message in all_messages(data)
        if message["reason"]
    ]


def unhandled_trigger_counts(data):
    decodable = [
        message for message in all_messages(data) if message["reason"] != "undecodable"
    ]
    for name, messages in groups(decodable, itemgetter("event_name")).items():
        if name not in (*FIRST_EVENT_NAMES, *UPDATE_EVENT_NAMES):
            yield {
                "event_name": name,
                "n_messages": len(messages),
                "n_users": len({message["user_id"] for message in messages} - {None}),
                "first_published": min(message["publish_time"] for message in messages),
                "last_published": max(message["publish_time"] for message in messages),
            }


def profile_state_history(data):
    profiles, versions = {}, defaultdict(list)
    for message in get_sorted_valid_messages(data):
        user_id = message["user_id"]
        before = profiles.get(user_id)
        after = replay([message], profiles).get(user_id)
        if after != before:
            if before:
                versions[user_id][-1]["valid_to"] = message["event_ts"]
            version = {
                "version_no": len(versions[user_id]) + 1,
                "revenue_usd": after["profile_total_revenue_usd"],
                "valid_from": message["event_ts"],
                "valid_to": None,
            }
            versions[user_id].append(select_fields(after, "user_id state") | version)
    return [version for history in versions.values() for version in history]


def ignored_trigger_audit(data):
    existing_users = set(stored_profiles(data))
    users_with_insert = {
        m["user_id"]
        for m in filter_valid_events(all_messages(data), *FIRST_EVENT_NAMES)
    }
    for message in filter_valid_events(
        get_sorted_valid_messages(data), *FIRST_EVENT_NAMES, *UPDATE_EVENT_NAMES
    ):
        user_id, reason = message["user_id"], None
        if message["event_name"] in FIRST_EVENT_NAMES:
            reason = "repeated_insert" if user_id in existing_users else None
            existing_users.add(user_id)
        elif user_id not in existing_users:
            reason = "before_insert" if user_id in users_with_insert else "unknown_user"
        if reason:
            yield select_fields(
                message, "message_id user_id event_name event_ts", reason=reason
            )


def get_final_profile_values(data: str, timestamp_col: str) -> dict[str, dict]:
    values = defaultdict(dict)
    for message in get_sorted_valid_messages(data, timestamp_col):
        values[message["user_id"]] |= message["sets"]
    return values


def arrival_order_conflicts(data):
    by_event = get_final_profile_values(data, "event_ts")
    by_arrival = get_final_profile_values(data, "publish_time")
    for user_id in by_event:
        states = [values[user_id].get("state") for values in (by_event, by_arrival)]
        revenues = [
            v[user_id].get("profile_total_revenue_usd") for v in (by_event, by_arrival)
        ]
        if len(set(states)) > 1 or len(set(revenues)) > 1:
            fields = "user_id state_by_event state_by_arrival revenue_by_event revenue_by_arrival"
            yield dict(zip(fields.split(), [user_id, *states, *revenues]))


def stream_state_counts(data):
    counts = Counter(
        v["state"]
        for v in get_final_profile_values(data, "event_ts").values()
        if "state" in v
    )
    return [{"state": state, "n_users": n} for state, n in counts.items()]


def stream_daily_proceeds(data):
    by_day_and_product = groups(
        get_sorted_valid_messages(data),
        lambda m: (m["event_ts"].date(), m["vendor_product_id"]),
    )
    for (day, product_id), messages in by_day_and_product.items():
        parsed = [formats.amount_of(message["proceeds_usd"]) for message in messages]
        if amounts := [amount for amount in parsed if isinstance(amount, Decimal)]:
            yield {
                "event_date": day,
                "vendor_product_id": product_id,
                "n_payments": sum(amount > 0 for amount in amounts),
                "n_refunds": sum(amount < 0 for amount in amounts),
                "proceeds_usd": sum(amounts),
            }


def repair_missing_profiles(data):
    def nulls_first_key(row):
        return [(value is not None, value) for value in row.values()]

    existing = stored_profiles(data)
    for user_id, rows in group_by_user(table_rows(data, "stored_events")).items():
        candidates = [
            {"opened_at": row["event_ts"]}
            | build_profile(user_id, parse_event_parameters(row))
            for row in rows
            if row["event_name"] in FIRST_EVENT_NAMES
        ]
        if candidates and user_id not in existing:
            yield min(candidates, key=nulls_first_key)
