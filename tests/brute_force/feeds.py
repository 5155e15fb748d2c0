"""Reference implementations of the landed feed and error log plans, using full scans."""

import re
from collections import Counter
from datetime import UTC, datetime
from fractions import Fraction
from math import ceil
from operator import itemgetter

from tests.brute_force import formats
from tests.brute_force.profiles import stored_profiles
from tests.brute_force.rows import (
    AMOUNT_COLUMNS,
    ENRICHMENT_COLUMNS,
    DAY,
    END_STATE_BY_EVENT,
    FIRST_EVENT_NAMES,
    HOUR,
    MINUTE,
    PURCHASE_EVENT_NAMES,
    SECOND,
    UPDATE_EVENT_NAMES,
    parse_billing_event,
    group_by_user,
    normalize_json,
    groups,
    landed_app,
    landed_billing,
    read_landed_events,
    select_fields,
    filter_valid_events,
)
from tests.brute_force.uploads import EVENT_COLUMNS, BILLING_COLUMNS
from tests.support.frames import table_rows


def validate_subscription_rows(data):
    fields = f"row_id user_id event_name event_datetime {BILLING_COLUMNS} reason"
    return [select_fields(event, fields) for event in landed_billing(data)]


def backfill_missing_events(data):
    dedup_key = itemgetter("source", "user_id", "event_name", "event_datetime")
    seen_keys = set(map(dedup_key, table_rows(data, "stored_events")))
    for event in sorted(
        filter_valid_events(read_landed_events(data)), key=itemgetter("origin_id")
    ):
        if dedup_key(event) not in seen_keys:
            seen_keys.add(dedup_key(event))
            yield select_fields(
                event,
                f"source origin_id {EVENT_COLUMNS} event_parameters {BILLING_COLUMNS}",
            )


def publish_trigger_events(data):
    common_fields = (
        "source user_id event_name event_datetime vendor_product_id total_revenue_usd"
    )
    for event in filter_valid_events(
        read_landed_events(data), *FIRST_EVENT_NAMES, *UPDATE_EVENT_NAMES
    ):
        message = select_fields(
            event,
            f"{common_fields} {BILLING_COLUMNS} event_parameters",
            **dict.fromkeys(ENRICHMENT_COLUMNS),
        )
        message["event_datetime"] = formats.Number(str(event["event_datetime"]))
        yield select_fields(
            event, f"{common_fields} origin_id", message=normalize_json(message)
        )


def stream_enrich_events(data):
    profiles = stored_profiles(data)
    for event in filter_valid_events(read_landed_events(data)):
        enrichment = select_fields(
            profiles.get(event["user_id"], {}), " ".join(ENRICHMENT_COLUMNS)
        )
        yield select_fields(
            event, "source origin_id user_id event_name event_ts"
        ) | enrichment


def stream_hourly_event_counts(data):
    def group_key(event):
        return (
            event["event_ts"].replace(minute=0, second=0, microsecond=0),
            event["event_name"],
        )

    deduplicated = {
        event["body"]: event for event in filter_valid_events(landed_app(data))
    }
    for (hour, name), events in groups(deduplicated.values(), group_key).items():
        n_anonymous = sum(event["user_id"] is None for event in events)
        yield dict(
            hour_start=hour,
            event_name=name,
            n_events=len(events),
            n_anonymous=n_anonymous,
        )


def stream_checkout_outcomes(data):
    purchases = group_by_user(
        filter_valid_events(landed_billing(data), *PURCHASE_EVENT_NAMES)
    )
    for user_id, checkouts in group_by_user(
        filter_valid_events(landed_app(data), "begin_checkout")
    ).items():
        for checkout in checkouts:
            checkout_ts = checkout["event_ts"]
            start = checkout_ts.replace(second=0, microsecond=0)
            matches = [
                p
                for p in purchases[user_id]
                if p["event_ts"] >= start and p["event_ts"] - checkout_ts <= HOUR
            ]
            earliest = min(matches, key=itemgetter("event_ts", "row_id"), default={})
            outcome = select_fields(
                earliest,
                "row_id",
                purchase_ts=earliest.get("event_ts"),
                abandoned=not earliest,
            )
            yield select_fields(
                checkout, "record_id user_id", checkout_ts=checkout_ts
            ) | outcome


def placement(view):
    params = view["record"].get("event_params")
    result = None
    for param in params if isinstance(params, list) else []:
        if isinstance(param, dict) and param.get("key") == "placement":
            value = param.get("value")
            result = (
                formats.as_text(value.get("string_value"))
                if isinstance(value, dict)
                else None
            )
    return result


def paywall_attribution(data):
    views = group_by_user(filter_valid_events(landed_app(data), "paywall_view"))
    for purchase in filter_valid_events(landed_billing(data), *PURCHASE_EVENT_NAMES):
        purchase_ts = purchase["event_ts"]
        views_in_window = [
            v
            for v in views[purchase["user_id"]]
            if -DAY <= v["event_ts"] - purchase_ts < MINUTE
        ]
        last_view = max(
            views_in_window, key=itemgetter("event_ts", "record_id"), default={}
        )
        attribution = select_fields(
            last_view, "record_id", view_ts=last_view.get("event_ts")
        )
        attribution["placement"] = placement(last_view) if last_view else None
        yield select_fields(
            purchase, "row_id user_id proceeds_usd", purchase_ts=purchase_ts
        ) | attribution


def events_state_as_of(data):
    changes = group_by_user(
        filter_valid_events(
            landed_billing(data), *PURCHASE_EVENT_NAMES, *END_STATE_BY_EVENT
        )
    )
    for event in filter_valid_events(landed_app(data)):
        prior_changes = [
            c for c in changes[event["user_id"]] if c["event_ts"] <= event["event_ts"]
        ]
        latest = max(prior_changes, key=itemgetter("event_ts", "row_id"), default={})
        state = END_STATE_BY_EVENT.get(
            latest.get("event_name"), latest.get("vendor_product_id")
        )
        yield select_fields(
            event,
            "record_id user_id event_ts",
            state=state,
            state_ts=latest.get("event_ts"),
        )


def plan_switches(data):
    payments = filter_valid_events(
        landed_billing(data), "subscription_started", "subscription_renewed"
    )
    payments = sorted(
        (e for e in payments if e["vendor_product_id"]),
        key=itemgetter("event_ts", "row_id"),
    )
    pairs = [
        pair
        for rows in group_by_user(payments).values()
        for pair in zip(rows, rows[1:])
    ]
    pairs_by_products = groups(
        pairs, lambda pair: tuple(e["vendor_product_id"] for e in pair)
    )
    for (from_product, to_product), switches in pairs_by_products.items():
        if from_product != to_product:
            gaps = [
                (after["event_ts"] - before["event_ts"]) / DAY
                for before, after in switches
            ]
            yield {
                "from_product": from_product,
                "to_product": to_product,
                "n_switches": len(switches),
                "n_users": len({before["user_id"] for before, _ in switches}),
                "mean_gap_days": sum(gaps) / len(gaps),
            }


def late_arrival_report(data):
    by_day_and_source = groups(
        filter_valid_events(read_landed_events(data)),
        lambda e: (e["landed_at"].date(), e["source"]),
    )
    for (day, source), events in by_day_and_source.items():
        delays = sorted(
            (event["landed_at"] - event["event_ts"]) // SECOND for event in events
        )
        yield {
            "landed_date": day,
            "source": source,
            "n_events": len(delays),
            "n_future": sum(delay < 0 for delay in delays),
            "n_late": sum(delay > 86400 for delay in delays),
            "p50_seconds": delays[ceil(Fraction(50, 100) * len(delays)) - 1],
            "p95_seconds": delays[ceil(Fraction(95, 100) * len(delays)) - 1],
            "max_seconds": delays[-1],
        }


def stitch_user_identities(data):
    rows = table_rows(data, "subscription_rows")
    id_pairs = [{"user": row["user_id"], "billing": row["profile_id"]} for row in rows]
    for row in table_rows(data, "app_records"):
        body = formats.parse_object(row["body"]) or {}
        ids = {"user": body.get("user_id"), "device": body.get("user_pseudo_id")}
        id_pairs.append({kind: formats.as_text(value) for kind, value in ids.items()})
    edges = [
        {(kind, value) for kind, value in ids.items() if value} for ids in id_pairs
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    edges += [
        {("user", value), ("billing", value)} & component_by_node.keys()
        for _, value in component_by_node
    ]
    for edge in edges:
        if len({id(component_by_node[node]) for node in edge}) > 1:
            smaller, larger = sorted(
                (component_by_node[node] for node in edge), key=len
            )
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    for component in {
        id(component): component for component in component_by_node.values()
    }.values():
        summary = {
            "identity_id": min(map(":".join, component)),
            "n_ids": len(component),
            "n_users": sum(kind == "user" for kind, _ in component),
        }
        yield from (
            {"id_kind": kind, "id_value": value} | summary for kind, value in component
        )


def flatten_app_records(data):
    for row in table_rows(data, "app_records"):
        body = formats.parse_json(row["body"])
        for key, leaf in (
            {} if body is formats.MALFORMED else formats.flatten_json(body)
        ).items():
            value = {
                "value_type": formats.type_name(leaf),
                "value_text": formats.as_text(leaf),
            }
            yield select_fields(row, "record_id", flat_key=key) | value


def parameter_key_catalog(data):
    leaves = [
        (e, key, leaf)
        for e in filter_valid_events(landed_app(data))
        for key, leaf in e["flat"].items()
    ]
    for (name, key), occurrences in groups(
        leaves, lambda x: (x[0]["event_name"], x[1])
    ).items():
        type_counts = Counter(formats.type_name(leaf) for _, _, leaf in occurrences)
        yield {
            "event_name": name,
            "flat_key": key,
            "n_records": len(occurrences),
            **{
                f"n_{kind}s": type_counts[kind]
                for kind in ("string", "number", "boolean", "null")
            },
            "first_seen": min(event["event_ts"] for event, _, _ in occurrences),
            "last_seen": max(event["event_ts"] for event, _, _ in occurrences),
        }


def iso_seconds(text: str | None, fraction_pattern: str = "") -> int | None:
    match = re.fullmatch(
        rf"\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d{fraction_pattern}Z", text or "", re.ASCII
    )
    return formats.seconds_of(text[:19], "%Y-%m-%dT%H:%M:%S") if match else None


def error_log_summary(data):
    def group_key(row):
        entry = formats.parse_object(row["line_text"]) or {}
        seconds = iso_seconds(formats.as_text(entry.get("timestamp")), r"(\.\d+)?")
        if seconds is None or not isinstance(entry.get("error"), str):
            return None, None
        return datetime.fromtimestamp(seconds, UTC).date(), entry["error"].split(":")[0]

    for (day, kind), rows in groups(table_rows(data, "error_lines"), group_key).items():
        lines = [row["line_text"] for row in rows]
        logged_rows = (
            [formats.parse_object(line).get("row") for line in lines] if day else []
        )
        yield {
            "log_date": day,
            "error_kind": kind,
            "n_lines": len(rows),
            "n_distinct": len(set(lines)),
            "n_files": len({row["log_file"] for row in rows}),
            "n_with_row": sum(isinstance(row, dict) for row in logged_rows),
        }


def replay_error_log(data):
    def parse_timestamp_lenient(text):
        text = (text or "").strip(" ")
        candidates = [
            formats.seconds_of(text),
            formats.seconds_of(text, "%b %d, %Y, %I:%M %p"),
            iso_seconds(text),
        ]
        return next((seconds for seconds in candidates if seconds is not None), None)

    for line in {row["line_text"] for row in table_rows(data, "error_lines")}:
        row = (formats.parse_object(line) or {}).get("row")
        if isinstance(row, dict):
            event = parse_billing_event(
                {k: formats.as_text(v) or None for k, v in row.items()},
                parse_timestamp_lenient,
            )
            fields = f"user_id event_name event_datetime {' '.join(AMOUNT_COLUMNS)}"
            yield select_fields(
                event, fields, line_text=line, recovered=not event["reason"]
            )


def paywall_conversion(data):
    attributed = [
        row for row in paywall_attribution(data) if row["record_id"] is not None
    ]
    purchases = groups(attributed, itemgetter("placement"))
    for name, views in groups(
        filter_valid_events(landed_app(data), "paywall_view"), placement
    ).items():
        yield {
            "placement": name,
            "n_views": len(views),
            "n_viewers": len(group_by_user(views)),
            "n_purchases": len(purchases[name]),
            "proceeds_usd": sum(row["proceeds_usd"] or 0 for row in purchases[name]),
            "purchases_per_view": len(purchases[name]) / len(views),
        }
