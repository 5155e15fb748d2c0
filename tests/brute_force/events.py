"""Reference implementations of the stored event reports, computed user by user."""

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from operator import itemgetter

import numpy as np

from tests.brute_force import formats
from tests.brute_force.rows import (
    DAY,
    FIRST_EVENT_NAMES,
    PURCHASE_EVENT_NAMES,
    group_by_user,
    read_distinct_stored_events,
    select_fields,
    parse_event_parameters,
)
from tests.support.frames import table_rows


def first_of_month(time: datetime):
    return time.date().replace(day=1)


def stored_app_events(data: str) -> list[dict]:
    return [row for row in table_rows(data, "stored_events") if row["source"] == "json"]


def event_params_to_columns(data):
    for row in stored_app_events(data):
        flat = parse_event_parameters(row)
        indices = [
            m[1]
            for key in flat
            if (m := re.fullmatch(r"event_params_([0-9]+)_key", key))
        ]
        index_by_name = {
            formats.as_text(flat[f"event_params_{i}_key"]): i
            for i in sorted(indices, key=int)
        }

        def get_param(name, value_type, flat=flat, index_by_name=index_by_name):
            return flat.get(
                f"event_params_{index_by_name.get(name)}_value_{value_type}_value"
            )

        price = get_param("price", "double")
        yield select_fields(
            row,
            "user_id event_name event_ts",
            session_id=formats.as_integer(get_param("session_id", "int")),
            screen=formats.as_text(get_param("screen", "string")),
            engagement_time_msec=formats.as_integer(
                get_param("engagement_time_msec", "int")
            ),
            product_id=formats.as_text(get_param("product_id", "string")),
            price=float(price.written) if isinstance(price, formats.Number) else None,
        )


def app_version_health(data):
    users = defaultdict(set)
    crashed = defaultdict(set)
    for user_id, rows in group_by_user(stored_app_events(data)).items():
        for row in rows:
            flat = parse_event_parameters(row)
            day = row["event_ts"].date()
            platform = formats.as_text(flat.get("platform"))
            platform_key = (day - day.weekday() * DAY, platform and platform.upper())
            version_key = (*platform_key, formats.as_text(flat.get("app_info_version")))
            users[platform_key].add(user_id)
            users[version_key].add(user_id)
            crashed[version_key] |= (
                {user_id} if row["event_name"] == "app_exception" else set()
            )
    for version_key, crashed_users in crashed.items():
        yield dict(zip(("week_start", "platform", "app_version"), version_key)) | {
            "n_users": len(users[version_key]),
            "n_crashed": len(crashed_users),
            "adoption": len(users[version_key]) / len(users[version_key[:2]]),
            "crash_free": 1 - len(crashed_users) / len(users[version_key]),
        }


def subscription_periods(data):
    actions = {
        f"subscription_{action}": action
        for action in ("cancelled", "expired", "renewed", "started")
    }
    events = [
        row for row in read_distinct_stored_events(data) if row["event_name"] in actions
    ]
    for user_id, rows in group_by_user(
        sorted(events, key=itemgetter("event_ts", "event_name"))
    ).items():
        periods, current = [], None
        for row in rows:
            action, event_ts = actions[row["event_name"]], row["event_ts"]
            if action in ("started", "renewed"):
                if current is None:
                    current = dict(
                        user_id=user_id, period_no=len(periods) + 1, started_at=event_ts
                    )
                    current |= dict(
                        cancelled_at=None, expired_at=None, n_renewals=0, proceeds_usd=0
                    )
                    periods.append(current)
                current["n_renewals"] += action == "renewed"
                current["proceeds_usd"] += row["proceeds_usd"] or 0
            elif current and action == "cancelled":
                current["cancelled_at"] = current["cancelled_at"] or event_ts
            elif current:
                current["expired_at"], current = event_ts, None
        yield from periods


def journey_purchase_probability(data):
    converted, dropped_off = object(), object()
    transitions = defaultdict(Counter)
    for rows in group_by_user(table_rows(data, "stored_events")).values():
        first_purchase_ts = min(
            (r["event_ts"] for r in rows if r["event_name"] in PURCHASE_EVENT_NAMES),
            default=None,
        )
        steps = {
            (row["event_ts"], row["event_name"])
            for row in rows
            if row["source"] == "json" and row["event_name"] is not None
            if first_purchase_ts is None or row["event_ts"] < first_purchase_ts
        }
        journey = [name for _, name in sorted(steps)] + [
            converted if first_purchase_ts else dropped_off
        ]
        for name, next_state in zip(journey, journey[1:]):
            transitions[name][next_state] += 1
    states = [*transitions, converted, dropped_off]
    transition_matrix = np.identity(len(states))
    for i, counts in enumerate(transitions.values()):
        transition_matrix[i] = [counts[state] / counts.total() for state in states]
    absorption_probs = np.linalg.matrix_power(transition_matrix, 2**20)
    for i, (name, counts) in enumerate(transitions.items()):
        yield {
            "event_name": name,
            "n_steps": counts.total(),
            "n_direct": counts[converted],
            "purchase_probability": float(absorption_probs[i, -2]),
        }


def subscription_survival(data):
    cutoff = datetime(2024, 7, 1, tzinfo=UTC)
    cohorts = defaultdict(list)
    for period in subscription_periods(data):
        start = period["started_at"]
        observed_until = min(period["expired_at"] or cutoff, cutoff)
        if start < cutoff:
            weeks, has_expired = (observed_until - start) // (
                7 * DAY
            ), observed_until < cutoff
            cohorts[first_of_month(start)].append((weeks, has_expired))
    for month, observations in cohorts.items():
        survival = 1.0
        for week in range(
            max(weeks + has_expired for weeks, has_expired in observations)
        ):
            at_risk = sum(
                weeks > week for weeks, _ in observations
            ) + observations.count((week, True))
            survival *= 1 - observations.count((week, True)) / at_risk
            yield {
                "cohort_month": month,
                "week_no": week,
                "n_at_risk": at_risk,
                "n_expired": observations.count((week, True)),
                "survival": survival,
            }


def acquisition_channel_value(data):
    def get_channel(row):
        return formats.as_text(parse_event_parameters(row).get("traffic_source_medium"))

    def sort_key(row):
        return row["event_ts"], get_channel(row) is not None, get_channel(row)

    cohorts = defaultdict(list)
    for rows in group_by_user(read_distinct_stored_events(data)).values():
        if open_events := [
            row for row in rows if row["event_name"] in FIRST_EVENT_NAMES
        ]:
            first_open = min(open_events, key=sort_key)
            amounts = [row["proceeds_usd"] or 0 for row in rows]
            cohorts[
                first_of_month(first_open["event_ts"]), get_channel(first_open)
            ].append(amounts)
    for (month, channel), user_amounts in cohorts.items():
        yield {
            "cohort_month": month,
            "channel": channel,
            "n_users": len(user_amounts),
            "n_payers": sum(max(amounts) > 0 for amounts in user_amounts),
            "proceeds_usd": sum(map(sum, user_amounts)),
            "value_per_user": float(sum(map(sum, user_amounts))) / len(user_amounts),
        }
