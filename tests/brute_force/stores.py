"""Reference implementations of the plans that span multiple stores."""

from collections import Counter
from datetime import UTC, datetime

from tests.brute_force import formats
from tests.brute_force import profiles as of_profiles
from tests.brute_force.rows import group_by_user, groups
from tests.support.frames import table_rows


def query_named_tables(data):
    last_run = datetime(2024, 6, 24, tzinfo=UTC)
    updated_profiles = {
        user_id: profile
        for user_id, profile in of_profiles.stored_profiles(data).items()
        if (profile["updated_at"] or last_run) > last_run
    }
    merged_profiles = of_profiles.merge_triggers_into_profiles(data)
    state_by_user = {row["user_id"]: row["state"] for row in merged_profiles}
    events = table_rows(data, "stored_events")
    users_without_events = [
        {"user_id": user_id}
        for user_id in state_by_user.keys() - group_by_user(events).keys()
    ]

    def get_group_key(row: dict) -> tuple:
        user_id = row["user_id"]
        event_state = (
            updated_profiles.get(user_id, row).get("state") if "source" in row else None
        )
        return (
            row.get("source"),
            event_state,
            state_by_user.get(user_id),
            user_id in state_by_user,
        )

    for key, rows in groups([*events, *users_without_events], get_group_key).items():
        yield dict(
            zip(("source", "event_state", "profile_state", "has_profile"), key),
            n_events=sum("source" in row for row in rows),
            n_profiles=len({row["user_id"] for row in rows} & state_by_user.keys()),
            proceeds_usd=sum(row.get("proceeds_usd") or 0 for row in rows),
        )


def extract_user_id(line: str) -> str | None:
    row = (formats.parse_object(line) or {}).get("row")
    if not isinstance(row, dict):
        return None
    return (
        formats.as_text(row.get("user_id"))
        or formats.as_text(row.get("profile_id"))
        or None
    )


def erase_user_data(data):
    events = table_rows(data, "stored_events")
    erased_user_ids = {
        user_id
        for user_id, rows in group_by_user(events).items()
        if max(row["event_ts"] for row in rows) < datetime(2024, 3, 1, tzinfo=UTC)
    }
    user_ids_by_store = {
        "events": [row["user_id"] for row in events],
        "profiles": list(of_profiles.stored_profiles(data)),
        "errors": [
            extract_user_id(row["line_text"]) for row in table_rows(data, "error_lines")
        ],
    }
    for store, user_ids in user_ids_by_store.items():
        for user_id, n_before in Counter(user_ids).items():
            n_after = 0 if user_id in erased_user_ids else n_before
            yield {
                "store_name": store,
                "user_id": user_id,
                "n_before": n_before,
                "n_after": n_after,
            }
