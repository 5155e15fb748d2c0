"""Reference implementations for uploads and JSON exports that read each file fully into memory."""

from collections import defaultdict
from collections.abc import Iterable
from functools import cache

from tests.brute_force import formats
from tests.brute_force.rows import (
    FIRST_EVENT_NAMES,
    UPDATE_EVENT_NAMES,
    app_event,
    parse_billing_event,
    select_fields,
    filter_valid_events,
)
from tests.support.frames import table_rows

BYTE_LIMITS = (10485760, 32768)


def read_bucket_objects(data: str, content_type: str) -> list[dict]:
    return [
        row
        for row in table_rows(data, "bucket_objects")
        if row["content_type"] == content_type
    ]


def parse_upload(
    content_type: str, file_id: str | None, content: bytes | None
) -> list[dict]:
    file_metadata = {"content_type": content_type, "file_id": file_id}
    if content is None:
        return [file_metadata | {"reason": "missing_object"}]
    parsed = (formats.read_csv if content_type == "text/csv" else formats.read_archive)(
        content
    )
    if parsed is None:
        return [file_metadata | {"reason": "unreadable_file"}]
    if content_type == "text/csv":
        return [
            file_metadata | parse_billing_event(row) | {"pos": pos}
            for pos, row in enumerate(parsed[1])
        ]
    records = []
    for member_no, member in enumerate(parsed):
        member_metadata = file_metadata | {
            "member_no": member_no,
            "member_name": member.name,
        }
        records += [
            member_metadata | app_event(body) | {"pos": pos}
            for pos, body in enumerate(member.elements)
        ]
        if member.status == "broken":
            records.append(member_metadata | {"reason": "broken_member"})
    return records


def load_bucket_records(data: str, kind: str) -> list[dict]:
    return [
        e
        for obj in read_bucket_objects(data, kind)
        for e in parse_upload(kind, obj["file_id"], obj["content"])
    ]


@cache
def announced_loads(data: str) -> dict[tuple, list[dict]]:
    content_by_file_id = {
        row["file_id"]: row["content"] for row in table_rows(data, "bucket_objects")
    }
    notified_files = {
        (row["content_type"], row["file_id"])
        for row in table_rows(data, "file_notifications")
    }
    return {
        (kind, file_id): parse_upload(kind, file_id, content_by_file_id.get(file_id))
        for kind, file_id in notified_files
        if kind in ("text/csv", "application/zip")
    }


def load_notified_records(data: str) -> list[dict]:
    return [event for events in announced_loads(data).values() for event in events]


EVENT_COLUMNS = "user_id event_name event_datetime event_ts"
BILLING_COLUMNS = "proceeds_usd profile_total_revenue_usd cancellation_reason"


def ingest_uploads_stream(data):
    columns = f"source file_id pos {EVENT_COLUMNS} event_parameters n_parameters {BILLING_COLUMNS}"
    return [
        select_fields(e, columns, member_no=e.get("member_no", 0))
        for e in filter_valid_events(load_notified_records(data))
    ]


def ingest_csv_files(data):
    return [
        select_fields(e, f"file_id pos {EVENT_COLUMNS} {BILLING_COLUMNS}")
        for e in filter_valid_events(load_bucket_records(data, "text/csv"))
    ]


def ingest_zip_archives(data):
    columns = f"file_id member_no pos member_name {EVENT_COLUMNS} event_parameters n_parameters"
    return [
        select_fields(event, columns)
        for event in filter_valid_events(load_bucket_records(data, "application/zip"))
    ]


def ingest_error_log(data):
    columns = "content_type file_id member_no pos reason row_json"
    return [
        select_fields(event, columns)
        for event in load_notified_records(data)
        if event["reason"]
    ]


def ingest_restart_recovery(data):
    for (content_type, file_id), events in announced_loads(data).items():
        yield {
            "content_type": content_type,
            "file_id": file_id,
            "n_events": len(filter_valid_events(events)),
            "n_triggers": len(
                filter_valid_events(events, *FIRST_EVENT_NAMES, *UPDATE_EVENT_NAMES)
            ),
            "n_errors": len(events) - len(filter_valid_events(events)),
        }


def iter_archive_members(data):
    for row in read_bucket_objects(data, "application/zip"):
        for member_no, member in enumerate(formats.read_archive(row["content"]) or []):
            yield {"file_id": row["file_id"], "member_no": member_no}, member


def list_archive_members(data):
    for member_key, (name, size, status, elements, _) in iter_archive_members(data):
        yield dict(
            member_key,
            member_name=name,
            n_bytes=size,
            status=status,
            n_elements=len(elements),
        )


def ingest_zip_abort_member(data):
    for member_key, member in iter_archive_members(data):
        loaded_timestamps = []
        stop_reason = None
        n_lost = 0
        for event in map(app_event, member.elements):
            if event["reason"]:
                stop_reason = stop_reason or event["reason"]
            elif stop_reason:
                n_lost += 1
            else:
                loaded_timestamps.append(event["event_datetime"])
        yield member_key | {
            "n_loaded": len(loaded_timestamps),
            "last_event_datetime": loaded_timestamps[-1] if loaded_timestamps else None,
            "stop_reason": stop_reason
            or ("broken_member" if member.status == "broken" else None),
            "n_lost": n_lost,
        }


def faults_of_csv(content: bytes):
    parsed = formats.read_csv(content)
    if parsed is None:
        yield None, None, None, "not_utf8", None
    for pos, row in enumerate(parsed[1] if parsed else []):
        raw_timestamp = row.get("event_datetime")
        if formats.seconds_of(raw_timestamp) is None:
            yield None, pos, "event_datetime", (
                "bad_time" if raw_timestamp else "missing_time"
            ), raw_timestamp
        for name in ("proceeds_usd", "profile_total_revenue_usd"):
            if formats.amount_of(row.get(name)) == formats.INVALID:
                yield None, pos, name, "bad_amount", row[name]


def faults_of_archive(content: bytes):
    members = formats.read_archive(content)
    if members is None:
        yield None, None, None, "not_archive", None
    for member_no, member in enumerate(members or []):
        if member.cause:
            yield member_no, None, None, member.cause, None
        for pos, body in enumerate(
            member.elements if member.cause != "not_utf8" else []
        ):
            record = formats.parse_object(body)
            if record is None:
                yield member_no, pos, None, "not_object", None
            elif app_event(body)["reason"]:
                raw_timestamp = formats.as_text(record.get("event_timestamp"))
                cause = "missing_time" if raw_timestamp is None else "bad_time"
                yield member_no, pos, "event_timestamp", cause, raw_timestamp


def diagnose_upload_faults(data):
    columns = ("member_no", "pos", "field_name", "cause", "raw_value")
    for kind, find_faults in (
        ("text/csv", faults_of_csv),
        ("application/zip", faults_of_archive),
    ):
        for row in read_bucket_objects(data, kind):
            for fault in find_faults(row["content"]):
                yield dict(zip(columns, fault), file_id=row["file_id"])


def csv_header_drift(data):
    parsed_files = [
        (row["created_at"], formats.read_csv(row["content"]))
        for row in read_bucket_objects(data, "text/csv")
    ]
    files = [
        (created_at, *content)
        for created_at, content in parsed_files
        if content and content[0]
    ]
    for name in {name for _, header, _ in files for name in header if name}:
        files_with_column = [
            (created_at, rows) for created_at, header, rows in files if name in header
        ]
        yield {
            "column_name": name,
            "n_files": len(files_with_column),
            "n_files_without": len(files) - len(files_with_column),
            "n_rows": sum(len(rows) for _, rows in files_with_column),
            "n_filled": sum(
                row[name] is not None for _, rows in files_with_column for row in rows
            ),
            "first_seen": min(created_at for created_at, _ in files_with_column),
            "last_seen": max(created_at for created_at, _ in files_with_column),
        }


def prefixes_of(file_id: str, content: bytes, budgets: Iterable[int]):
    elements = formats.parse_json_array(content)[1]
    for budget in budgets:
        if end_offsets := [end for _, end in elements if end <= budget]:
            yield {
                "file_id": file_id,
                "budget_bytes": budget,
                "n_elements": len(end_offsets),
                "end_byte": end_offsets[-1],
                "array_json": content[: end_offsets[-1]].decode() + "]",
            }


def pieces_of(file_id: str, content: bytes, budgets: Iterable[int]):
    elements = formats.parse_json_array(content)[1]
    for budget in budgets:
        chunks, cumulative_bytes = defaultdict(dict), 0
        for pos, (text, _) in enumerate(elements):
            cumulative_bytes += len(text.encode())
            chunks[(cumulative_bytes - 1) // budget][pos] = text
        for chunk_index, texts in chunks.items():
            yield {
                "file_id": file_id,
                "budget_bytes": budget,
                "piece_no": chunk_index,
                "first_pos": min(texts),
                "n_elements": len(texts),
                "n_bytes": len("".join(texts.values()).encode()),
                "array_json": f"[{','.join(texts.values())}]",
            }


def extract_export_prefix(data):
    for row in table_rows(data, "json_exports"):
        yield from prefixes_of(row["file_id"], row["content"].encode(), BYTE_LIMITS)


def split_json_exports(data):
    for row in table_rows(data, "json_exports"):
        yield from pieces_of(row["file_id"], row["content"].encode(), BYTE_LIMITS)
