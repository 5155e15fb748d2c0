"""Plain Python value and file parsers, written for clarity and independent of the library."""

import base64
import io
import json
import re
import zipfile
import zlib
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import NamedTuple

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
INVALID = "invalid"
MALFORMED = object()


class Number(NamedTuple):
    written: str


def _deduplicate_keys(pairs: list) -> dict:
    members = {}
    for key, value in pairs:
        members.pop(key, None)
        members[key] = value
    return members


_DECODER = json.JSONDecoder(
    object_pairs_hook=_deduplicate_keys,
    parse_int=Number,
    parse_float=Number,
    parse_constant=int,
)


def parse_json(text: str | None):
    try:
        return MALFORMED if text is None else _DECODER.decode(text)
    except ValueError:
        return MALFORMED


def parse_object(text: str | None) -> dict | None:
    value = parse_json(text)
    return value if isinstance(value, dict) else None


def as_text(value) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Number):
        return value.written
    return value if isinstance(value, str) else None


def as_integer(value) -> int | None:
    if isinstance(value, Number):
        number = Decimal(value.written)
    elif isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
        number = Decimal(value)
    else:
        return None
    return int(number) if -(2**63) - 1 < number < 2**63 else None


def type_name(value) -> str:
    return {str: "string", Number: "number", bool: "boolean", type(None): "null"}[
        type(value)
    ]


def iter_leaf_paths(value, path=()):
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_leaf_paths(child, (*path, str(key)))
    else:
        yield path, value


def flatten_json(value) -> dict:
    return {"_".join(path): leaf for path, leaf in iter_leaf_paths(value)}


def micros_to_datetime(micros: int | None) -> datetime | None:
    try:
        return None if micros is None else EPOCH + timedelta(microseconds=micros)
    except OverflowError:
        return None


def datetime_to_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def seconds_of(text: str | None, layout: str = "%B %d, %Y, %I:%M %p") -> int | None:
    try:
        return (
            datetime_to_micros(
                datetime.strptime(text or "", layout).replace(tzinfo=UTC)
            )
            // 10**6
        )
    except ValueError:
        return None


def amount_of(text: str | None) -> Decimal | str | None:
    text = (text or "").strip(" ")
    if not text:
        return None
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return INVALID
    try:
        return Decimal(text).quantize(Decimal("1e-9"), ROUND_HALF_UP, Context(prec=38))
    except ArithmeticError:
        return INVALID


def decode_message(data: str | None) -> dict | None:
    try:
        return parse_object(base64.b64decode(data or "", validate=True).decode())
    except ValueError:
        return None


def parse_csv_records(text: str):
    fields = []
    for match in re.finditer(r'(?s)(?:"((?:[^"]|"")*+)"|([^,\n]*?))(,|\r?\n|\Z)', text):
        quoted, unquoted, delimiter = match.groups()
        fields.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != ",":
            if len(fields) > 1 or unquoted != "":
                yield fields
            fields = []


def read_csv(content: bytes) -> tuple[list[str], list[dict]] | None:
    """Return the header and data rows, or None if the content is not valid UTF-8."""
    try:
        text = content.decode().removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None
    header, *rows = list(parse_csv_records(text)) or [[]]
    padded = [row + [""] * len(header) for row in rows]
    return header, [
        {name: value or None for name, value in zip(header, row)} for row in padded
    ]


def parse_json_array(content: bytes) -> tuple[str, list[tuple[str, int]]]:
    """Return the parse status and the raw text and end byte offset of each complete element."""
    try:
        text, is_utf8 = content.decode(), True
    except UnicodeDecodeError as error:
        text, is_utf8 = content[: error.start].decode() + "\0", False
    parsed = parse_json(text) if is_utf8 else MALFORMED
    status = (
        "broken"
        if parsed is MALFORMED
        else "array" if type(parsed) is list else "other_json"
    )
    elements = []
    delimiter = re.match(r"[ \t\r\n]*\[[ \t\r\n]*", text)
    while delimiter:
        try:
            value, end = _DECODER.raw_decode(text, delimiter.end())
        except ValueError:
            break
        if isinstance(value, Number) and re.fullmatch(r"\.?|[eE][+-]?", text[end:]):
            break
        elements.append((text[delimiter.end() : end], len(text[:end].encode())))
        delimiter = re.compile(r"[ \t\r\n]*,[ \t\r\n]*").match(text, end)
    return status, elements


class ArchiveMember(NamedTuple):
    name: str
    size: int
    status: str
    elements: list[str]
    cause: str | None


def read_archive(content: bytes) -> list[ArchiveMember] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    members = []
    for entry in archive.infolist():
        status, elements = "broken", []
        try:
            data = archive.read(entry)
            status, elements = parse_json_array(data)
            cause = "bad_syntax" if data.decode() else "empty"
        except UnicodeDecodeError:
            cause = "not_utf8"
        except RuntimeError:
            cause = "encrypted"
        except (zipfile.BadZipFile, zlib.error):
            cause = "damaged"
        cause = None if status != "broken" else "directory" if entry.is_dir() else cause
        raw_elements = [text for text, _ in elements]
        members.append(
            ArchiveMember(entry.filename, entry.file_size, status, raw_elements, cause)
        )
    return members
