"""Flatten JSON documents whose schema is not known in advance.

A flat key joins the object keys and 0-based array indexes on a leaf's path with underscores.
Null leaves are kept and empty objects and arrays are dropped. When flat keys collide, the last
occurrence in the text wins. Spark's variant type sorts keys and reformats numbers, so it cannot
follow these rules; they are implemented as Arrow UDFs instead.
"""

import math
from collections.abc import Callable, Iterator
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmill.functions.strict_json import StrictDecoder, any_depth

# Maps flat keys to leaf values. Numbers are stored as their source text, in bytes.
Leaves = dict[str, str | bytes | bool | None]

_TYPE_NAMES = {str: "string", bytes: "number", bool: "boolean", type(None): "null"}
_JSON_LITERALS = {True: "true", False: "false", None: "null"}
_SERIALIZERS = {
    str: encode_basestring,
    bytes: bytes.decode,
    bool: _JSON_LITERALS.get,
    type(None): _JSON_LITERALS.get,
}


class Flattener:
    """Flattens well-formed JSON documents. An instance can be reused within a task."""

    def __init__(self) -> None:
        self._decode = StrictDecoder().decode
        self._decode_in_order = StrictDecoder(
            object_pairs_hook=_deduplicate_keys_keep_last
        ).decode

    def leaves(self, text: str, root: object = None) -> Leaves:
        """Return the leaves of ``text``. Pass ``root`` if a ``StrictDecoder`` already parsed it."""
        root = self._decode(text) if root is None else root
        with any_depth():
            pairs = (
                [("", root)]
                if type(root) in _TYPE_NAMES
                else _collect_leaf_pairs(root, "", [])
            )
            leaves = dict(pairs)
            # The position of a duplicate object key only matters when flat keys collide.
            if len(leaves) < len(pairs):
                return dict(_collect_leaf_pairs(self._decode_in_order(text), "", []))
        return leaves

    def as_json(self, text: str, root: object = None) -> tuple[bytes, int]:
        """Return the leaves serialized as a flat JSON object, and the leaf count."""
        leaves = self.leaves(text, root)
        return _serialize_leaves(leaves), len(leaves)


def flat_json(document: Column | str) -> Column:
    """Flatten a document to JSON, returning ``struct<json, n_keys>`` or null if malformed."""

    @F.arrow_udf("struct<json:string,n_keys:int>")
    def flatten_to_json(documents: pa.Array) -> pa.Array:
        json_texts, key_counts = [], []
        for leaves in _flatten_documents(documents):
            json_texts.append(None if leaves is None else _serialize_leaves(leaves))
            key_counts.append(None if leaves is None else len(leaves))
        columns = [pa.array(json_texts, pa.string()), pa.array(key_counts, pa.int32())]
        return pa.StructArray.from_arrays(
            columns, ["json", "n_keys"], mask=columns[0].is_null()
        )

    return flatten_to_json(document)


def typed_flat_json(document: Column | str) -> Column:
    """Return a document's non-null leaves as a JSON object keyed by ``<SQL type>:<flat key>``.

    The type is string, boolean, bigint or double. Numbers are serialized as JSON strings, and a
    number that overflows its type is typed as string.
    """

    @F.arrow_udf("string")
    def flatten_with_types(documents: pa.Array) -> pa.Array:
        json_texts = [
            _serialize_leaves(_add_type_prefixes(leaves or {}))
            for leaves in _flatten_documents(documents)
        ]
        return pa.array(json_texts, pa.string())

    return flatten_with_types(document)


def flat_leaves(document: Column | str) -> Column:
    """Flatten a document to ``array<struct<flat_key, value_type, value_text>>``.

    The type is string, number, boolean or null. Numbers keep their source text. A malformed
    document yields an empty array.
    """
    return _leaf_array(document, _flatten_documents)


def top_level_leaves(document: Column | str, key_prefix: str = "") -> Column:
    """Like ``flat_leaves``, but for an already flat object; nested values are ignored."""

    def extract_scalar_members(documents: pa.Array) -> Iterator[Leaves]:
        decode = StrictDecoder().decode
        for text in documents.to_pylist():
            try:
                root = decode(text or "null")
            except ValueError:
                root = None
            yield {
                key: value
                for key, value in (root.items() if type(root) is dict else ())
                if key.startswith(key_prefix) and type(value) in _TYPE_NAMES
            }

    return _leaf_array(document, extract_scalar_members)


def _leaf_array(
    document: Column | str,
    extract_leaves: Callable[[pa.Array], Iterator[Leaves | None]],
) -> Column:
    @F.arrow_udf("array<struct<flat_key:string,value_type:string,value_text:string>>")
    def list_leaves(documents: pa.Array) -> pa.Array:
        keys, values, offsets = [], [], [0]
        for leaves in extract_leaves(documents):
            if leaves:
                keys += leaves
                values += leaves.values()
            offsets.append(len(keys))
        value_types = [_TYPE_NAMES[type(value)] for value in values]
        value_texts = [
            _JSON_LITERALS[value] if type(value) is bool else value for value in values
        ]
        columns = [
            _to_string_array(column) for column in (keys, value_types, value_texts)
        ]
        leaf_structs = pa.StructArray.from_arrays(
            columns, ["flat_key", "value_type", "value_text"]
        )
        return pa.ListArray.from_arrays(offsets, leaf_structs)

    return list_leaves(document)


def _flatten_documents(documents: pa.Array) -> Iterator[Leaves | None]:
    """Yield the leaves of each document, or None if it is null or malformed."""
    flattener = Flattener()
    for text in documents.to_pylist():
        try:
            yield None if text is None else flattener.leaves(text)
        except ValueError:
            yield None


def _collect_leaf_pairs(
    container: dict | list, prefix: str, pairs: list[tuple]
) -> list[tuple]:
    for key, value in (
        container.items() if type(container) is dict else enumerate(container)
    ):
        if type(value) in _TYPE_NAMES:
            pairs.append((f"{prefix}{key}", value))
        else:
            _collect_leaf_pairs(value, f"{prefix}{key}_", pairs)
    return pairs


def _deduplicate_keys_keep_last(members: list[tuple]) -> dict:
    """Build a dict that keeps both the value and the position of each key's last occurrence."""
    last_index_by_key = {key: index for index, (key, _) in enumerate(members)}
    return dict(members[index] for index in sorted(last_index_by_key.values()))


def _add_type_prefixes(leaves: Leaves) -> Leaves:
    typed_leaves = {}
    for key, value in leaves.items():
        if type(value) is bytes:
            typed_leaves[f"{_infer_number_type(value)}:{key}"] = value.decode()
        elif value is not None:
            typed_leaves[f"{_TYPE_NAMES[type(value)]}:{key}"] = value
    return typed_leaves


def _infer_number_type(number: bytes) -> str:
    if number.lstrip(b"-").isdigit():
        return (
            "bigint"
            if len(number) <= 20 and -(2**63) <= int(number) < 2**63
            else "string"
        )
    return "double" if math.isfinite(float(number)) else "string"


def _serialize_leaves(leaves: Leaves) -> bytes:
    members = [
        f"{encode_basestring(key)}:{_SERIALIZERS[type(value)](value)}"
        for key, value in leaves.items()
    ]
    # UTF-8 cannot encode a lone surrogate; backslashreplace writes it as a valid JSON escape.
    return ("{" + ",".join(members) + "}").encode(errors="backslashreplace")


def _to_string_array(values: list) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        encoded = [
            value.encode(errors="replace") if type(value) is str else value
            for value in values
        ]
        return pa.array(encoded, pa.string())
