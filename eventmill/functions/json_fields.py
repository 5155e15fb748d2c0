"""Strictly parse declared fields from JSON objects in the JVM.

``from_json`` alone is not exact enough for IDs and monetary amounts, for two reasons:

* It ignores trailing text after the object. Each document is therefore parsed as the first element
  of a *pair*. The second is a random sentinel, which is only found at that position if the
  document has no trailing content.
* When reading a field as a string, it reformats numbers (``58e5`` becomes ``5800000.0``) and
  returns objects as JSON text, and it fails on very long keys and deep nesting inside such a
  value. The *plain* result is used when none of that can have happened, which is nearly always.
  The remaining rows are reparsed from a *tagged* copy of their text, in which every value is
  wrapped in an object that names its type: 7.50 becomes ``{"literal":"7.50"}``. Every value then
  matches the requested type, so nothing is reformatted and unused values are simply skipped.

The private helpers take and return SQL strings, which are much faster to build than Column
expressions of this size.
"""

import secrets
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class FieldType(Enum):
    """How a field is parsed. Values that do not match the type become null."""

    TEXT = "a string unescaped, a number or boolean as written"
    STRING = "a string unescaped"
    INTEGER = "a number without its fraction, or a string of digits with optional sign; 64 bits"


# A dict describes an object with those keys; a one-element list describes an array of that shape.
JsonShape = FieldType | dict | list

_END_MARKER_FIELD = "_end_of_document"
_SENTINEL_TOKEN = secrets.token_hex(16)
_STRICT_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '2147483647', 'maxNumLen', '2147483647', 'maxStringLen', '2147483647',
    'columnNameOfCorruptRecord', '_malformed')"""

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_LITERAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false"
# Match well-formed keys that are far longer than any key declared in a shape.
_LONG_KEY_CHARS = 2000
_KEY_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY_PATTERN = rf'"{_KEY_CHAR_PATTERN}{{{_LONG_KEY_CHARS},}}+"(?=\s*+:)'
# Prefixes of plain values that may not have been strings, and that may have been reserialized.
_NON_STRING_PATTERN = r'\A(?:[{\["\d-]|true\z|false\z)'
_RESERIALIZED_PATTERN = r'\A(?:[{\["]|0\z|-?\d++\.)'
# Captures the sign, integer part, fraction and exponent.
_NUMBER_PARTS_PATTERN = r"(-?)(\d++)\.?(\d*+)[eE]?([+-]?\d*+)"


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, shape: dict[str, JsonShape]
) -> DataFrame:
    """Parse the fields declared in ``shape`` from ``json_col`` into the struct ``output_col``.

    The struct is null unless the document is a well-formed object. A field is null if it is
    missing or has the wrong type. For duplicate keys in an object, the last occurrence wins.
    """
    plain_parse_sql = _parse_with_sentinel(
        json_col,
        {key: _shape_to_ddl(field_shape) for key, field_shape in shape.items()},
    )
    tagged_parse_sql = _parse_with_sentinel(
        _tag_values(json_col), _get_tag_types(shape)
    )
    plain_root = "_plain.pair[0]"
    tagged_root = "_tagged.pair[0]"
    needs_reparse = f"if({_is_well_formed('_plain')}, {_may_be_altered(plain_root, shape, '', json_col)}, true)"
    struct_sql = f"""CASE
        WHEN {_is_well_formed("_tagged")} THEN {_read_tagged_value(tagged_root, shape)}
        WHEN _tagged IS NULL THEN {_read_plain_value(plain_root, shape)} END"""
    # Use one projection per step so that neither parse runs more than once per row.
    return (
        df.selectExpr("*", f"{plain_parse_sql} AS _plain")
        .selectExpr("*", f"if({needs_reparse}, {tagged_parse_sql}, NULL) AS _tagged")
        .selectExpr("* EXCEPT (_plain, _tagged)", f"{struct_sql} AS {output_col}")
    )


def parse_leaf_integer(leaf_col: str) -> Column:
    """Parse the flattened JSON leaf in ``leaf_col`` as a ``FieldType.INTEGER``."""
    return F.expr(f"""CASE {leaf_col}.value_type
        WHEN 'string' THEN {_read_plain_value(f"{leaf_col}.value_text", FieldType.INTEGER)}
        WHEN 'number' THEN {_integer_part(f"{leaf_col}.value_text")} END""")


def _from_json_sql(document: str, schema: str) -> str:
    return f"from_json({document}, '{schema}', {_STRICT_OPTIONS})"


def _parse_with_sentinel(document: str, field_types: dict[str, str]) -> str:
    pair_sql = f"""concat('{{"pair":[', {document}, ',{{"{_END_MARKER_FIELD}":"{_SENTINEL_TOKEN}"}}]}}')"""
    return _from_json_sql(
        pair_sql,
        f"pair array<{_struct_ddl({**field_types, _END_MARKER_FIELD: 'string'})}>, _malformed string",
    )


def _is_well_formed(parsed_col: str) -> str:
    """Build a predicate that checks a parsed document is well-formed with no trailing content."""
    return f"""{parsed_col}._malformed IS NULL AND size({parsed_col}.pair) = 2
        AND get({parsed_col}.pair, 1).{_END_MARKER_FIELD} = '{_SENTINEL_TOKEN}'"""


def _struct_ddl(field_types: dict[str, str]) -> str:
    return (
        "struct<"
        + ",".join(f"`{key}`:{data_type}" for key, data_type in field_types.items())
        + ">"
    )


def _shape_to_ddl(shape: JsonShape) -> str:
    if isinstance(shape, dict):
        return _struct_ddl(
            {key: _shape_to_ddl(field_shape) for key, field_shape in shape.items()}
        )
    return f"array<{_shape_to_ddl(shape[0])}>" if isinstance(shape, list) else "string"


def _may_be_altered(value: str, shape: JsonShape, key: str, document: str) -> str:
    """Build a predicate for plain values that look altered and may not have been JSON strings."""
    if isinstance(shape, dict):
        return " OR ".join(
            _may_be_altered(
                f"{value}.`{field_name}`", field_shape, field_name, document
            )
            for field_name, field_shape in shape.items()
        )
    if isinstance(shape, list):
        return f"exists({value}, _item -> {_may_be_altered('_item', shape[0], key, document)})"
    altered_pattern = (
        _NON_STRING_PATTERN if shape is FieldType.STRING else _RESERIALIZED_PATTERN
    )
    key_may_be_escaped = rf"contains({document}, r'\u00')"
    has_non_string_value = rf"""{document} RLIKE r'"\Q{key}\E"\s*+:\s*+[^"]'"""
    return f"if({value} RLIKE r'{altered_pattern}', {key_may_be_escaped} OR {has_non_string_value}, false)"


def _read_plain_value(value: str, shape: JsonShape) -> str:
    """Build SQL to read a value whose scalars were not altered by parsing."""
    if isinstance(shape, dict):
        fields = {
            key: _read_plain_value(f"{value}.`{key}`", field_shape)
            for key, field_shape in shape.items()
        }
        return _named_struct_sql(value, fields)
    if isinstance(shape, list):
        return f"transform({value}, _item -> {_read_plain_value('_item', shape[0])})"
    if shape is FieldType.INTEGER:
        return rf"if({value} RLIKE r'\A[+-]?\d++\z', try_cast({value} AS BIGINT), NULL)"
    return value


def _tag_values(document: str) -> str:
    """Build SQL to tag values by type. The result is well-formed exactly when the input is."""
    without_long_keys = _replace_tokens(
        document,
        rf'[^"]++|(?!{_LONG_KEY_PATTERN}){_STRING_PATTERN}',
        _LONG_KEY_PATTERN,
        '""',
    )
    text = f"if(octet_length({document}) > {_LONG_KEY_CHARS}, {without_long_keys}, {document})"
    text = _replace_tokens(text, rf'[^"{{\[]++|{_STRING_PATTERN}', r"[{\[]", '{"$2":$2')
    text = _replace_tokens(text, rf'[^"}}\]]++|{_STRING_PATTERN}', r"[}\]]", "$2}")
    text = _replace_tokens(
        text, rf'[^"]++|{_STRING_PATTERN}\s*+:', _STRING_PATTERN, '{"string":$2}'
    )
    return _replace_tokens(
        text, rf'[^"\dtf-]++|{_STRING_PATTERN}', _LITERAL_PATTERN, '{"literal":"$2"}'
    )


def _replace_tokens(
    text: str, skip_pattern: str, token_pattern: str, replacement: str
) -> str:
    """Build SQL to replace tokens (``$2``), scanning from the start until neither pattern matches."""
    return rf"regexp_replace({text}, r'\G((?:{skip_pattern})*+)({token_pattern})', '$1{replacement}')"


def _get_tag_types(shape: JsonShape) -> dict[str, str]:
    """Map each tag that a value matching ``shape`` can have to its DDL type."""
    if isinstance(shape, dict):
        return {
            "{": _struct_ddl(
                {
                    key: _struct_ddl(_get_tag_types(field_shape))
                    for key, field_shape in shape.items()
                }
            )
        }
    if isinstance(shape, list):
        return {"[": f"array<{_struct_ddl(_get_tag_types(shape[0]))}>"}
    return {"string": "string", "literal": "string"}


def _read_tagged_value(value: str, shape: JsonShape) -> str:
    if isinstance(shape, dict):
        members = f"{value}.`{{`"
        fields = {
            key: _read_tagged_value(f"{members}.`{key}`", field_shape)
            for key, field_shape in shape.items()
        }
        return _named_struct_sql(members, fields)
    if isinstance(shape, list):
        return (
            f"transform({value}.`[`, _item -> {_read_tagged_value('_item', shape[0])})"
        )
    literal = f"{value}.literal"
    literal_sql_by_type = {
        FieldType.TEXT: literal,
        FieldType.STRING: "NULL",
        FieldType.INTEGER: _integer_part(literal),
    }
    return f"coalesce({_read_plain_value(f'{value}.string', shape)}, {literal_sql_by_type[shape]})"


def _named_struct_sql(source: str, fields: dict[str, str]) -> str:
    struct_args = ", ".join(f"'{key}', {value}" for key, value in fields.items())
    return f"if({source} IS NULL, NULL, named_struct({struct_args}))"


def _integer_part(number: str) -> str:
    """Build SQL to extract a number's integer part from its text, as a cast would round it first."""
    sign, integer_digits, fraction_digits, exponent = (
        f"regexp_extract({number}, r'{_NUMBER_PARTS_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    # Cap the exponent: twenty trailing zeros already overflow BIGINT for any nonzero number.
    shift = f"least(double({exponent} || '.0'), length({number}) + 20)"
    digits = f"rpad({integer_digits} || {fraction_digits}, int(greatest(length({integer_digits}) + {shift}, 0)), '0')"
    return f"if({integer_digits} = '', NULL, try_cast({sign} || '0' || {digits} AS BIGINT))"
