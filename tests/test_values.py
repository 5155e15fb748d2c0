"""Test the timestamp, amount, base64 and JSON functions against the standard library."""

import base64
import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventmill.functions import times
from eventmill.functions.amounts import add_amounts, parse_amount
from eventmill.functions.encoding import from_base64, to_json_object, to_base64
from eventmill.functions.flatten import flat_json, flat_leaves
from eventmill.functions.json_fields import FieldType, with_parsed_json
from tests.brute_force import formats
from tests.support import odd_rows
from tests.support.frames import collect_rows
from tests.support.json_texts import corrupt_text, json_texts

LARGE_EXAMPLE_SETTINGS = settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def create_texts_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def apply(spark, function, texts) -> list:
    result = create_texts_df(spark, texts).select(
        function(F.col("text")).alias("value")
    )
    return [row["value"] for row in collect_rows(result)]


def test_csv_timestamps_match_strptime(spark):
    texts = [
        f"{month} {day}, {year}, {hour}:{minute} {am_pm}"
        for month in ("February", "MAY", "sept", "Dec")
        for day in ("0", "1", "09", "29", "30", "001")
        for year in (
            "2023",
            "2024",
            "0000",
            "0001",
            "1582",
            "9999",
            "24",
            "+2024",
            "20245",
        )
        for hour, minute in (
            ("12", "00"),
            ("1", "7"),
            ("0", "10"),
            ("13", "0"),
            ("3", "60"),
        )
        for am_pm in ("AM", "pm")
    ]
    texts += [
        *odd_rows.INVALID_TIMESTAMPS,
        "May  5,\t2024,\n3:07 PM",
        "May 5, 2024, 3:07 PM\n",
    ]
    assert apply(spark, times.csv_seconds, texts) == [
        formats.seconds_of(text) for text in texts
    ]


def test_csv_timestamps_use_given_time_zone(spark):
    seconds = apply(
        spark,
        lambda text: times.csv_seconds(text, "Asia/Tokyo"),
        ["May 5, 2024, 9:00 AM"],
    )
    assert seconds == [datetime(2024, 5, 5, tzinfo=UTC).timestamp()]


def test_utc_date_truncation_handles_pre_epoch_timestamps(spark):
    timestamp = times.timestamp_literal(-1)
    periods = spark.range(1).select(
        times.utc_day(timestamp), times.utc_week(timestamp), times.utc_month(timestamp)
    )
    assert tuple(periods.first()) == (
        date(1969, 12, 31),
        date(1969, 12, 29),
        date(1969, 12, 1),
    )


def test_amounts_match_decimal(spark):
    texts = [
        *odd_rows.VALID_AMOUNTS,
        *odd_rows.INVALID_AMOUNTS,
        "1e-99999999",
        "1e99999999",
        "-0.0e50",
    ]
    texts += [
        "9" * 29,
        "9" * 30,
        "9" * 29 + ".9999999995",
        "0" * 50 + "1",
        "1." + "3" * 60,
        "1e0003",
    ]
    amounts = [formats.amount_of(text) for text in texts]
    expected = [None if amount == formats.INVALID else amount for amount in amounts]
    assert apply(spark, parse_amount, texts) == expected


def test_add_amounts_preserves_nine_decimal_places(spark):
    doubled = apply(
        spark,
        lambda text: add_amounts(*[parse_amount(text)] * 2),
        ["1e-9", None, "2e28"],
    )
    assert doubled == [Decimal("2e-9"), 0, Decimal("4e28")]


def test_base64_round_trip_has_no_line_breaks(spark):
    texts = ["", "a", "ab", "é" * 500]
    encoded = apply(spark, to_base64, texts)
    assert encoded == [base64.b64encode(text.encode()).decode() for text in texts]
    assert apply(spark, from_base64, encoded) == texts


def test_from_base64_returns_null_for_invalid_base64_or_utf8(spark):
    texts = [
        "YQ",
        "YQ=",
        "YQ  ",
        "Y Q==",
        "YWJj\n",
        "====",
        "YQ==YQ==",
        "YWJ-",
        "/w==",
        None,
    ]
    assert apply(spark, from_base64, texts) == [None] * len(texts)


def test_json_object_keeps_nulls_and_embeds_json(spark):
    serialized = apply(
        spark,
        lambda text: to_json_object(F.struct(text), inner=text),
        ['{"a":1}', None],
    )
    expected = [{"text": '{"a":1}', "inner": {"a": 1}}, {"text": None, "inner": None}]
    assert [json.loads(text) for text in serialized] == expected


JSON_SCHEMA = {
    "a": FieldType.TEXT,
    "b": FieldType.INTEGER,
    "a_b": FieldType.STRING,
    "c": {"a": FieldType.TEXT, "b": [{"b": FieldType.INTEGER}]},
}


def extract_expected_fields(value, schema):
    if isinstance(schema, dict):
        if type(value) is not dict:
            return None
        return {
            key: extract_expected_fields(value.get(key), field_schema)
            for key, field_schema in schema.items()
        }
    if isinstance(schema, list):
        return (
            [extract_expected_fields(item, schema[0]) for item in value]
            if type(value) is list
            else None
        )
    if schema is FieldType.STRING:
        return value if type(value) is str else None
    return (
        formats.as_integer(value)
        if schema is FieldType.INTEGER
        else formats.as_text(value)
    )


def assert_fields_match(spark, texts):
    rows = collect_rows(
        with_parsed_json(create_texts_df(spark, texts), "fields", "text", JSON_SCHEMA)
    )
    assert rows == [
        {
            "text": t,
            "fields": extract_expected_fields(formats.parse_json(t), JSON_SCHEMA),
        }
        for t in texts
    ]


@LARGE_EXAMPLE_SETTINGS
@given(st.lists(json_texts, min_size=30, max_size=30), st.integers())
def test_parsed_fields_match_strict_parser(spark, texts, seed):
    rng = random.Random(seed)
    assert_fields_match(spark, texts + [corrupt_text(text, rng) for text in texts * 10])


def test_parsed_fields_preserve_literal_text_and_type(spark):
    values = [
        *odd_rows.EDGE_CASE_INTEGERS,
        *odd_rows.EDGE_CASE_SCALARS,
        "1e999",
        "-1e999",
        "0e999999999999",
    ]
    values += [
        "0.99999999999999999999999999999999999999999",
        "-9223372036854775808.5",
        "1" * 2000,
    ]
    texts = [
        f'{{"a":{v},"b" : {v},"a\\u005fb":{v},"c":{{"b":[{{"b":{v}}}]}}}}'
        for v in values
    ]
    texts += [f'{{"{key}":{value}}}' for key in JSON_SCHEMA for value in values]
    assert_fields_match(
        spark, texts + odd_rows.MALFORMED_JSON + ["{}{}", "{},{}", "\ufeff{}", None]
    )


@LARGE_EXAMPLE_SETTINGS
@given(st.lists(json_texts, min_size=30, max_size=30), st.integers())
def test_flattening_matches_reference_implementation(spark, texts, seed):
    texts = texts + [corrupt_text(text, random.Random(seed)) for text in texts]
    values = [formats.parse_json(text) for text in texts]
    expected = [
        None if value is formats.MALFORMED else formats.flatten_json(value)
        for value in values
    ]
    flattened = apply(spark, flat_json, texts)
    assert [row and formats.parse_object(row["json"]) for row in flattened] == expected
    assert [row["n_keys"] for row in flattened if row] == [
        len(e) for e in expected if e is not None
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('{"a_b":2,"a":{"b":1}}', {"a_b": "1"}),
        ('{"a":{"b":1},"a_b":2}', {"a_b": "2"}),
        ('{"a_b":1,"a":{"b":2},"a_b":3}', {"a_b": "3"}),
        ('{"a":{"x":1},"a":{"y":1.50}}', {"a_y": "1.50"}),
        ('{"a":{},"b":[],"c":null,"d":[[true]]}', {"c": None, "d_0_0": "true"}),
        ('"alone"', {"": "alone"}),
        ('{"half":"\\ud83c"}', {"half": "?"}),
    ],
)
def test_flattening_rules(spark, text, expected):
    [leaves] = apply(spark, flat_leaves, [text])
    assert {leaf["flat_key"]: leaf["value_text"] for leaf in leaves} == expected


def test_json_nesting_has_no_depth_limit(spark):
    depth = 12_000
    text = '{"a":"kept","deep":' + "[" * depth + "1" + "]" * depth + "}"
    [flattened] = apply(spark, flat_json, [text])
    assert json.loads(flattened["json"]) == {"a": "kept", "deep" + "_0" * depth: 1}
    assert (
        with_parsed_json(create_texts_df(spark, [text]), "fields", "text", JSON_SCHEMA)
        .first()
        .fields.a
        == "kept"
    )


def test_long_string_is_not_truncated(spark):
    length = 21_000_000
    parsed = with_parsed_json(
        create_texts_df(spark, [json.dumps({"a": "x" * length})]),
        "json",
        "text",
        JSON_SCHEMA,
    )
    assert parsed.select(F.length("json.a")).first()[0] == length


def test_parsing_handles_long_keys_and_deeply_nested_fields(spark):
    nested = "[" * 2000 + "]" * 2000
    long_key = "k\\n" * 30_000
    members = [f'"{long_key}":1', f'"x":{{"{long_key}":"{long_key}"}}', f'"a":{nested}']
    members += [f'"c":{{"a":{nested},"b":[{{"b":{nested}}},{nested},{{"b":3}}]}}']
    members += [
        f'"{long_key}\\q":1',
        f'"a":{nested}]',
        f'"a":{nested.replace("[]", "[,]")}',
    ]
    assert_fields_match(
        spark, [f'{{"a":"first",{member},"b":7}}' for member in members]
    )


def test_parsing_rejects_spoofed_end_of_document_marker(spark):
    # Synthetic input that mimics the wrapper added around each document during parsing.
    assert_fields_match(spark, ['{"a":"x"},{"_end_of_document":""}]} junk'])
