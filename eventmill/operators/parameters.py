"""Explode, catalog and extract the flattened parameters of app events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.functions.flatten import flat_leaves, top_level_leaves
from eventmill.functions.json_fields import parse_leaf_integer
from eventmill.operators.records import parse_app_events
from eventmill.sizes import ensure_parallelism
from eventmill.vocabulary import APP

# The ``event_params`` entries to extract as columns, mapped to the field that holds their value.
NAMED_PARAMETERS = {
    "session_id": "int_value",
    "screen": "string_value",
    "engagement_time_msec": "int_value",
    "product_id": "string_value",
    "price": "double_value",
}

_ENTRY_PREFIX = "event_params_"


def explode_record_leaves(records: DataFrame) -> DataFrame:
    """Explode each well-formed landed JSON record into one row per leaf, valid event or not."""
    return ensure_parallelism(records).select(
        "record_id", F.inline(flat_leaves("body"))
    )


def build_key_catalog(records: DataFrame) -> DataFrame:
    """Catalog each event name's flattened keys, with type counts and first and last seen times."""
    leaves = parse_app_events(records).select(
        "event_name", "event_ts", F.inline(flat_leaves("body"))
    )
    return leaves.groupBy("event_name", "flat_key").agg(
        F.count("*").alias("n_records"),
        *[
            F.count_if(F.col("value_type") == value_type).alias(f"n_{value_type}s")
            for value_type in ("string", "number", "boolean", "null")
        ],
        F.min("event_ts").alias("first_seen"),
        F.max("event_ts").alias("last_seen"),
    )


def extract_named_parameters(
    events: DataFrame, params: dict[str, str] = NAMED_PARAMETERS
) -> DataFrame:
    """Extract the given ``event_params`` entries from stored app events as typed columns.

    Flattening indexes these entries by position, so a parameter's key varies between events.
    If several entries share a name, the one with the highest index is used.
    """
    event_columns = ["user_id", "event_name", "event_ts"]
    return (
        ensure_parallelism(events.filter(F.col("source") == APP))
        .select(
            *event_columns,
            top_level_leaves("event_parameters", _ENTRY_PREFIX).alias("leaves"),
        )
        .withColumn("entries", _extract_param_entries(F.col("leaves")))
        .withColumns({name: _value_key(name, field) for name, field in params.items()})
        .withColumns({name: _find_leaf(F.col(name)) for name in params})
        .select(
            *event_columns,
            *[_read_leaf(name, field).alias(name) for name, field in params.items()],
        )
    )


def _extract_param_entries(leaves: Column) -> Column:
    """Return each entry's ``name`` and key prefix (``stem``) as structs sortable by entry index."""

    def is_name_leaf(leaf: Column) -> Column:
        key = leaf["flat_key"]
        return key.endswith("_key") & key.rlike(rf"\A{_ENTRY_PREFIX}\d+_key\z")

    def to_entry(leaf: Column) -> Column:
        prefix = F.substring_index(leaf["flat_key"], "_", 3)
        # Compare indexes by length and then as text, since they may overflow any integer type.
        index = F.ltrim(F.substring_index(prefix, "_", -1), F.lit("0"))
        name = leaf["value_text"]
        return F.struct(
            F.length(index), index, prefix.alias("stem"), name.alias("name")
        )

    return F.transform(F.filter(leaves, is_name_leaf), to_entry)


def _value_key(name: str, value_field: str) -> Column:
    last_entry = F.array_max(F.filter("entries", lambda entry: entry["name"] == name))
    return F.concat(last_entry["stem"], F.lit(f"_value_{value_field}"))


def _find_leaf(key: Column) -> Column:
    return F.get(F.filter("leaves", lambda leaf: leaf["flat_key"] == key), 0)


def _read_leaf(leaf_column: str, value_field: str) -> Column:
    text = F.col(f"{leaf_column}.value_text")
    if value_field == "int_value":
        return parse_leaf_integer(leaf_column)
    if value_field == "double_value":
        return F.when(
            F.col(f"{leaf_column}.value_type") == "number", text.cast("double")
        )
    return text
