"""A wide table with one typed column per flattened parameter and schema evolution for new keys."""

import re
from collections.abc import Iterable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from eventmill.folders import Folder, staged
from eventmill.frames import empty
from eventmill.functions.flatten import typed_flat_json
from eventmill.schemas import BIGINT, TEXT, TIME, columns
from eventmill.sinks.versions import VersionLog, Version

_COLUMNS_FILE = "_columns.json"
_BASE_SCHEMA = columns(record_id=BIGINT, event_ts=TIME)
_TYPES = {
    "string": TEXT,
    "bigint": BIGINT,
    "double": DoubleType(),
    "boolean": BooleanType(),
}
_MAX_NAME_LENGTH = 120


class ParameterColumn(NamedTuple):
    """Mapping from a flattened key and SQL type to a table column."""

    name: str
    sql_type: str
    flat_key: str

    @property
    def slot(self) -> str:
        """This column's typed key in the output of ``typed_flat_json``."""
        return f"{self.sql_type}:{self.flat_key}"

    @property
    def field(self) -> StructField:
        """This column's schema field, with the flattened key as its comment."""
        return StructField(
            self.name, _TYPES[self.sql_type], metadata={"comment": self.flat_key}
        )


class WideTable:
    """Table with additive-only schema evolution, so existing files and queries remain valid.

    A key that arrives with a new type gets an additional column. The column count is unbounded;
    each batch's files contain only the columns populated in that batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.history = VersionLog(Folder(spark, path))

    def parameter_columns(self) -> list[ParameterColumn]:
        """Return the parameter columns with their flattened keys and types."""
        return self._columns_of(self.history.all())

    def append(self, records_df: DataFrame, label: str | None = None) -> None:
        """Append ``record_id``, ``event_ts`` and flattened ``body``, adding columns for new keys."""
        versions = self.history.all()
        flattened_df = records_df.select(
            "record_id", "event_ts", typed_flat_json("body").alias("slots")
        )

        def write_batch(staging_dir: Folder) -> None:
            with staged(flattened_df) as df:
                key_counts = _count_key_types(df)
                evolved_cols = _grow(self._columns_of(versions), key_counts)
                _pivot_parameters(
                    df, [col for col in evolved_cols if col.slot in key_counts]
                ).write.parquet(staging_dir.path)
            staging_dir.write_note(_COLUMNS_FILE, {"columns": evolved_cols})

        self.history.add(label, write_batch, versions)

    def read(self) -> DataFrame:
        """Read all rows with the latest schema. A column is null in rows that predate it."""
        versions = self.history.all()
        schema = _build_schema(self._columns_of(versions))
        if not versions:
            return empty(self.spark, schema)
        paths = [self.history.folder_of(version).path for version in versions]
        return self.spark.read.schema(schema).parquet(*paths)

    def _columns_of(self, versions: list[Version]) -> list[ParameterColumn]:
        if not versions:
            return []
        metadata = self.history.folder_of(versions[-1]).read_note(_COLUMNS_FILE)
        return [ParameterColumn(*column) for column in metadata["columns"]]


def _count_key_types(df: DataFrame) -> dict[str, int]:
    """Count the values for each key and type, most frequent first."""
    counts_df = (
        df.selectExpr("explode(json_object_keys(slots)) AS slot")
        .groupBy("slot")
        .count()
    )
    return dict(
        sorted(counts_df.collect(), key=lambda row: (-row["count"], row["slot"]))
    )


def _grow(
    existing_cols: list[ParameterColumn], typed_keys: Iterable[str]
) -> list[ParameterColumn]:
    """Return the existing columns followed by one new column per unseen key and type."""
    cols_by_key = {column.slot: column for column in existing_cols}
    used_names = {*_BASE_SCHEMA.names, *(column.name for column in existing_cols)}
    for key in typed_keys:
        if key not in cols_by_key:
            sql_type, _, flat_key = key.partition(":")
            cols_by_key[key] = ParameterColumn(
                _unique_column_name(flat_key, sql_type, used_names), sql_type, flat_key
            )
            used_names.add(cols_by_key[key].name)
    return list(cols_by_key.values())


def _pivot_parameters(df: DataFrame, parameters: list[ParameterColumn]) -> DataFrame:
    schema = _build_schema(parameters)
    string_values = F.from_json(
        "slots", StructType([StructField(column.slot, TEXT) for column in parameters])
    )
    cast_exprs = [
        f"{column.sql_type}(`{column.name}`) AS `{column.name}`"
        for column in parameters
    ]
    return (
        df.select(*_BASE_SCHEMA.names, string_values.alias("texts"))
        .select(*_BASE_SCHEMA.names, "texts.*")
        .toDF(*schema.names)
        .selectExpr(*_BASE_SCHEMA.names, *cast_exprs)
        .to(schema)
    )


def _build_schema(parameters: list[ParameterColumn]) -> StructType:
    return StructType([*_BASE_SCHEMA, *[column.field for column in parameters]])


def _unique_column_name(flat_key: str, sql_type: str, used_names: set[str]) -> str:
    """Sanitize a key into a lowercase column name, adding a suffix on collision."""
    base_name = (
        re.sub(r"[^a-z0-9]+", "_", flat_key.lower())[:_MAX_NAME_LENGTH].strip("_")
        or "unnamed"
    )
    if base_name not in used_names:
        return base_name
    candidates = (
        f"{base_name}__{sql_type}{number if number > 1 else ''}" for number in count(1)
    )
    return next(name for name in candidates if name not in used_names)
