"""Helpers for converting and comparing rows across Python, Parquet, DuckDB and Spark."""

from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from eventmill.plans.dataset import TABLES

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the named input table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])), path)


def write_dataset(
    output_dir: Path, tables: dict[str, list[dict]], n_parts: int = 3
) -> str:
    """Write each input table as a directory of part files; omitted tables are written empty."""
    for name in TABLES:
        for part in range(n_parts):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_table(path, name, tables.get(name, [])[part::n_parts])
    return str(output_dir)


@cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(conn.sql(query)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    table = df.toArrow()
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual

    def build_row_key(row: dict) -> tuple:
        return tuple(
            (name, build_row_key(value) if isinstance(value, dict) else value)
            for name, value in sorted(row.items())
            if not isinstance(value, float)
        )

    def group_floats(rows: list[dict]) -> dict[tuple, list]:
        floats_by_key = {}
        for row in rows:
            for name, value in row.items():
                if isinstance(value, float):
                    floats_by_key.setdefault((build_row_key(row), name), []).append(
                        value
                    )
        return floats_by_key

    actual_counts = Counter(map(build_row_key, actual))
    expected_counts = Counter(map(build_row_key, expected))
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if extra or missing:
        pytest.fail(
            f"{len(extra)} surplus rows, such as {extra[:1]!r:.1000}\n"
            f"{len(missing)} missing rows, such as {missing[:1]!r:.1000}"
        )
    expected_floats = group_floats(expected)
    for key, values in group_floats(actual).items():
        assert sorted(values) == pytest.approx(
            sorted(expected_floats[key]), rel=1e-9
        ), key


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
