"""DataFrame utilities shared by sources, operators and sinks."""

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmill.sizes import MIB

# An output row for ``flat_map_rows`` and its approximate size in bytes.
SizedRow = tuple[tuple, int]

_BATCH_BYTES = 8 * MIB
_BATCH_ROWS = 10_000
_FILE_STATUS_PATTERN = re.compile(r"path=([^\0]*); isDirectory=false; length=(\d+)")


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent filters on the given columns from being pushed below the step that computes them.

    The optimizer would inline a parsing expression into every filter on its result, evaluating
    it repeatedly. It does not push filters through a generator.
    """
    columns_sql = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )


def is_in_values(column: str, values: Iterable[str | int]) -> Column:
    """Build an IN predicate, avoiding the several Py4J calls per value that ``isin`` makes."""
    values_sql = ", ".join(
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
        for value in values
    )
    return F.expr(f"{column} IN ({values_sql})" if values_sql else "false")


def input_files(df: DataFrame) -> list[str]:
    """Return the input file URIs, avoiding the Py4J call per file that ``inputFiles`` makes."""
    wrap_array = getattr(df.sparkSession._jvm, "scala.Predef").genericWrapArray
    return [
        uri
        for uri in wrap_array(df._jdf.inputFiles()).mkString("\0").split("\0")
        if uri
    ]


def input_file_sizes(df: DataFrame) -> dict[str, int]:
    """Return input file sizes by path, reusing Spark's file listing for the scan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    statuses = []
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            # Join in the JVM, since several Py4J calls per file would be slow for a large table.
            statuses += leaf.relation().location().allFiles().mkString("\0").split("\0")
    matches = [
        _FILE_STATUS_PATTERN.search(status).groups() for status in statuses if status
    ]
    return {path: int(size) for path, size in matches}


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    null_columns = [
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match a schema's columns, types and comments exactly, filling missing columns with null."""
    existing_columns = df.columns
    null_columns = [
        f"NULL AS {name}" for name in schema.names if name not in existing_columns
    ]
    return df.selectExpr("*", *null_columns).to(schema)


def flat_map_rows(
    df: DataFrame, row_fn: Callable[..., Iterable[SizedRow]], schema: StructType
) -> DataFrame:
    """Map each row to zero or more rows of ``schema``, in Arrow batches of bounded size.

    ``row_fn`` takes a row's columns as keyword arguments and yields ``(row, n_bytes)`` pairs.
    """
    arrow_schema = to_arrow_schema(schema)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for input_row in batch.to_pylist():
                for row, n_bytes in row_fn(**input_row):
                    buffer.append(row)
                    buffer_bytes += n_bytes
                    if buffer_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                        yield to_batch(buffer)
                        buffer, buffer_bytes = [], 0
        if buffer:
            yield to_batch(buffer)

    return df.mapInArrow(flat_map_batches, schema)
