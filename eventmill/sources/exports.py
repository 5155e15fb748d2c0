"""Parallel reading of large uncompressed JSON array files.

A task that starts mid-file knows neither its nesting depth nor whether it is inside a string, so
each block is first summarized for a start both outside and inside a string. Running totals over
these few summaries determine which case applies, and identify one comma per block that separates
top-level elements. The splits between these commas (identified by the ``run`` column) are then
parsed independently, each as its own array.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from eventmill.folders import materialize
from eventmill.frames import SizedRow, conform_to_schema, flat_map_rows
from eventmill.schemas import BIGINT, TEXT, columns
from eventmill.sizes import MIB, task_count
from eventmill.sources.buckets import OBJECTS, explode_byte_ranges, build_byte_ranges
from eventmill.sources.json_arrays import BROKEN, ArrayReader, chunks_of
from eventmill.task_files import open_range

BLOCK_BYTES = 8 * MIB

_BLOCK_SCHEMA = columns(
    file_id=TEXT,
    start=BIGINT,
    opens_array=BooleanType(),
    opens_with_quote=BooleanType(),
    ends_in_escape=BooleanType(),
    n_quotes=BIGINT,
    # Index 0 assumes the block starts outside a string, index 1 inside one.
    cases=ArrayType(columns(depth_change=BIGINT, comma_depth=BIGINT, comma_at=BIGINT)),
)
_FILE_SCHEMA = StructType(
    [OBJECTS[name] for name in ("file_id", "n_bytes", "content", "root")]
)
_PARSED_SCHEMA = columns(
    file_id=TEXT,
    run=BIGINT,
    n_elements=BIGINT,
    summed_bytes=BIGINT,
    end_byte=BIGINT,
    text=TEXT,
    status=TEXT,
)
_SPLIT_RANGES_SQL = """zip_with(
    concat(array(-1L), coalesce(commas, array())),
    concat(coalesce(commas, array()), array(n_bytes)),
    (before, after) -> named_struct('start', before + 1, 'end', after))"""


class ParsedArrays(NamedTuple):
    """The parsed content of JSON array files.

    ``elements`` has one row per complete top-level element before any parse error: ``file_id``,
    ``pos``, ``text``, ``end_byte`` (its end offset in the file) and ``summed_bytes`` (the running
    total of element sizes). ``files`` has each file's ``status``: array, other_json or broken.
    """

    elements: DataFrame
    files: DataFrame


def read_arrays(
    objects: DataFrame, with_text: bool = True, block_bytes: int = BLOCK_BYTES
) -> ParsedArrays:
    """Read objects as JSON arrays, in splits of about ``block_bytes``."""
    files = conform_to_schema(objects, _FILE_SCHEMA)
    # An even block size preserves the parity of a backslash sequence that spans a whole block.
    splits = _repartition_ranges(_build_splits(files, block_bytes + block_bytes % 2))
    parsed = materialize(
        flat_map_rows(splits, partial(_parse_split, with_text), _PARSED_SCHEMA)
    )

    preceding = _preceding_window("run")
    split_totals = (
        parsed.filter(F.isnotnull("status"))
        .select(
            "file_id",
            "run",
            "status",
            F.coalesce(F.sum("n_elements").over(preceding), F.lit(0)).alias(
                "elements_before"
            ),
            F.coalesce(F.sum("summed_bytes").over(preceding), F.lit(0)).alias(
                "bytes_before"
            ),
            F.count_if(F.col("status") == BROKEN)
            .over(preceding)
            .alias("breaks_before"),
        )
        .filter("breaks_before = 0")
    )
    elements = (
        parsed.filter(F.isnull("status"))
        .join(split_totals.drop("status"), ["file_id", "run"])
        .selectExpr(
            "file_id",
            "elements_before + n_elements - 1 AS pos",
            "text",
            "end_byte",
            "bytes_before + summed_bytes AS summed_bytes",
        )
    )
    statuses = split_totals.groupBy("file_id").agg(
        F.max_by("status", "run").alias("status")
    )
    return ParsedArrays(elements, statuses)


def read_leading_text(objects: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Add ``text`` to each row of ``end_offsets``: the first ``end_byte`` bytes of its file."""
    column_names = end_offsets.columns

    def read_prefix(content, root, start, end, **row) -> Iterator[SizedRow]:
        with open_range(content, root, row["file_id"], start, end) as stream:
            yield (*[row[name] for name in column_names], stream.read()), end

    located = (
        conform_to_schema(objects, _FILE_SCHEMA)
        .drop("n_bytes")
        .join(end_offsets, "file_id")
    )
    prefixes = explode_byte_ranges(
        located, F.expr("array(named_struct('start', 0L, 'end', end_byte))")
    )
    schema = end_offsets.withColumn("text", F.lit(None).cast("string")).schema
    return flat_map_rows(_repartition_ranges(prefixes), read_prefix, schema)


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    """Set the partition count explicitly: folder-backed ranges are tiny rows but costly to read."""
    return ranges.repartition(task_count(ranges), "file_id", "start")


def _preceding_window(order_col: str) -> WindowSpec:
    window = Window.partitionBy("file_id").orderBy(order_col)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _build_splits(files: DataFrame, block_bytes: int) -> DataFrame:
    large_files = files.filter(F.col("n_bytes") > block_bytes)
    if large_files.isEmpty():
        return files.selectExpr("*", "0L AS start", "n_bytes AS end")
    blocks = _repartition_ranges(
        explode_byte_ranges(large_files, build_byte_ranges(block_bytes))
    )
    split_offsets = materialize(
        _find_split_offsets(flat_map_rows(blocks, _summarize_block, _BLOCK_SCHEMA))
    )
    return explode_byte_ranges(
        files.join(split_offsets, "file_id", "left"), F.expr(_SPLIT_RANGES_SQL)
    ).drop("commas")


def _find_split_offsets(blocks: DataFrame) -> DataFrame:
    """Return each array's split offsets: at most one top-level comma per block after the first."""
    preceding = _preceding_window("start")
    cumulative = preceding.rowsBetween(Window.unboundedPreceding, 0)
    # A block's quote count includes its leading quote even if the previous block escapes it.
    follows_escape = F.last("ends_in_escape", ignorenulls=True).over(preceding)
    miscounted_quotes = F.count_if("opens_with_escaped_quote").over(cumulative)
    quotes_before = (
        F.sum("n_quotes").over(cumulative) - F.col("n_quotes") + miscounted_quotes
    )
    depth_before = F.coalesce(F.sum("case.depth_change").over(preceding), F.lit(0))
    return (
        blocks.withColumn(
            "opens_with_escaped_quote", follows_escape & F.col("opens_with_quote")
        )
        .withColumn("case", F.get("cases", (quotes_before % 2).cast("int")))
        .withColumn("depth", depth_before + F.col("case.comma_depth"))
        .withColumn(
            "is_array", F.first("opens_array", ignorenulls=True).over(cumulative)
        )
        .filter("is_array AND depth = 1 AND start > 0")
        .groupBy("file_id")
        .agg(
            F.sort_array(F.collect_list(F.col("start") + F.col("case.comma_at"))).alias(
                "commas"
            )
        )
    )


def _summarize_block(file_id, n_bytes, content, root, start, end) -> Iterator[SizedRow]:
    with open_range(content, root, file_id, start, end) as stream:
        block = stream.read()
    masked = block.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    data = np.frombuffer(masked, np.uint8)
    offsets = np.flatnonzero(np.isin(data, list(b'"[]{},'), kind="table"))
    tokens = data[offsets]
    is_quote = tokens == ord('"')
    after_odd_quotes = np.logical_xor.accumulate(is_quote)
    cases = [
        _summarize_nesting(tokens[unquoted], offsets[unquoted])
        for unquoted in (~after_odd_quotes, after_odd_quotes)
    ]

    # A block of only whitespace or only backslashes emits a null flag to defer to earlier blocks.
    first_char = block.lstrip(b" \t\r\n")[:1]
    after_backslashes = block.lstrip(b"\\")[:1]
    opens_array = first_char == b"[" if first_char else None
    ends_in_escape = masked.endswith(b"\\") if after_backslashes else None
    boundary_flags = (opens_array, after_backslashes == b'"', ends_in_escape)
    yield (file_id, start, *boundary_flags, is_quote.sum(), cases), 0


def _summarize_nesting(tokens: np.ndarray, offsets: np.ndarray) -> tuple:
    """Return the net depth change, and the depth and offset of the outermost comma, if any.

    Expects only the tokens that lie outside strings.
    """
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(
        tokens, list(b"]}")
    )
    is_comma = tokens == ord(",")
    depths = np.cumsum(depth_deltas)[is_comma]
    if not len(depths):
        return depth_deltas.sum(), None, None
    return depth_deltas.sum(), depths.min(), offsets[is_comma][depths.argmin()]


def _parse_split(
    with_text, file_id, n_bytes, content, root, start, end
) -> Iterator[SizedRow]:
    """Yield the split's elements with a running count and size, then its totals and status."""
    prefix = b"[" if start > 0 else b""
    suffix = b"]" if end < n_bytes else b""
    count = size = 0
    with open_range(content, root, file_id, start, end) as stream:
        reader = ArrayReader(chain([prefix], chunks_of(stream), [suffix]))
        for text, element_start, element_end in reader:
            count, size = count + 1, size + element_end - element_start
            end_byte = start - len(prefix) + element_end
            row = (
                file_id,
                start,
                count,
                size,
                end_byte,
                text if with_text else None,
                None,
            )
            yield row, element_end - element_start
    has_dangling_comma = count == 0 and bool(prefix or suffix)
    status = BROKEN if has_dangling_comma else reader.status
    yield (file_id, start, count, size, None, None, status), 0
