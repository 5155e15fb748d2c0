"""Write sorted Parquet files that are too large to sort in a single task.

Events are about 20x larger in memory than on disk, and duplicates expand far more. The sort is
therefore distributed: each task sorts one key range and serializes it into compressed blocks. The
task that writes a file holds only those blocks, orders them and streams out their rows.

A single scan determines both the number of ranges and their boundaries, avoiding the extra
sampling pass over all rows that ``repartitionByRange`` would need.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DateType, NumericType, StructType, TimestampType

from eventmill.folders import Folder
from eventmill.sizes import MIB

FILE_NO = "_file_no"

_SORT_BYTES = 128 * MIB
# Sample one sort key per this many bytes of rows, and keep every Nth as a candidate boundary.
_BYTES_PER_SAMPLE = _SORT_BYTES // 512
_SAMPLES_PER_BOUNDARY = 16
_FIELD_BYTES = 16
_FIXED_WIDTH_TYPES = (NumericType, DateType, TimestampType)


class FileStats(NamedTuple):
    """Statistics for one output file: the sources of its rows and their estimated in-memory size.

    ``marks`` are candidate range boundaries: ascending sort keys at roughly equal byte intervals.
    """

    origins: list[str]
    n_bytes: int
    marks: list[tuple]


def collect_file_stats(
    rows: DataFrame, order: Sequence[str], origin_col: str
) -> list[FileStats]:
    """Collect stats for each non-empty ``FILE_NO``. ``origin_col`` is not sized as output data."""
    row_bytes = _estimate_row_bytes(rows.drop(origin_col).schema)
    n_samples = (F.col("n_bytes") / _BYTES_PER_SAMPLE + F.rand(seed=0)).cast("int")
    samples = F.when(F.col("n_draws") > 0, F.array_repeat("key", "n_draws"))
    sorted_samples = F.sort_array(F.flatten(F.collect_list(samples)))
    candidates = F.filter(
        sorted_samples,
        lambda _, i: i % _SAMPLES_PER_BOUNDARY == _SAMPLES_PER_BOUNDARY // 2,
    )
    stats_df = (
        rows.select(
            FILE_NO,
            origin_col,
            row_bytes.alias("n_bytes"),
            _sort_key(rows, order).alias("key"),
        )
        .withColumn("n_draws", n_samples)
        .groupBy(FILE_NO)
        .agg(F.collect_set(origin_col), F.sum("n_bytes"), candidates)
    )
    return [FileStats(*stats) for _, *stats in sorted(stats_df.collect())]


def write_sorted_files(
    rows: DataFrame,
    outlines: Sequence[FileStats],
    order: Sequence[str],
    target: Folder,
    subfolders: Sequence[str],
) -> None:
    """Create ``target`` with one sorted file per ``FILE_NO``, an index into ``subfolders``.

    Every file must have rows. An empty subfolder name refers to ``target`` itself. ``outlines``
    (from ``collect_file_stats``) determines the number of sort tasks and their key ranges.
    """
    sorted_df = (
        _build_sorted_blocks(rows, outlines, order)
        .repartitionById(len(subfolders), F.col(FILE_NO).cast("int"))
        .sortWithinPartitions("place")
        .select("block")
        .mapInArrow(_deserialize_blocks, rows.drop(FILE_NO).schema)
    )
    # ``partitionBy`` would make the writer re-sort all rows, so move the files into place manually.
    sorted_df.write.options(compression="zstd", maxRecordsPerFile=0).parquet(
        target.path
    )
    part_files = [name for name in target.names() if name.startswith("part-")]
    sorted_part_files = sorted(part_files, key=lambda name: int(name.split("-")[1]))
    for name, subfolder in zip(sorted_part_files, subfolders, strict=True):
        if subfolder:
            folder = target.child(subfolder)
            folder.make()
            target.child(name).rename_to(folder.child(name))


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size during a sort, which cannot be inferred from file size."""
    variable_width_cols = [
        field.name
        for field in schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    lengths = [
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in variable_width_cols
    ]
    return sum(lengths, F.lit(_FIELD_BYTES * len(schema)).cast("long"))


def _sort_key(rows: DataFrame, order: Sequence[str]) -> Column:
    """Build the sort key for ``order``, using epoch micros as Python datetimes end at year 9999."""
    timestamp_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp"]
    keys = [
        F.unix_micros(name).alias(name) if name in timestamp_cols else name
        for name in order
    ]
    # A random tiebreaker lets a boundary fall between equal keys, spreading duplicates over tasks.
    return F.struct(*keys, F.rand(seed=1).alias("_lot"))


def _build_sorted_blocks(
    rows: DataFrame, outlines: Sequence[FileStats], order: Sequence[str]
) -> DataFrame:
    """Sort rows into compressed blocks, each with its ``FILE_NO`` and sort position ``place``."""
    spark = rows.sparkSession
    total_bytes = sum(stats.n_bytes for stats in outlines)
    n_tasks = max(total_bytes // _SORT_BYTES + 1, spark.sparkContext.defaultParallelism)
    keyed_df = rows.withColumn("_key", _sort_key(rows, order))
    key_type = to_arrow_type(keyed_df.schema["_key"].dataType)
    # Small enough to broadcast: one row per output file, and fewer boundaries in total than tasks.
    boundaries_df = spark.createDataFrame(
        _compute_range_boundaries(outlines, total_bytes // n_tasks + 1, key_type)
    )
    range_offset = F.size(F.filter("_cuts", lambda boundary: boundary <= F.col("_key")))
    return (
        keyed_df.join(F.broadcast(boundaries_df), FILE_NO)
        .select(
            *rows.columns,
            (F.col("_first_range") + range_offset).cast("int").alias("_range"),
        )
        .repartitionById(n_tasks, "_range")
        .drop("_range")
        .sortWithinPartitions(FILE_NO, *order)
        .mapInArrow(_serialize_blocks, f"{FILE_NO} long, block binary")
        .withColumn("place", F.monotonically_increasing_id())
    )


def _compute_range_boundaries(
    outlines: Sequence[FileStats], range_bytes: int, key_type: pa.DataType
) -> pa.Table:
    """Return each file's first range ID and boundary keys, treating the files as concatenated."""
    first_range_ids = []
    boundaries = []
    file_offset = 0
    for _, n_bytes, candidates in outlines:
        range_ends = (
            range(range_bytes - file_offset % range_bytes, n_bytes, range_bytes)
            if candidates
            else []
        )
        first_range_ids.append(file_offset // range_bytes)
        boundaries.append(
            [candidates[end * len(candidates) // n_bytes] for end in range_ends]
        )
        file_offset += n_bytes
    boundary_array = pa.array(boundaries, pa.list_(key_type))
    return pa.table(
        {
            FILE_NO: range(len(outlines)),
            "_first_range": first_range_ids,
            "_cuts": boundary_array,
        }
    )


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        file_nos, starts = np.unique(batch[FILE_NO].to_numpy(), return_index=True)
        payload = batch.select([name for name in batch.schema.names if name != FILE_NO])
        for file_no, (start, end) in zip(
            file_nos.tolist(), pairwise([*starts, len(batch)])
        ):
            buffer = pa.BufferOutputStream()
            with pa.ipc.new_stream(buffer, payload.schema, options=options) as writer:
                writer.write_batch(payload[start:end])
            yield pa.record_batch(
                {FILE_NO: [file_no], "block": [buffer.getvalue().to_pybytes()]}
            )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_py())
