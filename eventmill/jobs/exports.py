"""Extract the leading elements of large JSON array files, or split the files into chunks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.operators.pieces import (
    DEFAULT_BUDGET_BYTES,
    count_leading_elements,
    chunk_elements,
)
from eventmill.session import run_concurrently
from eventmill.sinks.array_files import write_array_files
from eventmill.sinks.error_log import ErrorLog
from eventmill.sources.exports import BLOCK_BYTES, read_arrays, read_leading_text
from eventmill.sources.json_arrays import ARRAY, BROKEN


def extract_prefixes(
    objects: DataFrame,
    path: str,
    errors: ErrorLog,
    budgets: Sequence[int] = (DEFAULT_BUDGET_BYTES,),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Write and return each file's prefix through the last element that fits each byte budget.

    The original bytes are preserved and a closing bracket is appended. An error is logged for each
    file and budget where no complete element fits.
    """
    element_counts_df = materialize(
        count_leading_elements(objects, budgets, block_bytes)
    )
    leading_text_df = read_leading_text(objects, element_counts_df)
    prefixes_df = materialize(
        leading_text_df.selectExpr("* EXCEPT (text)", "text || ']' AS array_json")
    )
    file_name = F.format_string("first-%d.json", "budget_bytes")
    budget_col = F.explode(F.lit(sorted(set(budgets)))).alias("budget_bytes")
    candidate_errors_df = objects.select(
        "file_id", budget_col, F.lit("no_complete_record").alias("reason")
    )
    run_concurrently(
        objects.sparkSession,
        partial(write_array_files, prefixes_df, path, file_name),
        partial(
            errors.append,
            candidate_errors_df.join(
                element_counts_df, ["file_id", "budget_bytes"], "left_anti"
            ),
        ),
    )
    return prefixes_df


def split_arrays(
    objects: DataFrame,
    path: str,
    errors: ErrorLog,
    budgets: Sequence[int] = (DEFAULT_BUDGET_BYTES,),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Write and return each file's elements in chunks; log malformed and non-array files."""
    arrays = read_arrays(objects, block_bytes=block_bytes)
    chunks_df = materialize(chunk_elements(arrays.elements, budgets))
    file_name = F.format_string("pieces-of-%d/%09d.json", "budget_bytes", "piece_no")
    reason = F.when(F.col("status") == BROKEN, "broken_file").otherwise("not_an_array")
    invalid_files_df = arrays.files.filter(F.col("status") != ARRAY).select(
        "file_id", reason.alias("reason")
    )
    run_concurrently(
        objects.sparkSession,
        partial(write_array_files, chunks_df, path, file_name),
        partial(errors.append, invalid_files_df),
    )
    return chunks_df
