"""Split large JSON array files into valid arrays of a target size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.sizes import MIB
from eventmill.sources.exports import BLOCK_BYTES, read_arrays

DEFAULT_BUDGET_BYTES = 10 * MIB

# Each chunk or prefix is a single string value, which Spark limits to 2 GiB.
MAX_BUDGET_BYTES = 1024 * MIB

# Bytes needed after a digit to tell whether the number continues, as in ``1e+5``.
_LOOKAHEAD = 3


def count_leading_elements(
    objects: DataFrame, budgets: Sequence[int], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the count and end offset of the complete elements that fit, per file and byte budget.

    No row is returned if no element fits. Parsing stops at the largest budget plus lookahead.
    """
    bytes_to_read = F.least("n_bytes", F.lit(max(budgets) + _LOOKAHEAD))
    prefixes = read_arrays(
        objects.withColumn("n_bytes", bytes_to_read), False, block_bytes
    )
    return (
        prefixes.elements.select("file_id", "end_byte", _explode_budgets(budgets))
        .filter("end_byte <= budget_bytes")
        .groupBy("file_id", "budget_bytes")
        .agg(F.count("*").alias("n_elements"), F.max("end_byte").alias("end_byte"))
    )


def chunk_elements(elements: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """For each byte budget, group the elements into JSON arrays of roughly that size.

    Each element goes into exactly one chunk: the one containing its last byte, counting only
    element bytes. A chunk therefore exceeds its budget by less than one element, which bounds the
    size of the ``collect_list``.
    """
    sorted_texts = F.sort_array(F.collect_list(F.struct("pos", "text")))["text"]
    chunk_index = F.expr("(summed_bytes - 1) div budget_bytes").alias("piece_no")
    return (
        elements.select("*", _explode_budgets(budgets))
        .groupBy("file_id", "budget_bytes", chunk_index)
        .agg(
            F.min("pos").alias("first_pos"),
            F.count("*").alias("n_elements"),
            F.sum(F.octet_length("text")).alias("n_bytes"),
            F.concat(F.lit("["), F.array_join(sorted_texts, ","), F.lit("]")).alias(
                "array_json"
            ),
        )
    )


def _explode_budgets(budgets: Sequence[int]) -> Column:
    if not all(0 < budget <= MAX_BUDGET_BYTES for budget in budgets):
        raise ValueError(f"a budget must be from 1 to {MAX_BUDGET_BYTES} bytes")
    return F.explode(F.lit(sorted(set(budgets))).cast("array<bigint>")).alias(
        "budget_bytes"
    )
