"""Member-level inventory and strict loading of ZIP uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.operators.skew import lookup_join
from eventmill.sources.uploads import Unpack, read_uploads
from eventmill.vocabulary import ZIP_TYPE

MEMBER_KEY = ["file_id", "member_no"]

# A read failure has no position, so it sorts after all successfully read elements.
_POSITION_NULLS_LAST = f"coalesce(pos, {2**63 - 1})"


def list_archive_members(objects: DataFrame) -> DataFrame:
    """List the members of every readable archive with their size, status and element count."""
    archives = objects.filter(F.col("content_type") == ZIP_TYPE)
    members = read_uploads(archives, Unpack.STATUSES).filter(F.isnotnull("member_no"))
    size = F.col("member_bytes").alias("n_bytes")
    return members.select(*MEMBER_KEY, "member_name", size, "status", "n_elements")


def find_first_errors(validated: DataFrame) -> DataFrame:
    """Return the first error of each invalid member and each unreadable archive."""
    return (
        validated.filter(F.isnotnull("reason"))
        .groupBy("content_type", *MEMBER_KEY)
        .agg(
            F.min("pos").alias("pos"),
            F.min_by("reason", F.expr(_POSITION_NULLS_LAST)).alias("reason"),
            F.max("cause").alias("cause"),
        )
    )


def mark_load_status(validated: DataFrame) -> DataFrame:
    """Flag valid elements as ``loaded`` before their member's first error and ``lost`` after it."""
    first_errors = find_first_errors(validated).selectExpr(
        *MEMBER_KEY, f"{_POSITION_NULLS_LAST} AS stop", "reason AS stop_reason"
    )
    is_valid = F.isnull("reason") & F.isnotnull("pos")
    is_after_error = F.coalesce(F.col("pos") > F.col("stop"), F.lit(False))
    return lookup_join(
        validated.filter(F.isnotnull("member_no")), first_errors, MEMBER_KEY
    ).withColumns(
        {"loaded": is_valid & ~is_after_error, "lost": is_valid & is_after_error}
    )


def summarize_member_outcomes(load_statuses: DataFrame) -> DataFrame:
    """Summarize loaded and lost elements per member from the output of ``mark_load_status``."""
    last_loaded = F.max_by("event_datetime", F.when(F.col("loaded"), F.col("pos")))
    return (
        load_statuses.groupBy(*MEMBER_KEY, "stop_reason")
        .agg(
            F.count_if("loaded").alias("n_loaded"),
            last_loaded.alias("last_event_datetime"),
            F.count_if("lost").alias("n_lost"),
        )
        .select(*MEMBER_KEY, "n_loaded", "last_event_datetime", "stop_reason", "n_lost")
    )
