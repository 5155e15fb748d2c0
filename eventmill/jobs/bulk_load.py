"""Bulk load all CSV files or all ZIP archives in a bucket, regardless of upload notifications.

A load with a ``label`` is idempotent: it can be retried after a failure without adding duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.jobs.outputs import STAGED_ROWS_PER_FILE, LoaderOutputs
from eventmill.operators.archives import (
    find_first_errors,
    summarize_member_outcomes,
    mark_load_status,
)
from eventmill.operators.records import validate_uploads
from eventmill.sources.buckets import ListedBucket
from eventmill.sources.uploads import Unpack, read_uploads
from eventmill.vocabulary import CSV_TYPE, ZIP_TYPE


def load_csv_files(
    bucket: ListedBucket,
    outputs: LoaderOutputs,
    zone: str = "UTC",
    label: str | None = None,
) -> None:
    """Append valid subscription rows; log rejected rows and unreadable files."""
    outputs.load(
        validate_uploads(_read_records(bucket, CSV_TYPE).drop("body", "flat"), zone),
        label,
    )


def load_archives(
    bucket: ListedBucket, outputs: LoaderOutputs, label: str | None = None
) -> None:
    """Append valid app records; log invalid records, corrupt members and unreadable archives."""
    outputs.load(
        validate_uploads(_read_records(bucket, ZIP_TYPE).drop("fields")), label
    )


def load_archives_strictly(
    bucket: ListedBucket, outputs: LoaderOutputs, label: str | None = None
) -> DataFrame:
    """Like ``load_archives``, but stop each member at its first error and log only that error.

    Returns a summary of the loaded and dropped records per archive member.
    """
    records_df = _read_records(bucket, ZIP_TYPE).drop("fields")
    validated_df = materialize(validate_uploads(records_df), STAGED_ROWS_PER_FILE)
    load_status_df = mark_load_status(validated_df)
    outputs.write(
        load_status_df.filter("loaded"), find_first_errors(validated_df), label
    )
    return summarize_member_outcomes(load_status_df)


def _read_records(bucket: ListedBucket, content_type: str) -> DataFrame:
    objects_df = bucket.objects().filter(F.col("content_type") == content_type)
    return read_uploads(objects_df, Unpack.PARAMETERS)
