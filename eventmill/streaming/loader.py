"""Upload loader: turns "file uploaded" notifications into events, trigger messages and errors."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmill.folders import Folder, staged
from eventmill.jobs.outputs import LoaderOutputs
from eventmill.operators.notifications import filter_supported_uploads
from eventmill.operators.records import validate_uploads
from eventmill.operators.skew import lookup_join
from eventmill.schemas import BIGINT, TEXT, columns
from eventmill.session import run_concurrently
from eventmill.sinks.error_log import ErrorLog
from eventmill.sinks.keyed_table import KeyedTable
from eventmill.sinks.versions import append_batch
from eventmill.sizes import MIB
from eventmill.sources.buckets import Bucket, NamedBuckets, with_digests
from eventmill.sources.uploads import Unpack, read_uploads
from eventmill.streaming.runner import Schedule, deduplicate_stream, start_stream
from eventmill.vocabulary import BILLING, CSV_TYPE, ZIP_TYPE

_PART_BYTES_PER_CORE = 64 * MIB


def start_loader(
    notifications: DataFrame,
    bucket: Bucket,
    outputs: LoaderOutputs,
    schedule: Schedule,
    time_zone: str = "UTC",
    part_bytes: int | None = None,
) -> StreamingQuery:
    """Load each file once, using its notification's content type and ignoring duplicates.

    A few small notifications can reference any amount of data, so each batch is committed in parts
    of about ``part_bytes`` of uploads (64 MiB per core by default). The batch's manifest is first
    saved with the checkpoint, so a restart splits it into the same parts and skips those already
    committed.
    """
    spark = notifications.sparkSession
    manifests = Folder(spark, schedule.stage("manifests").checkpoint)
    target_bytes = F.lit(
        part_bytes or _PART_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )

    def process_batch(new_files: DataFrame, label: str) -> None:
        with staged(new_files) as uploads:
            located = bucket.locate(uploads).withColumn(
                "part_bytes", target_bytes.cast("bigint")
            )
            manifest_path = append_batch(
                manifests, label, located.hint("rebalance").write.parquet
            )
        manifest = spark.read.schema(located.schema).parquet(manifest_path)
        n_parts, n_bytes = _plan_batch_parts(manifest)
        for part in range(n_parts):
            if not outputs.hold(f"{label}.{part}"):
                files = manifest.filter(
                    F.pmod(F.xxhash64("stored_in"), F.lit(n_parts)) == part
                )
                records = read_uploads(bucket.fetch(files), Unpack.PARAMETERS, n_bytes)
                outputs.load(validate_uploads(records, time_zone), f"{label}.{part}")

    return start_stream(
        deduplicate_stream(filter_supported_uploads(notifications)),
        process_batch,
        schedule,
    )


def _plan_batch_parts(manifest: DataFrame) -> tuple[int, int]:
    """Return the number of parts in a batch and the approximate bytes per part."""
    stored_files = manifest.select("stored_in", "stored_bytes", "part_bytes").distinct()
    total_bytes, part_bytes = stored_files.agg(
        F.sum("stored_bytes"), F.max("part_bytes")
    ).first()
    if part_bytes is None:
        return 0, 0
    n_parts = max(1, math.ceil((total_bytes or 0) / part_bytes))
    return n_parts, (total_bytes or 0) // n_parts


def receipts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of fetch status, file size and digest for each notification."""
    location_fields = {"bucket_name": TEXT, "blob_name": TEXT}
    schema = columns(
        message_id=BIGINT, **location_fields, status=TEXT, n_bytes=BIGINT, sha256=TEXT
    )
    return KeyedTable(spark, path, schema, ["message_id"])


def start_fetcher(
    notifications: DataFrame,
    buckets: NamedBuckets,
    receipts: KeyedTable,
    errors: ErrorLog,
    schedule: Schedule,
) -> StreamingQuery:
    """Fetch each notification's file as the loader would, upsert a receipt, and log failures.

    A file is read once per batch, even if several messages in the batch reference it.
    """

    def process_batch(new_messages: DataFrame, label: str) -> None:
        with (
            staged(new_messages.fillna({"file_id": ""})) as messages,
            staged(buckets.locate(messages.select("file_id").distinct())) as located,
            staged(
                with_digests(located, located.agg(F.sum("n_bytes")).first()[0])
            ) as files,
        ):
            results = lookup_join(messages, files, ["file_id"])
            status = F.coalesce("cause", F.lit("fetched"))
            error_rows = results.selectExpr(
                "cause AS reason", "message_id", "content_type", "file_id"
            )
            run_concurrently(
                receipts.spark,
                partial(receipts.upsert, results.withColumn("status", status), label),
                partial(errors.append, error_rows.filter("reason IS NOT NULL"), label),
            )

    uploads = filter_supported_uploads(notifications, "message_id")
    return start_stream(deduplicate_stream(uploads), process_batch, schedule)


def count_outputs_per_file(
    notifications: DataFrame, outputs: LoaderOutputs
) -> DataFrame:
    """Count the events, triggers and errors for each file in the notifications."""
    content_type = F.when(F.col("source") == BILLING, CSV_TYPE).otherwise(ZIP_TYPE)
    published = outputs.topic.read().select("origin.*")
    output_dfs = {
        "n_events": outputs.events.read().withColumn("content_type", content_type),
        "n_triggers": published.withColumn("content_type", content_type),
        "n_errors": outputs.errors.entries("content_type string, file_id string"),
    }
    combined = filter_supported_uploads(notifications).withColumn(
        "output", F.lit("announced")
    )
    for output, df in output_dfs.items():
        combined = combined.union(df.select("content_type", "file_id", F.lit(output)))
    return (
        combined.filter(F.isnotnull("content_type"))
        .groupBy("content_type", "file_id")
        .agg(
            *[
                F.count_if(F.col("output") == output).alias(output)
                for output in output_dfs
            ]
        )
    )
