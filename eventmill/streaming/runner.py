"""Helpers for running streaming queries with exactly-once micro-batch writes."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmill.folders import scratch_scope
from eventmill.frames import empty
from eventmill.session import defaults, local_settings

_log = logging.getLogger(__name__)

# Late data is always accepted, so state is never evicted. RocksDB keeps it off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming query.

    If ``every`` is set, e.g. to ``"10 seconds"``, the query runs until stopped. Otherwise it
    processes the available data and terminates.
    """

    checkpoint: str
    every: str | None = None

    def stage(self, name: str) -> "Schedule":
        """Return the schedule for one stage of a job, with its own checkpoint subfolder."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def start_stream(
    stream: DataFrame, write_batch: Callable[[DataFrame, str], None], schedule: Schedule
) -> StreamingQuery:
    """Call ``write_batch(batch, label)`` with the new or updated rows of each micro-batch.

    A batch replayed after a restart keeps its label, and sinks write each label only once. So
    ``write_batch`` must stage the rows if it has several outputs or the stream is stateful: this
    computes them exactly once, and commits the state even if every sink already has the batch.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # The union rebinds the batch to our session, since the query's own session may have
        # adaptive query execution disabled.
        with scratch_scope(spark):
            write_batch(
                empty(spark, batch.schema).union(batch), f"{query_id}-{batch_id}"
            )
        _log.info("finished batch %d of %s", batch_id, schedule.checkpoint)

    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with defaults(spark, _STATE_SETTINGS | local_settings(spark)):
        return writer.option("checkpointLocation", schedule.checkpoint).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream, adding an ``is_new`` flag for groups first seen in the current batch."""
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    return timestamped.groupBy(*keys).agg(is_new, *aggregates)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines them
    before the shuffle.
    """
    return (
        aggregate_with_new_flag(stream, stream.columns).filter("is_new").drop("is_new")
    )
