"""Match checkouts in the app stream with purchases in the billing stream.

Either side may be days late, so a checkout counts as abandoned until its purchase arrives and is
then corrected. A stream-stream outer join cannot retract results. Instead, events from both sides
(*signals*) are appended to a narrow log, and each batch recomputes only the checkouts it can
affect. The log is partitioned by day, and a batch reads only the hours around its own signals.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from eventmill.folders import Folder, staged
from eventmill.frames import is_in_values
from eventmill.functions.times import HOUR, MINUTE, period_index, utc_day
from eventmill.operators.as_of import as_of_join
from eventmill.operators.records import parse_app_events, parse_billing_events
from eventmill.operators.skew import lookup_join
from eventmill.schemas import BIGINT, TEXT, TIME, columns
from eventmill.session import run_concurrently
from eventmill.sinks.keyed_table import KeyedTable
from eventmill.streaming.runner import Schedule, start_stream
from eventmill.vocabulary import APP, BILLING, CHECKOUT, PURCHASES

_OUTCOME_SCHEMA = columns(
    record_id=BIGINT,
    user_id=TEXT,
    checkout_ts=TIME,
    row_id=BIGINT,
    purchase_ts=TIME,
    abandoned=BooleanType(),
)


def checkout_outcomes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of checkouts, each matched to a purchase or marked as abandoned."""
    return KeyedTable(spark, path, _OUTCOME_SCHEMA, ["record_id"])


def start_checkout_matcher(
    subscription_rows: DataFrame,
    records: DataFrame,
    table: KeyedTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a stream that upserts checkout outcomes as events arrive on either feed."""
    log = Folder(table.spark, schedule.stage("signals").checkpoint)

    def process_batch(batch: DataFrame, label: str) -> None:
        with staged(batch) as arrived:
            candidates = _union_with_logged(arrived, log)
            checkouts = _filter_near_arrivals(
                candidates.filter(F.col("source") == APP), arrived, hours_after=0
            )
            purchases = _filter_near_arrivals(
                candidates.filter(F.col("source") == BILLING), arrived, hours_after=1
            )
            # Deduplicate, since a batch replayed after a restart may already be in the log.
            outcomes = match_checkouts_to_purchases(checkouts.distinct(), purchases)
            run_concurrently(
                table.spark,
                partial(table.upsert, outcomes, label),
                partial(_append_to_log, arrived, log),
            )

    hour = period_index("event_ts", HOUR).alias("hour")
    signal_cols = ["source", "origin_id", "user_id", "event_ts", hour]
    checkout_events = parse_app_events(records, [CHECKOUT]).select(*signal_cols)
    purchase_events = parse_billing_events(subscription_rows, PURCHASES).select(
        *signal_cols
    )
    signals = checkout_events.union(purchase_events).filter(F.isnotnull("user_id"))
    return start_stream(signals, process_batch, schedule.stage("stream"))


def match_checkouts_to_purchases(
    checkouts: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Match each checkout to the user's first purchase within an hour, at minute granularity."""
    negated_minute = -period_index("event_ts", MINUTE) * MINUTE
    ranked_purchase = F.struct(
        F.bitwise_not("origin_id").alias("rank"), "origin_id", "event_ts"
    )
    matched = as_of_join(
        checkouts,
        purchases,
        "user_id",
        negated_minute,
        negated_minute,
        ranked_purchase,
        within=HOUR,
    )
    return matched.selectExpr(
        "origin_id AS record_id",
        "user_id",
        "event_ts AS checkout_ts",
        "match.origin_id AS row_id",
        "match.event_ts AS purchase_ts",
        "match IS NULL AS abandoned",
    )


def _filter_near_arrivals(
    signals: DataFrame, arrived: DataFrame, hours_after: int
) -> DataFrame:
    """Keep each user's signals from the hour before a new one to ``hours_after`` hours after it."""
    hours = F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + hours_after))
    affected_keys = arrived.select("user_id", hours.alias("hour")).distinct()
    return lookup_join(signals, affected_keys, ["user_id", "hour"], "left_semi")


def _union_with_logged(arrived: DataFrame, log: Folder) -> DataFrame:
    """Union new signals with logged signals from the same and adjacent hours."""
    partitions, hours = set(log.names()), []
    if partitions:
        nearby_hours = arrived.selectExpr(
            "explode(sequence(hour - 1, hour + 1)) AS hour"
        )
        day = utc_day(F.timestamp_micros(F.col("hour") * HOUR)).cast("string")
        hours, days = nearby_hours.agg(
            F.collect_set("hour"), F.collect_set(day)
        ).first()
        partitions &= {f"day={day}" for day in days}
    if not partitions:
        return arrived
    paths = [log.child(name).path for name in partitions]
    logged = log.spark.read.schema(arrived.schema).parquet(*paths)
    return arrived.union(logged.filter(is_in_values("hour", hours)))


def _append_to_log(arrived: DataFrame, log: Folder) -> None:
    by_day = arrived.withColumn("day", utc_day("event_ts")).hint("rebalance", "day")
    by_day.sortWithinPartitions("day", "hour").write.parquet(
        log.path, "append", partitionBy="day"
    )
