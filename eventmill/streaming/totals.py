"""Streaming aggregates: small stored tables that each micro-batch updates incrementally.

There is no watermark. An event may arrive arbitrarily late and still updates the row for its key.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from eventmill.folders import staged
from eventmill.functions.amounts import parse_amount
from eventmill.functions.json_fields import FieldType
from eventmill.functions.times import HOUR, period_index, utc_day
from eventmill.operators.records import parse_app_events
from eventmill.operators.triggers import decode_messages, filter_valid_messages
from eventmill.schemas import BIGINT, MONEY, TEXT, TIME, columns
from eventmill.session import run_concurrently
from eventmill.sinks.keyed_table import KeyedTable
from eventmill.streaming.runner import Schedule, deduplicate_stream, start_stream


def hourly_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of total and anonymous app event counts per UTC hour and event name."""
    schema = columns(
        hour_start=TIME, event_name=TEXT, n_events=BIGINT, n_anonymous=BIGINT
    )
    return KeyedTable(spark, path, schema, ["hour_start", "event_name"])


def daily_proceeds_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of payment and refund counts and net proceeds per UTC day and product."""
    keys = {"event_date": DateType(), "vendor_product_id": TEXT}
    schema = columns(**keys, n_payments=BIGINT, n_refunds=BIGINT, proceeds_usd=MONEY)
    return KeyedTable(spark, path, schema, list(keys))


def state_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of user counts per state. Rows are retained when their count drops to 0."""
    return KeyedTable(spark, path, columns(state=TEXT, n_users=BIGINT), ["state"])


def user_states_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each user's latest state, stored under the state counts checkpoint."""
    schema = columns(
        user_id=TEXT, latest=columns(event_ts=TIME, message_id=BIGINT, state=TEXT)
    )
    return KeyedTable(spark, path, schema, ["user_id"])


def start_hourly_counts(
    records: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Count app events per hour and event name, deduplicating on a hash of the record body."""
    events = parse_app_events(records).select(
        F.unhex(F.sha2("body", 256)).alias("digest"),
        F.timestamp_micros(period_index("event_ts", HOUR) * HOUR).alias("hour_start"),
        "event_name",
        F.isnull("user_id").cast("int").alias("n_anonymous"),
    )
    deltas = deduplicate_stream(events).drop("digest").withColumn("n_events", F.lit(1))
    return _start_totals_stream(deltas, table, schedule)


def start_daily_proceeds(
    messages: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Sum proceeds per event date and product over deduplicated messages."""
    payments = (
        filter_valid_messages(
            decode_messages(messages, more_keys={"proceeds_usd": FieldType.TEXT})
        )
        .select(
            "message_id",
            utc_day("event_ts").alias("event_date"),
            "payload.vendor_product_id",
            parse_amount(F.col("payload.proceeds_usd")).alias("proceeds_usd"),
        )
        .filter(F.isnotnull("proceeds_usd"))
    )
    deltas = deduplicate_stream(payments).selectExpr(
        "* EXCEPT (message_id)",
        "int(proceeds_usd > 0) AS n_payments",
        "int(proceeds_usd < 0) AS n_refunds",
    )
    return _start_totals_stream(deltas, table, schedule)


def start_state_counts(
    messages: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    """Count users per current state, decrementing the previous state's count on each transition.

    This requires each user's state before the batch, which a streaming aggregation does not
    expose, so the latest states are persisted in a table alongside the checkpoint.
    """
    spark = messages.sparkSession
    user_states = user_states_table(spark, schedule.stage("users").checkpoint)
    count_deltas_expr = """stack(2, latest.state, 1, old.state, if(old IS NULL, 0, -1))
        AS (state, n_users)"""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with staged(
            batch_df.groupBy("user_id").agg(F.max("setting").alias("latest"))
        ) as incoming:
            previous = user_states.read(among=incoming, before=label)
            joined = incoming.join(
                previous.withColumnRenamed("latest", "old"), "user_id", "left"
            )
            transitions = joined.filter("old IS NULL OR latest > old")
            deltas = transitions.selectExpr(count_deltas_expr).filter("n_users <> 0")
            run_concurrently(
                spark,
                partial(user_states.upsert, transitions, label),
                partial(_upsert_totals, table, deltas, label),
            )

    state_updates = (
        filter_valid_messages(decode_messages(messages))
        .filter("sets_state")
        .selectExpr(
            "user_id", "struct(event_ts, message_id, new_state AS state) AS setting"
        )
    )
    return start_stream(state_updates, process_batch, schedule.stage("stream"))


def _start_totals_stream(
    shares: DataFrame, table: KeyedTable, schedule: Schedule
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, label: str) -> None:
        with staged(
            batch_df.groupBy(*table.keys).agg(*_sum_aggregates(table))
        ) as batch_totals:
            _upsert_totals(table, batch_totals, label)

    return start_stream(shares, process_batch, schedule)


def _upsert_totals(table: KeyedTable, shares: DataFrame, label: str) -> None:
    """Add the deltas in ``shares`` to the stored totals and upsert the affected rows.

    ``shares`` must have the same columns as the table.
    """
    existing = table.read().withColumn("is_touched", F.lit(False))
    totals = (
        existing.unionByName(shares.withColumn("is_touched", F.lit(True)))
        .groupBy(*table.keys)
        .agg(*_sum_aggregates(table), F.bool_or("is_touched").alias("is_touched"))
    )
    table.upsert(totals.filter("is_touched"), label)


def _sum_aggregates(table: KeyedTable) -> list[Column]:
    return [
        F.sum(name).alias(name) for name in table.schema.names if name not in table.keys
    ]
