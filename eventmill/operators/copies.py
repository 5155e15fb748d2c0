"""Deduplication of events that were delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmill.frames import is_in_values
from eventmill.functions.times import utc_day
from eventmill.operators.records import AMOUNTS, filter_valid
from eventmill.operators.skew import HotKeys, lookup_join
from eventmill.schemas import EVENTS
from eventmill.sizes import repartition_by_range, input_bytes

# Matches a landed event to a stored one. Excludes profile columns, which may have changed.
DEDUP_KEY = ("source", "user_id", "event_name", "event_datetime")

_USER_TIME_KEY = ("user_id", "event_ts")


def deduplicate_events(
    events: DataFrame, of_users: DataFrame | None = None
) -> DataFrame:
    """Stored events without repeats and without ``event_parameters``; optionally only some users'.

    The parameters, nine tenths of a row, are compared by their digest and never shuffled.
    """
    digest = F.unhex(F.sha2("event_parameters", 256))
    hashed = events.select(*EVENTS.names).withColumn("event_parameters", digest)
    if of_users is not None:
        hashed = lookup_join(hashed, of_users, ["user_id"], "left_semi")
    return hashed.distinct().drop("event_parameters")


def without_copies(events: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
    """Deduplicate events, recording each one's number of occurrences in ``n_copies``.

    Events are compared on the unified schema columns. Extra columns, such as lineage, all come
    from the duplicate that sorts first on them.

    The deduplication shuffle and sort also cluster the output, so the table write need not repeat
    them: rows are range-partitioned by ``folders``, source, user and time. ``folders`` lists the
    table's partition columns, which must be derived from the unified columns.
    """
    extra_cols = [
        name for name in events.columns if name not in (*EVENTS.names, "n_copies")
    ]
    # The hash lets a range boundary split distinct events at one timestamp, but never duplicates.
    row_hash = F.xxhash64(*EVENTS.names)
    range_keys = [*folders, "source", *_USER_TIME_KEY, row_hash]
    partitioned = repartition_by_range(
        _preaggregate_hot_duplicates(events, extra_cols),
        range_keys,
        input_bytes(events),
    )
    # Unlike groupBy, a window needs no hash table and leaves the rows sorted for writing.
    non_key_cols = [name for name in EVENTS.names if name not in _USER_TIME_KEY]
    dedup_window = Window.partitionBy(
        *folders, *_USER_TIME_KEY, row_hash, *non_key_cols
    ).orderBy(*extra_cols, "n_copies")
    full_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counted = partitioned.withColumns(
        {
            "_copy_no": F.row_number().over(dedup_window),
            "n_copies": F.sum("n_copies").over(full_window),
        }
    )
    return counted.filter("_copy_no = 1").select(*EVENTS.names, "n_copies", *extra_cols)


def _preaggregate_hot_duplicates(
    events: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Add ``n_copies``, merging duplicates only for hot keys that would overload a task.

    Hot keys go through a groupBy, whose map-side aggregation combines them before the shuffle.
    """
    unaggregated = events.withColumn("n_copies", F.lit(1).cast("long"))
    hot_keys = HotKeys.find(events, _USER_TIME_KEY)
    if not hot_keys.ways:
        return unaggregated
    extra_aggs = [F.min(F.struct(*extra_cols))[name].alias(name) for name in extra_cols]
    grouped = events.filter(hot_keys.is_hot()).groupBy(*EVENTS.names)
    aggregated = grouped.agg(F.count("*").alias("n_copies"), *extra_aggs)
    return unaggregated.filter(~hot_keys.is_hot()).unionByName(aggregated)


def find_missing_events(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the valid record with the lowest id for each ``DEDUP_KEY`` missing from ``stored``.

    Key comparison is null-safe. ``stored`` holds an event table's rows and is pruned to the dates
    of the records. The calendar bounds the number of dates, so they are safe to collect.
    """
    details = F.struct("origin_id", "event_ts", "body", *AMOUNTS, "cancellation_reason")
    candidates = filter_valid(validated).select(*DEDUP_KEY, details.alias("details"))
    dates = (
        filter_valid(validated)
        .agg(F.collect_set(utc_day("event_ts").cast("string")))
        .first()[0]
    )
    existing_keys = stored.filter(is_in_values("string(event_date)", dates)).select(
        *DEDUP_KEY
    )
    return (
        candidates.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*DEDUP_KEY)
        .agg(
            F.min_by("details", "details.origin_id").alias("first_landed"),
            F.bool_or(F.isnull("details")).alias("is_stored"),
        )
        .filter(~F.col("is_stored"))
        .select(*DEDUP_KEY, "first_landed.*")
    )
