"""As-of join: match each row to the latest change for its key at a point in time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmill.functions.times import HOUR, floor_div
from eventmill.operators.skew import SALT, HotKeys


def as_of_join(
    probes: DataFrame,
    changes: DataFrame,
    join_key: str,
    probe_time: Column,
    change_time: Column,
    payload: Column,
    within: int | None = None,
) -> DataFrame:
    """Add ``match`` to each probe: the payload of its key's latest change at or before its time.

    Times are in microseconds; negate both for a forward join. Ties on time go to the greatest
    payload. ``match`` is null if the key is null, there is no prior change, or the latest change
    is older than the ``within`` tolerance.

    To avoid a pairwise join, probes and changes are unioned and sorted per key and time bucket,
    and buckets that are still skewed are salted. Without ``within`` both inputs are scanned twice,
    so they should be materialized.
    """
    time_bucket = floor_div(F.col("_time"), within or HOUR).alias("_slice")
    probes = probes.withColumn("_time", probe_time).select("*", time_bucket)
    changes = (
        changes.filter(F.isnotnull(join_key))
        .groupBy(join_key, change_time.alias("_time"))
        .agg(F.max(payload).alias("payload"))
        .select(
            join_key,
            "_time",
            time_bucket,
            F.struct("_time", "payload").alias("_change"),
        )
    )
    if within:
        changes = changes.withColumn(
            "_slice", F.expr("explode(array(_slice, _slice + 1))")
        )
    else:
        changes = changes.unionByName(_carry_forward_changes(probes, changes, join_key))
    hot_keys = HotKeys.find(probes, [join_key, "_slice"])
    running_window = (
        Window.partitionBy(join_key, "_slice", SALT)
        .orderBy("_time", F.isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_tolerance = (
        F.col("_latest._time") >= F.col("_time") - within if within else F.lit(True)
    )
    return (
        hot_keys.scatter(probes)
        .unionByName(hot_keys.replicate(changes), allowMissingColumns=True)
        .withColumn("_latest", F.last("_change", ignorenulls=True).over(running_window))
        .filter(F.isnull("_change"))
        .withColumn("match", F.when(in_tolerance, F.col("_latest.payload")))
        .drop("_time", "_slice", "_change", "_latest", SALT)
    )


def _carry_forward_changes(
    probes: DataFrame, changes: DataFrame, join_key: str
) -> DataFrame:
    """For each time bucket with a probe, return the key's latest change from earlier buckets."""
    prior_buckets = (
        Window.partitionBy(join_key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        changes.unionByName(probes.select(join_key, "_slice"), allowMissingColumns=True)
        .groupBy(join_key, "_slice")
        .agg(
            F.max("_change").alias("_change"),
            F.bool_or(F.isnull("_change")).alias("_probed"),
        )
        .withColumn("_change", F.max("_change").over(prior_buckets))
        .filter("_probed AND _change IS NOT NULL")
        .select(join_key, "_change._time", "_slice", "_change")
    )
