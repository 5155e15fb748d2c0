"""SparkSession setup for the CLI, and general session utilities."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# These defaults do not affect results. Values set by the cluster take precedence.
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Unlike the default INT96, this type has statistics that enable data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("eventmill").config(
        map=_STARTUP_CONF | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_conf_defaults(spark, _DEFAULT_CONF | local_settings(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for local mode, or an empty dict on a cluster."""
    if not is_local(spark):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Listing directories on the driver is much faster than a job with one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # Even small loads write one file per day, so avoid coalescing them into a single task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` for the duration of the ``with`` block, skipping keys already set."""
    with _settings_lock:
        applied_keys = _set_conf_defaults(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before propagating any exception.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
