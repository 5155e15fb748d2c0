"""Helpers for collecting an action's task metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def measure_peak_task_memory(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    return max(
        task["Peak Execution Memory"]
        for task in collect_task_metrics(spark, action, log_dir)
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> list[dict]:
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "tasks").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
