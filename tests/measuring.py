"""Helpers for collecting task metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    task_metrics = []
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield task_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    task_metrics += [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]


def peak_memory(task_metrics: list[dict]) -> int:
    """Return the highest per-task peak execution memory (sorts, aggregations, joins) in bytes."""
    return max(metrics["Peak Execution Memory"] for metrics in task_metrics)


def max_shuffle_read_bytes(task_metrics: list[dict]) -> int:
    """Return the largest per-task shuffle read in bytes. ``peak_memory`` misses collected lists."""
    shuffle_reads = (metrics["Shuffle Read Metrics"] for metrics in task_metrics)
    return max(
        read["Local Bytes Read"] + read["Remote Bytes Read"] for read in shuffle_reads
    )
