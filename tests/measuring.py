"""Collect Spark task I/O and memory metrics from an event log scoped to the block under test."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated with each task's metrics when the block exits."""
    folder.mkdir()
    jvm_context = spark.sparkContext._jsc.sc()
    tasks = []
    conf = (
        jvm_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = spark._jvm.java.net.URI(folder.as_uri())
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm_context.applicationAttemptId(),
        log_dir_uri,
        conf,
        jvm_context.hadoopConfiguration(),
    )
    jvm_context.listenerBus().waitUntilEmpty()
    listener.start()
    jvm_context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        jvm_context.listenerBus().waitUntilEmpty()
        jvm_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            tasks.append(metrics)


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of rows 'read' from and 'written' to files, populated when the block exits."""
    counts = Counter()
    with task_metrics(spark, folder) as tasks:
        yield counts
    for metrics in tasks:
        counts["read"] += metrics["Input Metrics"]["Records Read"]
        counts["written"] += metrics["Output Metrics"]["Records Written"]
