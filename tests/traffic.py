"""Collect input and shuffle metrics for a block of code from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class TrafficMetrics:
    """Input and shuffle metrics, populated when the `measured` context exits."""

    read_rows: int = 0
    shuffled_rows: int = 0
    largest_task_rows: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TrafficMetrics]:
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = TrafficMetrics()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "traffic",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "traffic").read_text().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics.read_rows += task_metrics["Input Metrics"]["Records Read"]
                metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                shuffle_read_rows = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.largest_task_rows = max(
                    metrics.largest_task_rows, shuffle_read_rows
                )
