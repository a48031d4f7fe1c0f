"""Collect task memory and shuffle metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Per-task metrics parsed from the event log."""

    tasks: list[dict] = field(default_factory=list)

    def shuffled(self, unit: str = "Bytes") -> int:
        """Return the total shuffle write in 'Bytes' or 'Records'."""
        return sum(
            task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
            for task in self.tasks
        )

    def most_received(self) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in self.tasks
        )

    def memory_to_write(self, min_rows: int) -> int:
        """Return the peak execution memory among tasks that wrote at least ``min_rows`` rows."""
        write_tasks = (
            task
            for task in self.tasks
            if task["Output Metrics"]["Records Written"] >= min_rows
        )
        return max(task["Peak Execution Memory"] for task in write_tasks)


@contextmanager
def measuring(spark: SparkSession, parent: Path) -> Iterator[TaskMetrics]:
    """Capture task metrics for jobs run in the block. The yielded object is populated on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    event_log_dir = parent / "events"
    event_log_dir.mkdir()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "costs",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(event_log_dir.as_uri()),
        conf,
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    metrics = TaskMetrics()
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (event_log_dir / "costs").read_bytes().splitlines())
    metrics.tasks += [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
