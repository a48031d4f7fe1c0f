"""Spark session setup, partition sizing and concurrent job execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clicksieve.settings import get_max_task_bytes

MERGE_SESSIONS_EARLY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

SESSION_OPTIONS = {
    # Adaptive query execution (AQE) splits skewed joins and checks sizes before broadcasting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the number of users, so it must be able to spill to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows before the shuffle so that one high-volume user cannot overload a task.
    MERGE_SESSIONS_EARLY: "true",
    # Every sort and aggregate allocates whole memory pages, by default up to 64 MB each regardless
    # of row count. A task can hold 8,192 pages, which is 32 GB at this page size.
    "spark.buffer.pageSize": "4000k",
    # Iterative jobs reuse more plan fragments than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session. Per-session class loaders would only force tasks to
    # recompile generated code and make a remote lookup for every class name the compiler tries.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE sends a description of the whole plan to its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Size thresholds for file splits, coalescing and skew splits, as multiples of the task byte limit.
_PARTITION_SIZE_OPTIONS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1 / 16,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2,
}

_option_lock = Lock()
_previous_options: WeakKeyDictionary[SparkSession, dict[str, list[str]]] = (
    WeakKeyDictionary()
)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` chooses the cluster."""
    builder = SparkSession.builder.appName("clicksieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def clone_session(
    spark: SparkSession, options: Mapping[str, str | int]
) -> SparkSession:
    """Clone ``spark`` and set ``options`` on the clone, leaving other jobs unaffected."""
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in options.items():
        clone.conf.set(key, value)
    return clone


def scale_shuffle_partitions(rows: DataFrame, *join_inputs: DataFrame) -> DataFrame:
    """Return ``rows`` with the shuffle partition count scaled to keep task sizes bounded.

    Spark coalesces small shuffle partitions but never adds any for a large table. This derives the
    count from the combined input size of ``rows`` and ``join_inputs``, the DataFrames it will be
    joined with. The count applies to everything derived from the result, provided the result is
    the left side of joins and unions. Does not trigger a Spark job.
    """
    spark = rows.sparkSession
    task_bytes = get_max_task_bytes(rows.sparkSession)
    n_tasks = math.ceil(
        sum(map(_estimate_input_bytes, (rows, *join_inputs))) / task_bytes
    )
    n_partitions = spark._jconf.numShufflePartitions()
    if n_tasks <= min(n_partitions, spark.sparkContext.defaultParallelism):
        return rows
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    options = {
        "spark.sql.shuffle.partitions": max(n_partitions, n_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            n_partitions, n_tasks
        ),
    }
    for key, multiplier in _PARTITION_SIZE_OPTIONS.items():
        options[key] = min(
            as_bytes(spark.conf.get(key)), math.ceil(multiplier * task_bytes)
        )
    clone = clone_session(spark, options)
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(clone._jsparkSession, rows._jdf.logicalPlan()), clone
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` from plan statistics, ignoring unknown sizes."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size != unknown_size)


@contextmanager
def session_option(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session option, including for concurrent jobs.

    The original value is restored when the last context overriding the option exits.
    """
    with _option_lock:
        previous_values = _previous_options.setdefault(spark, {}).setdefault(key, [])
        previous_values.append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _option_lock:
            spark.conf.set(key, previous_values.pop())


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently to improve cluster utilization, and return their results.

    If a job fails, its exception is raised after all jobs have finished.
    """
    # Each thread needs its own copy of the caller's job group, scheduler pool and scratch scope.
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
