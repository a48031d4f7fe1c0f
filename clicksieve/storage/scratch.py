"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table survives the loss of any executor, and cuts the lineage of iterative jobs. Spark
also knows its size, so it can broadcast a small one without first shuffling the other side.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from clicksieve.session import is_local, session_option
from clicksieve.storage.files import ManagedFolder, qualify_path, generate_unique_name

# Spark chooses broadcast joins by file size. Dictionary encoding can pack millions of rows with long
# repeated keys into a few megabytes, whereas Snappy alone compresses data by about 20x at most.
_SCRATCH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false", "compression": "snappy"}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_OPEN_FILES = 8

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the application's scratch root. Only local sessions fall back to the warehouse."""
    context = spark.sparkContext
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    return f"{base_dir.rstrip('/')}/clicksieve-{context.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_scratch_scope.get() or get_scratch_root(spark)}/{prefix}-{generate_unique_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    DataFrames that depend on them become unreadable, so write results out before exiting.
    """
    with ManagedFolder(spark, get_scratch_root(spark)) as scope_dir:
        token = _scratch_scope.set(scope_dir.path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def save_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table suitable for downstream joins and read it back."""
    rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized.select(*rows.columns) if partition_by else materialized


def save_in_buckets(
    rows: DataFrame, path: str, n_buckets: int, keys: list[str]
) -> DataFrame:
    """Like :func:`save_table`, but bucket by ``keys`` so that grouping on them avoids a shuffle.

    Spark supports bucketing only for catalog tables, so the table is registered until it is loaded.
    """
    spark = rows.sparkSession
    table_name = f"clicksieve_{uuid4().hex}"
    writer = rows.write.format("parquet").options(
        **_SCRATCH_WRITE_OPTIONS, path=qualify_path(spark, path)
    )
    writer.bucketBy(n_buckets, keys).saveAsTable(table_name)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_partitioned(
    rows: DataFrame, path: str, *partition_by: str, **options: int
) -> None:
    """Write a new Parquet table with few partitions, using concurrent writers to avoid a sort.

    By default, Spark buffers and sorts all rows in a task to keep one file open at a time.
    Here it falls back to sorting only when a task writes to too many partitions.
    """
    # Set the option on a cloned session, because changing it breaks in-flight writes.
    spark = rows.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )
    jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        cloned_session, rows._jdf.logicalPlan()
    )
    DataFrame(jdf, spark).write.options(**options).partitionBy(*partition_by).parquet(
        path
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result to a scratch table and read it back."""
    return save_table(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and observe a count, sum or maximum during the write (0 if empty)."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"] or 0


def ensure_deterministic_order(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with an order that is stable across task retries.

    File scans are already deterministic. Plans containing a shuffle or an RDD are materialized.
    """
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return materialize(rows) if re.search(r"\b(Exchange|ExistingRDD)\b", plan) else rows


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in the block as soon as that write completes.

    Otherwise they use disk space until they are garbage collected. The setting is session-wide,
    so it also applies to concurrent jobs until the last active block exits.
    """
    with session_option(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        yield


def with_unique_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique 64-bit id to each row, materialized so that task retries cannot change it."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()))


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the latest checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        save: Callable[[DataFrame, str], DataFrame] = save_table,
    ) -> None:
        self._spark = spark
        self._save = save
        self._parent = new_scratch_path(spark, "generations")
        self._newest: ManagedFolder | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint the next state. The previous one is deleted and can no longer be read."""
        previous, self._newest = self._newest, ManagedFolder(self._spark, self._parent)
        checkpointed = self._save(state, f"{self._newest.path}/state")
        if previous:
            previous.remove()
        return checkpointed
