"""Replay a stored log through a streaming job to backfill it or backtest an alert."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from clicksieve.functions.times import DAY, epoch_seconds
from clicksieve.operators.joins import spread, union_by_name
from clicksieve.operators.ranking import get_max_count
from clicksieve.session import MERGE_SESSIONS_EARLY, clone_session, is_local
from clicksieve.settings import max_task_rows
from clicksieve.storage import files
from clicksieve.storage.scratch import get_scratch_root, write_partitioned
from clicksieve.streaming.feed import heartbeat, read_table_stream
from clicksieve.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3
# Maximum number of state rows that a job creates per request.
_STATE_ENTRIES_PER_ROW = 4


def replay_requests(
    job: StreamJob, log_df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay a log through a new job in arrival order, close all windows and return the result."""
    order_col = epoch_seconds("arrived")
    *bounds, last_arrival = _compute_batch_bounds(log_df, order_col, deliveries)
    replay_df = union_by_name(
        spread(log_df, "req_time"), heartbeat(job.spark, last_arrival + DAY)
    )
    return _replay_batches(job, replay_df, order_col, bounds)


def replay_lines(
    job: StreamJob, lines_df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay archived log lines through a new job in ``line_id`` order and return the result."""
    order_col = col("line_id")
    *bounds, _ = _compute_batch_bounds(lines_df, order_col, deliveries)
    return _replay_batches(job, spread(lines_df, "line_id"), order_col, bounds)


def _compute_batch_bounds(
    df: DataFrame, order_col: Column, deliveries: int
) -> list[float]:
    """Return the inclusive upper bounds of ``deliveries`` batches of roughly equal size."""
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    return df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or [0]


def _replay_batches(
    job: StreamJob, df: DataFrame, order_col: Column, bounds: list[float]
) -> DataFrame:
    """Move each batch to the landing directory, then resume the job from its checkpoint."""
    if job.has_started():
        raise ValueError(
            f"the job in {job.root} has run before; a replay would count rows twice"
        )
    spark = job.spark
    rows_per_task = math.ceil(max_task_rows(job.spark) / _STATE_ENTRIES_PER_ROW)
    batch_id_col = sum(((order_col > bound).cast("int") for bound in bounds), lit(0))
    with files.ManagedFolder(spark, get_scratch_root(spark)) as scratch:
        staging_dir = f"{scratch.path}/waiting"
        landing_dir = f"{scratch.path}/landing"
        batched_df = df.withColumn("delivery", batch_id_col)
        write_partitioned(
            batched_df, staging_dir, "delivery", maxRecordsPerFile=rows_per_task
        )
        batch_sizes_df = (
            spark.read.schema(batched_df.schema)
            .parquet(staging_dir)
            .groupBy("delivery")
            .count()
        )
        stream_session = _build_stream_session(
            spark, math.ceil(get_max_count(batch_sizes_df, "count") / rows_per_task)
        )
        for batch_id in range(len(bounds) + 1):
            files.make_folder(spark, f"{staging_dir}/delivery={batch_id}")
            files.move(
                spark, f"{staging_dir}/delivery={batch_id}", f"{landing_dir}/{batch_id}"
            )
            job.catch_up(
                read_table_stream(
                    stream_session, landing_dir, df.schema, batch_bytes=None
                )
            )
    return job.result()


def _build_stream_session(spark: SparkSession, min_tasks: int) -> SparkSession:
    """Clone the session with at least ``min_tasks`` input partitions and state partitions.

    Batch size grows with the log, and Spark neither splits nor coalesces state partitions, so the
    count is raised here as needed. Otherwise, local mode uses at most one state store per core.
    More partitions cannot split one user's requests, so session windows are merged pre-shuffle.
    """
    shuffle_key = "spark.sql.shuffle.partitions"
    min_partitions_key = "spark.sql.files.minPartitionNum"
    n_state_stores = int(spark.conf.get(shuffle_key))
    n_cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        n_state_stores = min(n_state_stores, n_cores)
    partition_conf = {
        shuffle_key: max(n_state_stores, min_tasks),
        min_partitions_key: max(n_cores, min_tasks),
    }
    return clone_session(spark, {**partition_conf, MERGE_SESSIONS_EARLY: "true"})
