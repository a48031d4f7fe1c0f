"""Streaming sources and transformations shared by the streaming jobs.

The request feed is a landing directory into which search log Parquet files are moved in
``arrived`` order. A row with ``folder`` set to 'heartbeat' and only an arrival time signals that
all earlier rows have landed; it lets windows close when traffic pauses or the log ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.types import StructType

from clicksieve.functions.requests import (
    CURRENT,
    HISTORY,
    MAX_DELAY,
    is_on_time,
    is_valid,
)
from clicksieve.functions.times import DAY
from clicksieve.sources.log_files import with_source_columns
from clicksieve.sources.tables import SCHEMAS

HEARTBEAT = "heartbeat"
# Approximate input size limit per micro-batch. A backlog is processed oldest files first.
MAX_BATCH_BYTES = 64 << 30
# Spark's watermark starts at the Unix epoch and drops earlier events, so event time is shifted
# ahead of request time by 2,000 years (in seconds).
EVENT_TIME_SHIFT = 730_485 * DAY


def read_table_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str | StructType = SCHEMAS["search_log"],
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream.

    If files that land together are not in arrival order, disable the limit with ``batch_bytes=None``.
    """
    reader = spark.readStream.schema(schema)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(landing_dir, recursiveFileLookup=True)


def read_line_stream(
    spark: SparkSession,
    history_dir: str,
    current_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read raw log lines from the history and current directories as a single stream."""

    def read_lines(path: str, folder: str) -> DataFrame:
        reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        return with_source_columns(reader.text(path, recursiveFileLookup=True), folder)

    return read_lines(history_dir, HISTORY).unionByName(
        read_lines(current_dir, CURRENT)
    )


def heartbeat(spark: SparkSession, epoch_second: float) -> DataFrame:
    """Create a heartbeat row that signals that all data up to ``epoch_second`` has landed."""
    return spark.range(1, numPartitions=1).select(
        lit(HEARTBEAT).alias("folder"),
        timestamp_seconds(lit(epoch_second)).alias("arrived"),
    )


def filter_on_time_events(feed: DataFrame) -> DataFrame:
    """Keep heartbeats and valid, on-time requests, and set a watermark on ``event_time``.

    Rows are in arrival order, and an on-time request is delayed by at most ``MAX_DELAY``. One
    extra second makes that bound inclusive, so the watermark never drops an on-time request.
    """
    is_heartbeat = col("folder") == HEARTBEAT
    request_micros = F.round(col("req_time") * 1e6).cast("long")
    event_micros = when(is_heartbeat, unix_micros("arrived")).otherwise(request_micros)
    return (
        feed.filter(is_heartbeat | (is_valid() & is_on_time()))
        .withColumn(
            "event_time", timestamp_micros(event_micros + EVENT_TIME_SHIFT * 10**6)
        )
        .withWatermark("event_time", f"{MAX_DELAY + 1} seconds")
    )


def event_window(width: int, slide: int) -> Column:
    """Build event-time windows of ``width`` seconds, aligned to request-time multiples of ``slide``."""
    intervals = (
        f"{seconds} seconds" for seconds in (width, slide, EVENT_TIME_SHIFT % slide)
    )
    return window("event_time", *intervals)


def window_start() -> Column:
    """Return the start of an :func:`event_window` as request time, in epoch seconds."""
    return unix_seconds("window.start") - EVENT_TIME_SHIFT


def batch_time() -> Column:
    """Return the timestamp of the micro-batch that reads a row. It is stable across retries."""
    return current_timestamp()


def is_new(batch_time_col: str) -> Column:
    """Aggregate a :func:`batch_time` column to check whether this batch created the state entry."""
    return F.min(batch_time_col) == F.max(batch_time_col)
