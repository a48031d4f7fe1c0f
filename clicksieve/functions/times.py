"""Time arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    try_multiply,
    unix_micros,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def bucket_start(seconds_col: str, width: int) -> Column:
    """Floor a time to the start of its ``width``-second bucket; null on bigint overflow."""
    return try_multiply(floor(col(seconds_col) / width), lit(width))


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return unix_micros(timestamp_col) / 1e6


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(epoch_seconds(timestamp_col) / DAY).cast("int"))
