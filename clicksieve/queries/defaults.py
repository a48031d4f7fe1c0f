"""Default parameters for the named queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from clicksieve.settings import Settings
from clicksieve.storage.scratch import new_scratch_path

SETTINGS = Settings(cutoff=1412114400, min_users=100)
# Start of the next period, three days after the current cutoff.
NEXT_CUTOFF = 1412373600
# Timestamp at which a run's group members are added to the watchlist.
LISTING_TIME = int(datetime(2014, 10, 9, tzinfo=UTC).timestamp())
# Review labels at or after this timestamp are held out of training.
HOLDOUT_FROM = int(datetime(2014, 10, 16, tzinfo=UTC).timestamp())


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")
