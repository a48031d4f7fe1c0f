"""Maintenance of persistent tables between detection runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from clicksieve.functions.times import DAY, bucket_start
from clicksieve.operators import GROUP
from clicksieve.operators.clicks import extract_click_observations
from clicksieve.operators.joins import null_safe_join, bloom_filter_rows, union_by_name
from clicksieve.operators.requests import deduplicate_requests
from clicksieve.operators.watchlist import (
    WATCHLIST_SCHEMA,
    upsert_listings,
    deduplicate_watchlist,
)
from clicksieve.storage.publish import publish_table
from clicksieve.storage.scratch import materialize, save_table, scratch_scope
from clicksieve.storage.versions import VersionedTables


def compact_log(requests: DataFrame, root: str, cutoff: float) -> DataFrame:
    """Deduplicate requests and publish them to ``root/compact_log``, partitioned by event day."""
    deduplicated = deduplicate_requests(requests, cutoff).hint("rebalance", "day_start")
    return publish_table(deduplicated, root, "compact_log", "day_start")


class DailyHistogram:
    """Click counts and exact distinct user counts per day, query and URL, merged batch by batch.

    Distinct counts are not additive, so the users already counted are stored alongside the bins.
    A merge reads and rewrites only the day partitions affected by its batch.
    """

    _BIN = ("day_start", *GROUP)
    _KEY_SCHEMA = "day_start bigint, query_text string, url string"
    _BINS = f"{_KEY_SCHEMA}, n_clicks bigint, n_users bigint, last_arrived timestamp"
    _CLICKERS = f"{_KEY_SCHEMA}, user_id string"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._tables = VersionedTables(spark, root)

    def read(self) -> DataFrame:
        """Return the histogram as of the last committed merge."""
        return self._tables.newest_partitions("bins", self._BINS)

    def merge(self, batch_id: str, requests: DataFrame) -> bool:
        """Merge a batch of valid requests. Return False if this batch id was already merged."""
        with scratch_scope(self._spark):
            return self._tables.apply(
                batch_id, lambda commit_dir: self._write(requests, commit_dir)
            )

    def _write(self, requests: DataFrame, commit_dir: str) -> None:
        user_clicks = materialize(
            extract_click_observations(requests, "arrived")
            .withColumn("day_start", bucket_start("req_time", DAY))
            .groupBy(*self._BIN, "user_id")
            .agg(
                F.sum("n_clicks").alias("n_clicks"),
                F.max("arrived").alias("last_arrived"),
            )
        )
        user_clicks = user_clicks.withColumn("day", self._day_name())
        affected_partitions = {
            f"day={row.day}" for row in user_clicks.select("day").distinct().collect()
        }

        existing_users = self._tables.appended_partitions(
            "clickers", self._CLICKERS, affected_partitions
        )
        batch_users = user_clicks.select(*existing_users.columns)
        new_users = null_safe_join(
            batch_users,
            bloom_filter_rows(existing_users, batch_users),
            existing_users.columns,
            "anti",
        )
        new_users = self._save_by_day(new_users, f"{commit_dir}/clickers")

        partial_aggregates = (
            self._tables.newest_partitions("bins", self._BINS, affected_partitions),
            user_clicks.select(*self._BIN, "n_clicks", "last_arrived"),
            new_users.select(*self._BIN, lit(1).alias("n_users")),
        )
        bins = union_by_name(*partial_aggregates).groupBy(*self._BIN)
        bins = bins.agg(
            F.sum("n_clicks").alias("n_clicks"),
            F.sum("n_users").alias("n_users"),
            F.max("last_arrived").alias("last_arrived"),
        )
        self._save_by_day(bins, f"{commit_dir}/bins")

    def _save_by_day(self, df: DataFrame, path: str) -> DataFrame:
        by_day = df.withColumn("day", self._day_name()).hint("rebalance", "day")
        return save_table(by_day, path, "day")

    @staticmethod
    def _day_name() -> Column:
        return coalesce(col("day_start").cast("string"), lit("out_of_range"))


class WatchlistTable:
    """Watchlist table with one row per membership, updated by upserting each run's results."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._tables = VersionedTables(spark, root)

    def read(self) -> DataFrame:
        """Return the watchlist as of the last committed merge."""
        return self._tables.newest("memberships", WATCHLIST_SCHEMA)

    def start(self, watchlist: DataFrame) -> bool:
        """Initialise the table from raw listings. Return False if it already has commits."""
        return not self._tables.changes() and self._replace(
            "start", deduplicate_watchlist(watchlist)
        )

    def merge(self, run_id: str, members: DataFrame, listed_at: float) -> bool:
        """Upsert a run's members at ``listed_at`` (epoch seconds). Return False if already merged."""
        return self._replace(
            f"run-{run_id}", upsert_listings(self.read(), members, listed_at)
        )

    def _replace(self, change_id: str, df: DataFrame) -> bool:
        return self._tables.apply(
            change_id, lambda commit_dir: df.write.parquet(f"{commit_dir}/memberships")
        )
