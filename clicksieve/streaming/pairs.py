"""Incrementally detect suspicious query-URL pairs in a request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from clicksieve.functions.numbers import sum_if
from clicksieve.functions.requests import is_current
from clicksieve.operators import GROUP, MEMBERSHIP_KEYS
from clicksieve.operators.clicks import extract_click_observations
from clicksieve.operators.divergence import QUERY_KEYS, find_suspicious_pairs
from clicksieve.operators.joins import null_safe_join
from clicksieve.operators.requests import filter_valid_requests
from clicksieve.settings import Settings
from clicksieve.storage.scratch import materialize
from clicksieve.streaming.feed import batch_time, is_new
from clicksieve.streaming.job import StreamJob

_KEY_SCHEMA = "query_text string, url string"
_BINS = f"{_KEY_SCHEMA}, hist_clicks bigint, cur_clicks bigint, n_users bigint, crowded_at timestamp"
_PAIRS_SCHEMA = f"{_KEY_SCHEMA}, kld double, n_users bigint, cur_clicks bigint, crowded_at timestamp"
_CLICK_COLUMNS = ("hist_clicks", "cur_clicks")


class PairAlerts(StreamJob):
    """Maintain the suspicious pairs across all input so far, updated after each micro-batch.

    A single streaming aggregation keeps one small state row for each pair's clicks and one for
    each of its current users, so the user count is exact. A click on one result changes the score
    of every result for that query, so updated pairs are upserted into the ``bins`` table and the
    affected queries are rescored from it. ``crowded_at`` is the arrival time at which a pair's user
    count first exceeded ``min_users``.
    """

    replaced = ("pairs",)
    upserted = ("bins",)

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        super().__init__(spark, root)
        self.settings = settings

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        in_current_period = is_current(self.settings.cutoff)
        # A null user_id identifies the pair-level state row.
        user_keys = array_distinct(
            array(lit(None), when(in_current_period, col("user_id")))
        )
        aggregated_df = (
            extract_click_observations(filter_valid_requests(stream_df), "arrived")
            .withColumns({"user_id": explode(user_keys), "batch": batch_time()})
            .groupBy(*MEMBERSHIP_KEYS)
            .agg(
                sum_if(~in_current_period, "n_clicks").alias("hist_clicks"),
                sum_if(in_current_period, "n_clicks").alias("cur_clicks"),
                F.min("arrived").alias("arrived"),
                is_new("batch").alias("is_new"),
            )
        )
        return {
            "pairs": self._commit_batches(aggregated_df, self._rescore).outputMode(
                "update"
            )
        }

    def result(self) -> DataFrame:
        """Return the currently suspicious pairs, excluding any that no longer qualify."""
        return self.tables.newest("pairs", _PAIRS_SCHEMA)

    def _rescore(self, batch_df: DataFrame, commit_dir: str) -> None:
        updates_df = materialize(
            batch_df.filter(isnull("user_id") | col("is_new"))
            .groupBy(*GROUP, "arrived")
            .agg(
                *(F.max(name).alias(name) for name in _CLICK_COLUMNS),
                count("user_id").alias("n_users"),
            )
        )
        bins_df = self._upsert(
            commit_dir, "bins", _BINS, GROUP, updates_df, self._merge
        )
        affected_queries_df = updates_df.select(*QUERY_KEYS).distinct()
        rescored_df = find_suspicious_pairs(
            null_safe_join(bins_df, affected_queries_df, QUERY_KEYS, "semi"),
            self.settings,
        )
        unchanged_df = null_safe_join(
            self.result(), affected_queries_df, QUERY_KEYS, "anti"
        )
        # The left side of a union determines its parallelism, and only the bins have enough tasks.
        rescored_df.select(*unchanged_df.columns).unionByName(
            unchanged_df
        ).write.parquet(f"{commit_dir}/pairs")

    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge rows per pair. Click counts are cumulative; user counts are deltas per arrival."""
        arrival_window = Window.partitionBy(*GROUP).orderBy(asc_nulls_first("arrived"))
        exceeds_min_users = (
            F.sum("n_users").over(arrival_window) > self.settings.min_users
        )
        return (
            df.withColumn("crowded_by", when(exceeds_min_users, col("arrived")))
            .groupBy(*GROUP)
            .agg(
                *(F.max(name).alias(name) for name in _CLICK_COLUMNS),
                F.sum("n_users").alias("n_users"),
                coalesce(F.min("crowded_at"), F.min("crowded_by")).alias("crowded_at"),
            )
        )
