"""Low-cost approximate aggregations over the full search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.functions.requests import in_current_folder
from clicksieve.operators import sketches
from clicksieve.operators.clicks import extract_click_observations
from clicksieve.operators.requests import filter_current_period
from clicksieve.queries.defaults import SETTINGS, resolve_output_dir
from clicksieve.settings import Settings
from clicksieve.sources.tables import Tables
from clicksieve.storage.publish import publish_table


def approx_distinct_clickers(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Screen all bins for high approximate distinct user counts, with bounded memory per bin."""
    current_requests = filter_current_period(
        Tables(spark, data_dir).requests(), settings.cutoff
    )
    return sketches.screen_bins(
        extract_click_observations(current_requests), settings.min_users
    )


def approx_rolling_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily user sketches per query and merge them into rolling 7-day distinct counts."""
    daily_sketches = sketches.build_daily_user_sketches(
        Tables(spark, data_dir).requests()
    )
    stored_sketches = publish_table(
        daily_sketches, resolve_output_dir(spark, output), "daily_sketches"
    )
    return sketches.estimate_weekly_users(stored_sketches)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent queries, users, IP addresses and user agents in a single pass."""
    return sketches.find_heavy_hitters(Tables(spark, data_dir).requests())


def approx_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate activity quantiles for watchlisted and other users, to help set alert thresholds."""
    tables = Tables(spark, data_dir)
    requests = tables.requests().filter(in_current_folder())
    return sketches.compute_activity_quantiles(requests, tables.listed_users())
