"""Suspicious query-URL pair detection, with backtests, threshold sweeps and query normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clicksieve.functions.numbers import snap_to_zero
from clicksieve.operators import GROUP, clicks, detection, divergence, tuning
from clicksieve.queries.defaults import SETTINGS
from clicksieve.settings import Settings
from clicksieve.sources.tables import Tables

_NOISE = 1e-12


def click_observations(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Flatten search results into click observations, with a separate bin for no-click requests."""
    observations = clicks.extract_click_observations(Tables(spark, data_dir).requests())
    return clicks.add_period_flag(observations, settings.cutoff)


def click_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Count historical clicks, current clicks and current users for each query and URL."""
    observations = clicks.extract_click_observations(Tables(spark, data_dir).requests())
    return clicks.click_histogram(
        clicks.aggregate_clicks(observations, settings.cutoff)
    )


def click_share_changes(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compare each URL's current share of a query's clicks with its smoothed historical share."""
    rel_change = snap_to_zero(col("rel_change"), _NOISE).alias("rel_change")
    shares = _compute_click_shares(spark, data_dir, settings)
    return shares.select(*GROUP, "cur_share", "hist_share", rel_change, "abs_change")


def query_divergence(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Score each query by click distribution shift and volume growth, and flag anomalies."""
    return (
        divergence.compute_query_divergence(
            _compute_click_shares(spark, data_dir, settings)
        )
        .withColumn("kld", snap_to_zero(col("kld"), _NOISE))
        .withColumn("anomalous", col("kld") > settings.min_kld)
    )


def suspicious_members(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return each suspicious pair's users with their click count and first click time."""
    requests = Tables(spark, data_dir).requests()
    detection_result = detection.detect_groups(
        requests, settings, first_time=F.min("req_time")
    )
    return detection_result.members.drop("kld", "n_users")


def backtest_daily_cutoffs(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Backtest each day against the prior week to show when a campaign would have been detected."""
    return tuning.backtest(Tables(spark, data_dir).requests(), settings)


def sweep_thresholds(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    min_klds: Sequence[float] = (0.05, 1, 2, 5),
    min_users: Sequence[int] = (10, 100, 1000),
) -> DataFrame:
    """Count the groups and users flagged by each combination of thresholds."""
    requests = Tables(spark, data_dir).requests()
    return tuning.sweep_thresholds(requests, settings, min_klds, min_users)


def pairs_on_folded_queries(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Normalise query text to detect campaigns that evade the thresholds with spelling variants."""
    return tuning.find_normalised_query_pairs(
        Tables(spark, data_dir).requests(), settings
    )


def _compute_click_shares(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    histogram = click_histogram(spark, data_dir, settings)
    totals = divergence.query_totals(histogram)
    return divergence.compute_smoothed_shares(histogram, totals, settings.smoothing)
