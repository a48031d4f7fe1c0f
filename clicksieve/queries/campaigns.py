"""Campaign-level analysis of detected groups: botnets, promoted hosts, networks and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import overlap, timing, traffic
from clicksieve.operators.clicks import extract_click_observations
from clicksieve.operators.detection import detect_groups
from clicksieve.operators.requests import filter_current_period
from clicksieve.queries.defaults import SETTINGS
from clicksieve.settings import Settings
from clicksieve.sources.tables import Tables


def group_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Find the detected groups that share members."""
    return overlap.compute_group_overlap(
        detect_groups(Tables(spark, data_dir).requests(), settings)
    )


def botnet_components(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Merge detected groups that share many members into botnets."""
    return overlap.find_botnets(
        detect_groups(Tables(spark, data_dir).requests(), settings)
    )


def match_groups_to_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Match detected groups against the watchlist to distinguish new groups from known ones."""
    tables = Tables(spark, data_dir)
    return overlap.match_groups(
        detect_groups(tables.requests(), settings), tables.listed_members()
    )


def promoted_hosts(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Find promoted hosts and count the clicks they receive through suspicious query-URL pairs."""
    requests = Tables(spark, data_dir).requests()
    observations = extract_click_observations(
        filter_current_period(requests, settings.cutoff)
    )
    return traffic.find_promoted_hosts(
        observations, detect_groups(requests, settings).members
    )


def query_ranking_without_suspects(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compare the top 100 current-period queries with and without traffic from suspects."""
    requests = Tables(spark, data_dir).requests()
    members = detect_groups(requests, settings).members
    return traffic.rank_queries_without_suspects(
        filter_current_period(requests, settings.cutoff), members
    )


def network_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Find networks where suspects are concentrated, and count other users a block would affect."""
    requests = Tables(spark, data_dir).requests()
    members = detect_groups(requests, settings).members
    return traffic.compute_network_concentration(
        filter_current_period(requests, settings.cutoff), members
    )


def group_activity_peaks(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return each detected group's active period and peak ten-minute window."""
    requests = Tables(spark, data_dir).requests()
    observations = extract_click_observations(
        filter_current_period(requests, settings.cutoff)
    )
    return timing.find_activity_peaks(
        observations, detect_groups(requests, settings).pairs
    )
