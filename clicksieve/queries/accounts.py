"""Queries that detect accounts and coordinated groups not revealed by any suspicious pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import (
    accounts,
    communities,
    itemsets,
    lockstep,
    lookalikes,
    patterns,
    timing,
)
from clicksieve.operators.requests import filter_current_period
from clicksieve.queries.defaults import SETTINGS, resolve_output_dir
from clicksieve.settings import Settings
from clicksieve.sources.tables import Tables
from clicksieve.storage.publish import publish_table


def shared_ip_associates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted accounts that used the same IP as a watchlisted user within ten minutes."""
    tables = Tables(spark, data_dir)
    return timing.find_shared_ip_users(tables.requests(), tables.listed_users())


def shared_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by shared IP and user agent, and count watchlisted users per cluster."""
    tables = Tables(spark, data_dir)
    return accounts.cluster_users_by_device(tables.requests(), tables.listed_users())


def propagate_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by propagating suspicion from watchlisted users over shared IP addresses."""
    tables = Tables(spark, data_dir)
    return accounts.propagate_suspicion(tables.requests(), tables.listed_users())


def lookalike_users(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Find unlisted accounts whose current-period query set is similar to a watchlisted user's."""
    listed_users = Tables(spark, data_dir).listed_users()
    return lookalikes.find_lookalike_users(
        _read_current_requests(spark, data_dir, settings), listed_users
    )


def request_timing_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose request intervals are regular enough to suggest automation."""
    return timing.compute_timing_regularity(Tables(spark, data_dir).requests())


def lockstep_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that repeatedly submit the same queries in the same second."""
    return lockstep.find_lockstep_pairs(Tables(spark, data_dir).requests())


def dense_user_query_core(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Find users in the dense core of the current user-query graph, a sign of scripted traffic."""
    return accounts.find_dense_core_users(
        _read_current_requests(spark, data_dir, settings)
    )


def frequent_query_sets(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Mine frequent itemsets of two to four queries across accounts to identify bot scripts."""
    return itemsets.find_frequent_query_sets(
        _read_current_requests(spark, data_dir, settings), settings.min_users
    )


def global_query_components(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Compute the top five query components across all current users, and save their loadings."""
    loadings = patterns.compute_global_loadings(
        _read_current_requests(spark, data_dir, settings)
    )
    published_loadings = publish_table(
        loadings, resolve_output_dir(spark, output), "query_loadings"
    )
    return patterns.describe_components(published_loadings)


def discover_user_communities(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Cluster current users into communities by their queries, and flag likely coordinated ones."""
    return communities.detect_user_communities(
        _read_current_requests(spark, data_dir, settings)
    )


def _read_current_requests(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return filter_current_period(Tables(spark, data_dir).requests(), settings.cutoff)
