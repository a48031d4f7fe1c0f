"""Queries on the current activity of watchlisted users and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.functions.requests import in_current_folder
from clicksieve.operators import (
    MEMBERSHIP_KEYS,
    evidence,
    matrices,
    patterns,
    requests,
    timing,
    traffic,
    users,
)
from clicksieve.queries.defaults import SETTINGS
from clicksieve.settings import Settings
from clicksieve.sources.tables import Tables


def suspect_requests(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return watchlisted users' requests from the current folder, with bot indicator flags."""
    return _get_suspect_requests(Tables(spark, data_dir), settings).drop("created")


def group_cells(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return each watchlisted group's matrix in indexed long format, which scales to any size."""
    tables = Tables(spark, data_dir)
    cells = matrices.build_group_cells(
        tables.listed_members(), _get_submitted_queries(tables, settings)
    )
    indexed = matrices.index_cells(cells)
    return indexed.select(
        *MEMBERSHIP_KEYS, "cell_query", "row_index", "col_index", "submits"
    )


def group_focusness(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Classify each watchlisted group as idle, focused, too small or eligible for decomposition."""
    tables = Tables(spark, data_dir)
    members = tables.listed_members()
    cells = matrices.build_condensed_cells(
        members, _get_submitted_queries(tables, settings)
    )
    return matrices.route_groups(members, cells, settings)


def group_count_spectrum(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute the top singular values of each watchlisted group's submission count matrix.

    They indicate whether the group's traffic comes from one script or two.
    """
    tables = Tables(spark, data_dir)
    cells = matrices.build_condensed_cells(
        tables.listed_members(), _get_submitted_queries(tables, settings)
    )
    return patterns.compute_top_singular_values(cells, settings.min_matrix_dim)


def group_shared_values(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the IP address and user agent shared by the most members of each watchlisted group."""
    tables = Tables(spark, data_dir)
    return evidence.most_shared(
        tables.listed_members(),
        users.extract_user_values(_get_suspect_requests(tables, settings)),
    )


def group_feature_averages(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute the mean request features and median account age of each watchlisted group."""
    tables = Tables(spark, data_dir)
    rates = users.compute_user_rates(_get_suspect_requests(tables, settings))
    return evidence.group_features(tables.listed_members(), rates)


def account_creation_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Find the one-hour window with the most signups for each watchlisted group."""
    tables = Tables(spark, data_dir)
    return timing.find_signup_bursts(
        tables.listed_members(), _get_suspect_requests(tables, settings)
    )


def suspect_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watchlist's share of each hour's requests, users and clicks."""
    tables = Tables(spark, data_dir)
    return traffic.compute_hourly_share(tables.requests(), tables.listed_users())


def agent_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user agent's lift among watchlisted users relative to all other users."""
    tables = Tables(spark, data_dir)
    return traffic.compute_user_agent_lift(
        tables.requests().filter(in_current_folder()), tables.listed_users()
    )


def _get_suspect_requests(tables: Tables, settings: Settings) -> DataFrame:
    listed_users = tables.listed_users()
    return requests.suspect_requests(
        tables.requests(), listed_users, settings.default_limit
    )


def _get_submitted_queries(tables: Tables, settings: Settings) -> DataFrame:
    return matrices.count_queries_for_users(
        tables.requests(), tables.listed_users(), settings
    )
