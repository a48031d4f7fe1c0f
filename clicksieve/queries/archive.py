"""Analysis and reports over an earlier run's archived files, which store ids instead of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clicksieve.functions.numbers import snap_to_zero
from clicksieve.operators import GROUP_ID_KEYS, bots, matrices
from clicksieve.operators.dictionary import decode_queries
from clicksieve.operators.joins import null_safe_join
from clicksieve.plans import reports
from clicksieve.plans.analysis import (
    BOT_GROUPS,
    analyse_matrix_lines,
    find_bots_in_lines,
    save_components,
)
from clicksieve.plans.ingest import publish_parsed
from clicksieve.queries.defaults import SETTINGS, resolve_output_dir
from clicksieve.settings import Settings
from clicksieve.sources.bot_files import read_bot_records
from clicksieve.sources.tables import Tables
from clicksieve.storage.scratch import materialize

_ID_NAMES = {"user_id": "uid", "cell_query": "cell_query_id"}


def load_group_matrices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load stored matrices as labelled cells, quarantining invalid lines."""
    parsed = Tables(spark, data_dir).matrices(store=True)
    cells = publish_parsed(parsed, resolve_output_dir(spark, output), "cells")
    return cells.withColumnsRenamed(_ID_NAMES)


def load_query_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a stored dictionary into a table with one row per id, quarantining invalid lines."""
    parsed = Tables(spark, data_dir).dictionary()
    return publish_parsed(parsed, resolve_output_dir(spark, output), "dictionary")


def load_user_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load stored user statistics into a typed table, quarantining invalid lines."""
    parsed = Tables(spark, data_dir).user_stats(store=True)
    stats = publish_parsed(parsed, resolve_output_dir(spark, output), "user_stats")
    return stats.withColumnsRenamed(_ID_NAMES)


def audit_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored group for missing user statistics and missing query text."""
    tables = Tables(spark, data_dir)
    return reports.audit_coverage(
        tables.matrices().rows, tables.dictionary().rows, tables.user_stats().rows
    )


def matrix_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user and per-query totals for each stored matrix to break down its traffic."""
    marginals = matrices.compute_matrix_marginals(
        Tables(spark, data_dir).matrices().rows, GROUP_ID_KEYS
    )
    return marginals.withColumnsRenamed(_ID_NAMES)


def group_explained_variance(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return each stored group's outcome and its leading component's explained variance ratio."""
    return _analyse_stored_matrices(spark, data_dir, settings).groups.select(
        *GROUP_ID_KEYS,
        "n_users",
        "n_queries",
        "n_cells",
        "sigma",
        "energy",
        "variance",
        "outcome",
    )


def leading_component_loadings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Save the decomposition and return each correlated group's leading-component query loadings."""
    analysis = _analyse_stored_matrices(spark, data_dir, settings)
    save_components(analysis, resolve_output_dir(spark, output))
    loading = snap_to_zero(col("loading"), 10.0**-bots.DECIMALS)
    return analysis.loadings.withColumn("loading", loading).withColumnsRenamed(
        _ID_NAMES
    )


def member_distances(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Rank each correlated group's users by their distance from its leading component."""
    ranked = bots.rank_members(
        _analyse_stored_matrices(spark, data_dir, settings)
    ).drop("gap")
    return ranked.withColumnsRenamed({**_ID_NAMES, "rank": "nearness_rank"})


def detect_correlated_bots(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Flag stored groups dominated by one component, and select the users who match it as bots."""
    lines = Tables(spark, data_dir).read("matrix_lines")
    _, detection = find_bots_in_lines(
        lines, resolve_output_dir(spark, output), settings
    )
    groups = detection.groups.select(*GROUP_ID_KEYS, "focusness", "variance", "k")
    return null_safe_join(detection.bots, groups, GROUP_ID_KEYS).withColumnsRenamed(
        _ID_NAMES
    )


def select_bots_by_count_gap(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Select bots by the legacy score, which favours heavy users, and compare with the default."""
    analysis = _analyse_stored_matrices(spark, data_dir, settings)
    join_keys = [*GROUP_ID_KEYS, "user_id"]
    bots_by_gap = bots.select_bots(analysis, "gap").select(*join_keys, "gap")
    bots_by_distance = bots.select_bots(analysis).select(
        *join_keys, lit(True).alias("also_nearest")
    )
    comparison = null_safe_join(
        bots_by_gap, bots_by_distance, join_keys, "left"
    ).fillna({"also_nearest": False})
    return comparison.withColumnsRenamed(_ID_NAMES)


def top_bot_queries(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the queries submitted most by each correlated group's bots, with the query text."""
    analysis = _analyse_stored_matrices(spark, data_dir, settings)
    top_queries = bots.get_top_bot_queries(
        analysis, bots.select_bots(analysis), settings.top_queries
    )
    top_queries = materialize(top_queries)
    dictionary = _load_lookups(Tables(spark, data_dir)).texts_of(
        top_queries.select("cell_query")
    )
    return decode_queries(
        top_queries, dictionary, "cell_query", "cell_query_text"
    ).select(
        *GROUP_ID_KEYS,
        "query_rank",
        col("cell_query").alias("cell_query_id"),
        "cell_query_text",
        "bot_submits",
        "group_submits",
    )


def report_focused_groups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Report shared IPs, shared user agents and request features for each focused group."""
    tables = Tables(spark, data_dir)
    focused = reports.find_focused(tables.matrices().rows, settings)
    report = reports.focused_report(focused, _load_lookups(tables))
    return reports.publish_report(
        report, resolve_output_dir(spark, output), matrices.FOCUSED
    )


def report_correlated_groups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Report the top queries and supporting evidence for each correlated group's bots."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    find_bots_in_lines(tables.read("matrix_lines"), output_dir, settings)
    records = read_bot_records(spark, f"{output_dir}/{BOT_GROUPS}")
    report = reports.correlated_report(records, _load_lookups(tables))
    return reports.publish_report(report, output_dir, bots.CORRELATED)


def _load_lookups(tables: Tables) -> reports.Lookups:
    lines = tables.read("dictionary_lines"), tables.read("user_stat_lines")
    return reports.Lookups.in_lines(*lines, escaped=False)


def _analyse_stored_matrices(
    spark: SparkSession, data_dir: str, settings: Settings
) -> bots.GroupAnalysis:
    return analyse_matrix_lines(Tables(spark, data_dir).read("matrix_lines"), settings)
