"""Queries that detect bots in the search log and act on the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.functions.requests import total_clicks
from clicksieve.operators import traffic, verdicts
from clicksieve.operators.blocklist import build_ip_blocklist
from clicksieve.operators.bots import detect_bots
from clicksieve.operators.clicks import extract_click_observations
from clicksieve.operators.detection import detect_groups
from clicksieve.operators.explanations import explain_verdicts
from clicksieve.operators.requests import filter_current_period
from clicksieve.plans import bots
from clicksieve.plans.ingest import ingest_logs
from clicksieve.plans.upkeep import WatchlistTable
from clicksieve.queries.defaults import LISTING_TIME, SETTINGS, resolve_output_dir
from clicksieve.settings import Settings
from clicksieve.sources.tables import Tables
from clicksieve.storage.publish import publish_table


def detect_bots_end_to_end(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Detect bot accounts in the search log using the focusness and dominant-pattern rules."""
    requests = Tables(spark, data_dir).requests()
    return bots.publish_bots(requests, resolve_output_dir(spark, output), settings)


def report_bots_from_logs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Ingest raw log files and report the evidence for every flagged group."""
    output_dir = resolve_output_dir(spark, output)
    with Tables(spark, data_dir).log_folders() as (history_dir, current_dir):
        requests = ingest_logs(spark, history_dir, current_dir, output_dir).rows
    return bots.report_bots(requests, output_dir, settings)


def screen_users_by_saved_patterns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Save the correlated groups' patterns, and find all current accounts that match one."""
    requests = Tables(spark, data_dir).requests()
    return bots.screen_by_patterns(
        requests, resolve_output_dir(spark, output), settings
    )


def remove_bot_traffic(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write the search log with bot requests filtered out, for ranking and reporting."""
    requests = Tables(spark, data_dir).requests()
    clean_requests = bots.remove_bot_traffic(
        requests, resolve_output_dir(spark, output), settings
    )
    n_clicks = total_clicks().alias("n_clicks")
    return clean_requests.select(
        "user_id", "query_text", "req_time", "ip", "folder", n_clicks
    )


def build_address_blocklist(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write the minimal set of network prefixes that covers bot IPs but no other user's IP."""
    requests = Tables(spark, data_dir).requests()
    prefixes = build_ip_blocklist(requests, detect_bots(requests, settings).bots)
    return publish_table(prefixes, resolve_output_dir(spark, output), "blocklist")


def explain_user_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Explain why each account was or was not classified as a bot, for handling appeals."""
    requests = Tables(spark, data_dir).requests()
    return explain_verdicts(requests, detect_bots(requests, settings), settings)


def displaced_top_results(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Find queries whose most-clicked result changes when bot clicks are excluded."""
    requests = Tables(spark, data_dir).requests()
    observations = extract_click_observations(
        filter_current_period(requests, settings.cutoff)
    )
    return traffic.find_displaced_results(
        observations, detect_bots(requests, settings).bots
    )


def merge_watchlist(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
    listed_at: int = LISTING_TIME,
) -> DataFrame:
    """Upsert the detected memberships into the persistent watchlist table."""
    tables = Tables(spark, data_dir)
    watchlist_table = WatchlistTable(spark, resolve_output_dir(spark, output))
    watchlist_table.start(tables.read("watchlist"))
    members = detect_groups(tables.requests(), settings).members
    watchlist_table.merge(f"{settings.cutoff:.0f}-{listed_at}", members, listed_at)
    return watchlist_table.read()


def sample_members_for_review(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Queue an unbiased sample of each detected group's members for manual review."""
    members = detect_groups(Tables(spark, data_dir).requests(), settings).members
    review_queue = verdicts.sample_members(members)
    return publish_table(
        review_queue, resolve_output_dir(spark, output), "review_queue"
    )


def detection_quality(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Measure each rule's precision and recall against the manual review labels."""
    tables = Tables(spark, data_dir)
    requests = tables.requests()
    labels = verdicts.get_latest_user_labels(tables.read("review_labels"))
    current_requests = filter_current_period(requests, settings.cutoff)
    return verdicts.evaluate_rules(
        detect_bots(requests, settings), labels, current_requests
    )
