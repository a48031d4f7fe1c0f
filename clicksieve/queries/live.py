"""Queries that replay the stored log through each streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from clicksieve.queries.defaults import SETTINGS, resolve_output_dir
from clicksieve.settings import Settings
from clicksieve.sources.tables import Tables
from clicksieve.storage.publish import publish_table
from clicksieve.streaming.alerts import (
    IpRateAlerts,
    QuerySurgeAlerts,
    WatchlistHits,
    count_historical_requests,
)
from clicksieve.streaming.ingest import LogIngest, RequestDeduplicator
from clicksieve.streaming.job import StreamJob
from clicksieve.streaming.pairs import PairAlerts
from clicksieve.streaming.replay import replay_lines, replay_requests
from clicksieve.streaming.users import RunningUserStats, UserSessions


def stream_ingest_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw log lines exactly once as they arrive, and return per-file statistics."""
    job = LogIngest(spark, resolve_output_dir(spark, output))
    return replay_lines(job, Tables(spark, data_dir).read("log_lines"))


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate on-time requests and route late rows to a separate output."""
    deduplicated = _replay_search_log(
        RequestDeduplicator(spark, resolve_output_dir(spark, output)), data_dir
    )
    n_results = array_size("results").alias("n_results")
    return deduplicated.select(
        "user_id", "query_text", "req_time", "ip", "ua", n_results
    )


def stream_pair_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Update suspicious pairs incrementally instead of waiting for the end of the period."""
    return _replay_search_log(
        PairAlerts(spark, resolve_output_dir(spark, output), settings), data_dir
    )


def stream_user_stats(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Maintain running statistics for every user, so evidence is ready when one is flagged."""
    job = RunningUserStats(
        spark, resolve_output_dir(spark, output), settings.default_limit
    )
    return _replay_search_log(job, data_dir)


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the log to help identify long, repetitive or no-click sessions."""
    return _replay_search_log(
        UserSessions(spark, resolve_output_dir(spark, output)), data_dir
    )


def stream_query_surges(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Alert when a query's hourly traffic far exceeds its historical rate."""
    output_dir = resolve_output_dir(spark, output)
    history = count_historical_requests(
        Tables(spark, data_dir).requests(), settings.cutoff
    )
    job = QuerySurgeAlerts(
        spark,
        output_dir,
        publish_table(history, output_dir, "history"),
        settings.cutoff,
    )
    return _replay_search_log(job, data_dir)


def stream_ip_rate_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on IP addresses that exceed the request threshold in a ten-minute window."""
    return _replay_search_log(
        IpRateAlerts(spark, resolve_output_dir(spark, output)), data_dir
    )


def stream_watchlist_hits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count watchlisted users' requests and how many match the query they were flagged for."""
    output_dir = resolve_output_dir(spark, output)
    members = publish_table(
        Tables(spark, data_dir).listed_members(), output_dir, "watched"
    )
    return _replay_search_log(WatchlistHits(spark, output_dir, members), data_dir)


def _replay_search_log(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_requests(job, Tables(job.spark, data_dir).read("search_log"))
