"""Search log ingestion, validation and storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, struct, transform

from clicksieve.operators import requests
from clicksieve.operators.joins import spread, union_by_name
from clicksieve.plans import ingest, upkeep
from clicksieve.queries.defaults import SETTINGS, resolve_output_dir
from clicksieve.settings import Settings
from clicksieve.sources.log_files import get_rejected_lines
from clicksieve.sources.tables import Tables
from clicksieve.storage.publish import publish_table


def ingest_search_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw historical and current log files into one typed table of requests."""

    def summarize_result(result: Column) -> Column:
        n_clicks = array_size(result.clicks).alias("n_clicks")
        return struct(result.url.alias("url"), n_clicks)

    with Tables(spark, data_dir).log_folders() as (history_dir, current_dir):
        valid_requests = ingest.ingest_logs(
            spark, history_dir, current_dir, resolve_output_dir(spark, output)
        ).rows
    return valid_requests.withColumn(
        "results", transform("results", summarize_result)
    ).select(
        "folder",
        "req_time",
        *(field for field in requests.REQUEST_FIELDS if field != "req_time"),
    )


def quarantine_log_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid log lines with their source location and rejection reason."""
    lines = spread(Tables(spark, data_dir).read("log_lines"), "line_id")
    rejected_lines = get_rejected_lines(lines).select(
        "line_id", "folder", "file_name", "reason", "raw_line"
    )
    return publish_table(
        rejected_lines, resolve_output_dir(spark, output), ingest.QUARANTINE_TABLE
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Separate valid from invalid requests, and count both by folder and status."""
    search_log = Tables(spark, data_dir).read("search_log")
    return requests.count_by_status(
        union_by_name(
            *ingest.validate_log(search_log, resolve_output_dir(spark, output))
        )
    )


def audit_log_delivery(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Count invalid, late, future-dated and misfiled rows by folder and arrival day."""
    return requests.audit_deliveries(
        Tables(spark, data_dir).read("search_log"), settings.cutoff
    )


def encode_request_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the requests with all string identifiers replaced by 64-bit IDs."""
    encoded = requests.encode_keys(Tables(spark, data_dir).requests())
    return publish_table(encoded, resolve_output_dir(spark, output), "encoded_requests")


def compact_search_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Compact the log for long-term storage, deduplicated and partitioned by event date."""
    valid_requests = Tables(spark, data_dir).requests()
    return upkeep.compact_log(
        valid_requests, resolve_output_dir(spark, output), settings.cutoff
    ).select(
        "user_id",
        "query_text",
        "req_time",
        "ip",
        array_size("results").alias("n_results"),
        "day_start",
        "period",
        "first_arrived",
        "n_copies",
    )
