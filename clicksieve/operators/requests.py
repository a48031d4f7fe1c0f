"""Filter, validate and deduplicate search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when, xxhash64

from clicksieve.functions import requests as request
from clicksieve.functions.hashing import text_id, text_ids
from clicksieve.functions.times import DAY, bucket_start, utc_date
from clicksieve.operators.joins import semi_join, split_by_bloom_filter
from clicksieve.storage.scratch import materialize

# Deduplication key: the fields that identify a request, excluding delivery metadata.
REQUEST_FIELDS = (
    "query_text",
    "req_time",
    "user_id",
    "created",
    "results",
    "ip",
    "ua",
    "rss",
    "page_limit",
    "js_events",
)


def filter_valid_requests(request_log: DataFrame) -> DataFrame:
    """Keep rows that have a finite timestamp, a query, a user and a well-formed result page."""
    return request_log.filter(request.is_valid())


def add_validation_status(request_log: DataFrame) -> DataFrame:
    """Add ``status``: 'valid', or the first reason the row fails validation."""
    return request_log.withColumn("status", request.request_status())


def count_by_status(requests_with_status: DataFrame) -> DataFrame:
    """Count rows and distinct users for each folder and status."""
    return requests_with_status.groupBy("folder", "status").agg(
        count("*").alias("n_requests"), count_distinct("user_id").alias("n_users")
    )


def filter_current_period(requests: DataFrame, cutoff: float) -> DataFrame:
    """Keep requests at or after the cutoff, regardless of folder."""
    return requests.filter(request.is_current(cutoff))


def extract_request_flags(requests: DataFrame, default_limit: str) -> DataFrame:
    """Select each request's user, query, timestamps, IP, user agent and scripted-traffic flags."""
    flags = request.script_flags(default_limit)
    return requests.select(
        "user_id",
        "query_text",
        "req_time",
        "created",
        "ip",
        request.agent().alias("ua"),
        *(flag.alias(name) for name, flag in flags.items()),
    )


def suspect_requests(
    requests: DataFrame, suspects: DataFrame, default_limit: str
) -> DataFrame:
    """Return the current folder's requests from users in ``suspects``, with request flags."""
    flagged_requests = extract_request_flags(
        requests.filter(request.in_current_folder()), default_limit
    )
    return semi_join(flagged_requests, suspects.select("user_id"))


def audit_deliveries(request_log: DataFrame, cutoff: float) -> DataFrame:
    """Count invalid, late, early and misfiled rows for each folder and arrival day."""
    is_valid = col("valid")
    delay = when(is_valid, request.delivery_delay())
    is_misfiled = is_valid & (request.in_current_folder() != request.is_current(cutoff))
    return (
        request_log.withColumn("valid", request.is_valid())
        .groupBy("folder", utc_date("arrived").alias("arrival_day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_valid).alias("n_invalid"),
            count_if(delay > request.MAX_DELAY).alias("n_late"),
            count_if(delay < 0).alias("n_ahead"),
            count_if(is_misfiled).alias("n_misfiled"),
            F.max(delay).alias("max_delay"),
        )
    )


def deduplicate_requests(requests: DataFrame, cutoff: float) -> DataFrame:
    """Deduplicate redelivered requests and derive their day and period from the event time.

    Duplicates have the same hash, so only rows whose hash repeats are shuffled and compared field
    by field. ``requests`` is read several times, so pass a materialized DataFrame.
    """
    hashed = requests.select(
        *REQUEST_FIELDS, "arrived", xxhash64(*REQUEST_FIELDS).alias("hash")
    )
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    possible_duplicates, unique_requests = split_by_bloom_filter(
        hashed, duplicate_hashes
    )
    deduplicated = possible_duplicates.groupBy(*REQUEST_FIELDS).agg(
        F.min("arrived").alias("first_arrived"), count("*").alias("n_copies")
    )
    unique_requests = unique_requests.selectExpr(
        *REQUEST_FIELDS, "arrived AS first_arrived", "1L AS n_copies"
    )
    period = when(request.is_current(cutoff), request.CURRENT).otherwise(
        request.HISTORY
    )
    return deduplicated.unionByName(unique_requests).withColumns(
        {"period": period, "day_start": bucket_start("req_time", DAY)}
    )


def encode_keys(requests: DataFrame) -> DataFrame:
    """Replace each request's string identifiers with 64-bit IDs."""
    return requests.select(
        "folder",
        "req_time",
        text_id("user_id").alias("uid"),
        text_id("query_text").alias("query_id"),
        text_id("ip").alias("ip_id"),
        text_id(request.agent()).alias("ua_id"),
        text_ids(request.clicked_entries()["url"]).alias("clicked_url_ids"),
    )
