"""Query, deduplicate and update the analysts' watchlist of suspicious memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, some, timestamp_seconds, when

from clicksieve.operators import MEMBERSHIP_KEYS

WATCHLIST_SCHEMA = (
    "user_id string, query_text string, url string,"
    " first_listed timestamp, last_listed timestamp, status string"
)


def _filter_valid_listings(watchlist: DataFrame) -> DataFrame:
    return watchlist.filter(col("user_id").isNotNull() & col("query_text").isNotNull())


def listed_members(watchlist: DataFrame) -> DataFrame:
    """Return the distinct memberships from rows with a non-null user and query."""
    return _filter_valid_listings(watchlist).select(*MEMBERSHIP_KEYS).distinct()


def listed_users(watchlist: DataFrame) -> DataFrame:
    """Return the distinct users from rows with a non-null user and query."""
    return _filter_valid_listings(watchlist).select("user_id").distinct()


def deduplicate_watchlist(watchlist: DataFrame) -> DataFrame:
    """Return one row per membership, with the first and last time it was listed."""
    return (
        _filter_valid_listings(watchlist)
        .groupBy("user_id", "query_text", "url")
        .agg(
            F.min("listed_at").alias("first_listed"),
            F.max("listed_at").alias("last_listed"),
        )
        .withColumn("status", lit("kept"))
    )


def upsert_listings(
    watchlist: DataFrame, members: DataFrame, listed_at: float
) -> DataFrame:
    """Upsert ``members`` into the watchlist, marking each row as 'new', 'renewed' or 'kept'.

    ``listed_at`` is the listing time in epoch seconds.
    """
    listed_ts = timestamp_seconds(lit(listed_at))
    updates = members.select(
        *MEMBERSHIP_KEYS,
        listed_ts.alias("first_listed"),
        listed_ts.alias("last_listed"),
    )
    is_incoming = col("status").isNull()
    status = (
        when(every(is_incoming), "new")
        .when(some(is_incoming), "renewed")
        .otherwise("kept")
    )
    return (
        watchlist.unionByName(updates, allowMissingColumns=True)
        .groupBy("user_id", "query_text", "url")
        .agg(
            F.min("first_listed").alias("first_listed"),
            F.max("last_listed").alias("last_listed"),
            status.alias("status"),
        )
    )
