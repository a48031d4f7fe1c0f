"""Numeric features of each user's search behaviour. None depends on the user ID string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    floor,
    greatest,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from clicksieve.functions.requests import agent, script_flags, total_clicks
from clicksieve.functions.text import ip_network
from clicksieve.functions.times import DAY, HOUR
from clicksieve.operators.joins import null_safe_join
from clicksieve.operators.users import flag_rate_aggs
from clicksieve.storage.scratch import materialize


def build_user_features(requests: DataFrame, default_limit: str) -> DataFrame:
    """Return one row per user with ``user_id``, ``n_requests`` and finite, non-null features."""
    return (
        _activity_features(requests, default_limit)
        .join(_shared_attribute_features(requests), "user_id")
        .fillna(0.0)
    )


def _activity_features(requests: DataFrame, default_limit: str) -> DataFrame:
    """Compute the features that depend only on a user's own requests."""
    clicks = F.col("n_clicks")
    account_age = greatest(F.max("req_time") - F.max("created"), lit(0.0))
    return (
        requests.withColumns(
            {**script_flags(default_limit), "n_clicks": total_clicks()}
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("n_requests"),
            *flag_rate_aggs(),
            log(count("*")).alias("log_requests"),
            avg(F.col("ua").isNull().cast("int")).alias("no_agent_rate"),
            avg((clicks > 0).cast("int")).alias("click_rate"),
            log1p(avg(clicks)).alias("log_clicks_per_request"),
            avg(log1p(greatest("js_events", lit(0)))).alias("log_js_events"),
            log1p(account_age / DAY).alias("log_account_days"),
            F.max("created").isNull().cast("double").alias("no_account"),
        )
    )


def _shared_attribute_features(requests: DataFrame) -> DataFrame:
    """Compute each user's attribute cardinalities (queries, IPs, etc.) and value popularity."""
    attributes = {
        "query": F.col("query_text"),
        "ip": F.col("ip"),
        "network": ip_network("ip"),
        "agent": agent(),
        "signup": floor(F.col("created") / HOUR).cast("string"),
    }
    # The features are aggregate statistics, so long strings can be replaced with 64-bit hashes.
    hashes = (
        when(col.isNotNull(), xxhash64(col)).alias(name)
        for name, col in attributes.items()
    )
    usage_counts = materialize(
        requests.select("user_id", *hashes)
        .unpivot("user_id", list(attributes), "trait", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("user_id", "trait", "value")
        .agg(count("*").alias("uses"))
    )
    popularity = usage_counts.groupBy("trait", "value").agg(
        log(count("*")).alias("log_audience")
    )

    def when_attribute(attribute: str, column: str) -> Column:
        return when(F.col("trait") == attribute, F.col(column))

    top_query_share = F.max(when_attribute("query", "uses")) / F.sum(
        when_attribute("query", "uses")
    )
    return (
        null_safe_join(usage_counts, popularity, ["trait", "value"])
        .groupBy("user_id")
        .agg(
            top_query_share.alias("top_query_share"),
            F.min(when_attribute("query", "log_audience")).alias(
                "log_rarest_query_audience"
            ),
            F.max(when_attribute("query", "log_audience")).alias(
                "log_commonest_query_audience"
            ),
            *(
                log1p(count(when_attribute(name, "uses"))).alias(f"log_{name}_variety")
                for name in attributes
            ),
            *(
                avg(when_attribute(name, "log_audience")).alias(f"log_{name}_audience")
                for name in attributes
            ),
        )
    )
