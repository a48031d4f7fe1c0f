"""Per-user statistics, computed from requests with the flags from ``extract_request_flags``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, greatest, lit, struct, when

# Maps each rate column to the request flag it averages.
RATE_COLUMNS = {"no_js_rate": "no_js", "rss_rate": "has_rss", "limit_rate": "odd_limit"}
# Maps each distinct-value list column to the request column it is collected from.
VALUE_LIST_COLUMNS = {"queries": "query_text", "uas": "ua", "ips": "ip"}


class UserStats(NamedTuple):
    """Long-format statistics from :func:`compute_user_rates` and :func:`extract_user_values`."""

    rates: DataFrame
    values: DataFrame


def flag_rate_aggs() -> list[Column]:
    """Return aggregate expressions for the share of requests with each flag, ignoring nulls."""
    return [
        avg(col(flag_col).cast("int")).alias(rate_col)
        for rate_col, flag_col in RATE_COLUMNS.items()
    ]


def account_created_agg() -> Column:
    """Return an aggregate expression for the latest non-null ``created`` value by request time."""
    timestamped_value = when(col("created").isNotNull(), struct("req_time", "created"))
    return F.max(timestamped_value)["created"]


def compute_user_rates(flagged_requests: DataFrame) -> DataFrame:
    """Compute each user's request count, flag rates, creation time and account age (``tspan``)."""
    last_seen = greatest(F.max("req_time"), lit(0.0))
    return flagged_requests.groupBy("user_id").agg(
        count("*").alias("n_requests"),
        *flag_rate_aggs(),
        account_created_agg().alias("created"),
        (last_seen - account_created_agg()).alias("tspan"),
    )


def extract_user_values(
    flagged_requests: DataFrame, feature_cols: Sequence[str] = ("ip", "ua")
) -> DataFrame:
    """Unpivot features into distinct ``(user_id, feature, value)`` rows, dropping null values."""
    unpivoted = flagged_requests.unpivot(
        "user_id", list(feature_cols), "feature", "value"
    )
    return unpivoted.filter(col("value").isNotNull()).distinct()


def explode_user_values(stats: DataFrame) -> DataFrame:
    """Explode stored IP and user agent arrays into the schema of :func:`extract_user_values`."""
    value_arrays = stats.select(
        "user_id", col("ips").alias("ip"), col("uas").alias("ua")
    )
    value_arrays = value_arrays.unpivot("user_id", ["ip", "ua"], "feature", "values")
    return value_arrays.select("user_id", "feature", explode("values").alias("value"))


def user_stats(flagged_requests: DataFrame) -> UserStats:
    """Compute each user's rates, account age, and distinct queries, user agents and IPs."""
    return UserStats(
        compute_user_rates(flagged_requests),
        extract_user_values(flagged_requests, list(VALUE_LIST_COLUMNS.values())),
    )
