"""Approximate counts with bounded memory, for screening ahead of the exact jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from clicksieve.functions.times import DAY, bucket_start
from clicksieve.operators import GROUP
from clicksieve.operators.joins import flag_users

# HyperLogLog with 2^13 registers: at most 8 kB and a standard error near 1%. The sketch of a small
# set takes a few bytes per user and is practically exact.
SKETCH_PRECISION = 13
# Bins above this fraction of the member threshold pass; the margin far exceeds the sketch's error.
SCREENING_MARGIN = 0.85
# Partial sketches are merged in this many tasks first, so that no task reads all of them.
_MERGE_PARTITIONS = 256


def _user_sketch_agg() -> Column:
    # Hash first: the sketch ignores empty strings, but an empty string is a valid user ID.
    return hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION)


def screen_bins(current_observations: DataFrame, min_users: int) -> DataFrame:
    """Count each bin's clicks, estimate its users, and flag bins that may exceed ``min_users``."""
    return (
        current_observations.groupBy(*GROUP)
        .agg(
            F.sum("n_clicks").alias("cur_clicks"),
            hll_sketch_estimate(_user_sketch_agg()).alias("approx_users"),
        )
        .withColumn(
            "candidate", col("approx_users") > int(SCREENING_MARGIN * min_users)
        )
    )


def build_daily_user_sketches(requests: DataFrame) -> DataFrame:
    """Return the request count and a mergeable user ``sketch`` for each query and day."""
    return requests.groupBy(
        "query_text", bucket_start("req_time", DAY).alias("day_start")
    ).agg(count("*").alias("n_requests"), _user_sketch_agg().alias("sketch"))


def estimate_weekly_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each query's daily and rolling seven-day distinct users from daily sketches."""
    week_window = (
        Window.partitionBy("query_text").orderBy("day_start").rangeBetween(-6 * DAY, 0)
    )
    return daily_sketches.select(
        "query_text",
        "day_start",
        "n_requests",
        hll_sketch_estimate("sketch").alias("day_users"),
        hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
            "week_users"
        ),
    )


def find_heavy_hitters(
    requests: DataFrame,
    features: Sequence[str] = ("query_text", "user_id", "ip", "ua"),
    min_share: float = 0.005,
    slack: float = 0.001,
) -> DataFrame:
    """Find all values in at least ``min_share`` of requests, and none below ``min_share - slack``."""
    if not 0 < slack < min_share <= 1:
        raise ValueError(
            f"need 0 < slack < min_share <= 1, got {slack} and {min_share}"
        )
    # With m counters, a frequent-items sketch's error is below 3 / m of the total: half the slack.
    n_counters = int(6 / slack)
    top_k = int(1 / (min_share - slack)) + 1

    def build_feature_exprs(template: str) -> list[Column]:
        return [expr(template.format(f"`{name}`")).alias(name) for name in features]

    sketches = (
        requests.withColumn("merge_task", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("merge_task")
        .agg(
            count("*").alias("n"),
            *build_feature_exprs(f"approx_top_k_accumulate({{}}, {n_counters})"),
        )
        # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
        .groupBy(lit("all"))
        .agg(
            F.sum("n").alias("total"),
            *build_feature_exprs(f"approx_top_k_combine({{}}, {n_counters})"),
        )
    )
    return (
        sketches.select(
            "total", *build_feature_exprs(f"approx_top_k_estimate({{}}, {top_k})")
        )
        .unpivot("total", list(features), "feature", "top")
        .select(
            "feature", inline("top").alias("feature_value", "approx_requests"), "total"
        )
        .filter(col("feature_value").isNotNull())
        .filter(col("approx_requests") >= (min_share - slack / 2) * col("total"))
    )


def compute_activity_quantiles(
    requests: DataFrame,
    listed_users: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of requests, queries and IPs per user, for listed and other users."""
    user_activity = requests.groupBy("user_id").agg(
        count("*").alias("requests"),
        count_distinct("query_text").alias("queries"),
        count_distinct("ip").alias("ips"),
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles]
    )
    labelled_quantiles = arrays_zip(lit(list(percentiles)), "values")
    return (
        flag_users(user_activity, listed_users, "listed")
        .withColumn("cohort", when(col("listed"), "listed").otherwise("other"))
        .unpivot("cohort", ["requests", "queries", "ips"], "metric", "value")
        .groupBy("cohort", "metric")
        .agg(count("*").alias("n_users"), quantiles.alias("values"))
        .select("*", inline(labelled_quantiles).alias("percentile", "approx_value"))
        .select("cohort", "metric", "percentile", "n_users", "approx_value")
    )
