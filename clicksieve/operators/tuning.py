"""Detection tuning: backtesting, threshold sweeps and query normalisation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from clicksieve.functions.numbers import sum_if
from clicksieve.functions.text import fold_query
from clicksieve.functions.times import DAY
from clicksieve.operators import GROUP
from clicksieve.operators.clicks import extract_click_observations, aggregate_clicks
from clicksieve.operators.detection import detect_groups
from clicksieve.operators.divergence import find_suspicious_pairs
from clicksieve.operators.joins import null_safe_join, union_by_name
from clicksieve.operators.matrices import count_queries_for_users
from clicksieve.settings import Settings
from clicksieve.storage.scratch import materialize


def backtest(
    requests: DataFrame, settings: Settings, history_days: int = 7
) -> DataFrame:
    """Find each day's suspicious pairs, using the preceding ``history_days`` as the baseline.

    Days are counted from ``settings.cutoff``. The log is aggregated into daily bins once, and
    history is joined only for days on which a query has a bin exceeding ``settings.min_users``.
    """
    daily_counts = materialize(
        extract_click_observations(requests)
        .groupBy(*GROUP, floor((col("req_time") - settings.cutoff) / DAY).alias("day"))
        .agg(
            F.sum("n_clicks").alias("n_clicks"),
            count_distinct("user_id").alias("n_users"),
        )
    )
    candidates = daily_counts.filter(col("n_users") > settings.min_users)
    candidates = candidates.select("query_text", col("day").alias("trial")).distinct()
    window_days = explode(sequence(col("trial") - history_days, "trial"))
    is_test_day = col("day") == col("trial")
    histograms = materialize(
        null_safe_join(
            daily_counts,
            candidates.withColumn("day", window_days),
            ["query_text", "day"],
        )
        .groupBy((col("trial") * DAY + settings.cutoff).alias("cutoff"), *GROUP)
        .agg(
            sum_if(~is_test_day, "n_clicks").alias("hist_clicks"),
            sum_if(is_test_day, "n_clicks").alias("cur_clicks"),
            sum_if(is_test_day, "n_users").alias("n_users"),
        )
    )
    pairs = find_suspicious_pairs(histograms, settings, by=("cutoff", "query_text"))
    return pairs.select("cutoff", *GROUP, "kld", "n_users", "hist_clicks", "cur_clicks")


def sweep_thresholds(
    requests: DataFrame,
    settings: Settings,
    min_klds: Sequence[float],
    min_users: Sequence[int],
) -> DataFrame:
    """Count the groups and users flagged by each combination of thresholds.

    Detection runs once at the lowest thresholds, and its results are filtered per combination.
    """
    loosest_settings = replace(
        settings, min_kld=min(min_klds), min_users=min(min_users)
    )
    members = detect_groups(requests, loosest_settings).members
    threshold_cols = ["min_kld", "min_users"]
    grid = array(
        *(
            struct(lit(float(kld)).alias("min_kld"), lit(n_users).alias("min_users"))
            for kld, n_users in sorted(set(product(min_klds, min_users)))
        )
    )

    def apply_threshold_grid(df: DataFrame) -> DataFrame:
        exceeds_thresholds = (col("kld") > col("min_kld")) & (
            col("n_users") > col("min_users")
        )
        return df.select("*", inline(grid)).filter(exceeds_thresholds)

    groups = apply_threshold_grid(
        _compute_group_focusness(requests, members, settings)
    ).select(
        *threshold_cols,
        lit(1).alias("n_groups"),
        col("n_users").alias("n_memberships"),
        (col("focusness") > settings.min_focusness).cast("int").alias("n_focused"),
    )
    users = (
        apply_threshold_grid(members)
        .select(*threshold_cols, "user_id", lit(1).alias("n_users"))
        .distinct()
    )
    grid_df = requests.sparkSession.range(1, numPartitions=1).select(inline(grid))
    count_cols = ["n_groups", "n_memberships", "n_users", "n_focused"]
    by_thresholds = union_by_name(grid_df, groups, users).groupBy(*threshold_cols)
    return by_thresholds.agg(*(F.sum(name).alias(name) for name in count_cols)).fillna(
        0, count_cols
    )


def find_normalised_query_pairs(requests: DataFrame, settings: Settings) -> DataFrame:
    """Find suspicious pairs after grouping query variants by their normalised text."""
    click_counts = aggregate_clicks(
        extract_click_observations(requests), settings.cutoff
    )
    is_current = col("user_id").isNotNull()
    histogram = materialize(
        click_counts.withColumn("folded_query", fold_query("query_text"))
        .groupBy("folded_query", "url")
        .agg(
            sum_if(~is_current, "n_clicks").alias("hist_clicks"),
            sum_if(is_current, "n_clicks").alias("cur_clicks"),
            count_distinct("user_id").alias("n_users"),
            count_distinct(when(is_current, col("query_text"))).alias("n_spellings"),
        )
    )
    pairs = find_suspicious_pairs(histogram, settings, by=["folded_query"])
    return pairs.select(
        "folded_query", "url", "kld", "n_users", "cur_clicks", "n_spellings"
    )


def _compute_group_focusness(
    requests: DataFrame, members: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each group's focusness from per-user totals.

    Low thresholds produce too many groups to build a matrix for each.
    """
    user_totals = (
        count_queries_for_users(requests, members, settings)
        .groupBy("user_id")
        .agg(F.sum("submits").alias("submits"), (count("*") == 1).alias("one_query"))
    )
    return (
        null_safe_join(members, user_totals, ["user_id"], "left")
        .groupBy(*GROUP, "kld", "n_users")
        .agg(
            (sum_if(col("one_query"), "submits") / F.sum("submits")).alias("focusness")
        )
    )
