"""Compare each query's current click distribution with its historical distribution.

``by`` lists the grouping keys of a histogram: just the query, unless several cutoffs are compared
at once. Totals are aggregated and joined back, so a query may have any number of bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, try_divide, when

from clicksieve.operators.joins import null_safe_join
from clicksieve.settings import Settings

QUERY_KEYS = ("query_text",)


def query_totals(histogram: DataFrame, by: Sequence[str] = QUERY_KEYS) -> DataFrame:
    """Return click totals, bin counts and maximum users per bin for queries with current clicks."""
    totals = histogram.groupBy(*by).agg(
        F.sum("hist_clicks").alias("hist_total"),
        F.sum("cur_clicks").alias("cur_total"),
        count("*").alias("n_bins"),
        count_if(col("hist_clicks") == 0).alias("n_new_bins"),
        F.max("n_users").alias("largest_crowd"),
    )
    return totals.filter(col("cur_total") > 0)


def compute_smoothed_shares(
    histogram: DataFrame,
    totals: DataFrame,
    smoothing: float,
    by: Sequence[str] = QUERY_KEYS,
) -> DataFrame:
    """Compute each bin's share of its query's clicks in both periods, and the change between them.

    A query without history is assumed to be uniform, and a new bin of a known query gets the share
    ``smoothing``. Historical shares are therefore positive but need not sum to 1.
    """
    hist_clicks = col("hist_clicks")
    hist_total = col("hist_total")
    cur_share = try_divide("cur_clicks", "cur_total")
    hist_share = (
        when(hist_total == 0, 1 / col("n_bins"))
        .when(hist_clicks == 0, smoothing)
        .otherwise(hist_clicks / (hist_total * (1 + smoothing * col("n_new_bins"))))
    )
    return null_safe_join(histogram, totals, by).withColumns(
        {
            "cur_share": cur_share,
            "hist_share": hist_share,
            "rel_change": cur_share - hist_share,
            "abs_change": col("cur_clicks") - hist_clicks,
        }
    )


def compute_query_divergence(
    shares: DataFrame, by: Sequence[str] = QUERY_KEYS
) -> DataFrame:
    """Score each query by the shift in its click distribution and the growth in its volume.

    ``kld`` is a Kullback-Leibler divergence over the bins that gained share, plus the logarithm of
    the growth in volume. A query with declining volume can score below 0.
    """
    cur_share = col("cur_share")
    hist_share = col("hist_share")
    divergence = F.sum(
        when(cur_share > hist_share, cur_share * log(cur_share / hist_share)).otherwise(
            0.0
        )
    )
    log_growth = log(col("cur_total") / (1 + col("hist_total")))
    return shares.groupBy(*by, "hist_total", "cur_total", "n_bins").agg(
        (divergence + log_growth).alias("kld")
    )


def find_suspicious_pairs(
    histogram: DataFrame, settings: Settings, by: Sequence[str] = QUERY_KEYS
) -> DataFrame:
    """Return the growing bins of anomalous queries that have more than ``min_users`` users.

    Nearly all queries have no bin above that threshold, and are filtered out before scoring.
    """
    totals = query_totals(histogram, by).filter(
        col("largest_crowd") > settings.min_users
    )
    shares = compute_smoothed_shares(histogram, totals, settings.smoothing, by)
    anomalous_queries = compute_query_divergence(shares, by).filter(
        col("kld") > settings.min_kld
    )
    is_growing = (col("rel_change") > 0) | (col("abs_change") > 0)
    candidate_bins = shares.filter((col("n_users") > settings.min_users) & is_growing)
    return null_safe_join(
        candidate_bins, anomalous_queries.select(*by, "kld"), by
    ).select(*histogram.columns, "kld", "rel_change", "abs_change")
