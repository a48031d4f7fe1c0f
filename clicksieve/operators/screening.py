"""Find accounts that run a known bot script by scoring them against saved group patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, log2

from clicksieve.operators import GROUP, MEMBERSHIP_KEYS
from clicksieve.operators.bots import DECIMALS
from clicksieve.operators.fanout import join_member_items
from clicksieve.operators.joins import null_safe_join, semi_join, tiled_join
from clicksieve.storage.scratch import materialize, with_unique_ids


def screen_users(
    patterns: DataFrame, submissions: DataFrame, min_fit: float = 0.6
) -> DataFrame:
    """Return ``(query_text, url, user_id, n_queries, fit)`` for fits above a positive ``min_fit``.

    ``patterns`` is a materialized DataFrame with the ``loading`` of each ``cell_query`` in a
    group's unit vector. The fit is the squared cosine similarity between that vector and the
    user's set of queries.

    The fit is bounded by the sum of the squared loadings of the user's queries, so a matching user
    must have submitted a query from any subset that holds ``1 - min_fit`` of the pattern's squared
    norm. Only users of the rarest such queries are scored (prefix filtering), so a popular query
    that appears in every pattern generates no candidate pairs.

    Patterns and queries are encoded as numeric IDs wherever they are replicated per candidate.
    """
    user_queries = submissions.select(
        "user_id", col("query_text").alias("cell_query")
    ).distinct()
    user_queries = materialize(user_queries)
    groups = with_unique_ids(patterns.select(*GROUP).distinct(), "pattern")
    users_per_query = user_queries.groupBy("cell_query").agg(
        count("*").alias("audience")
    )
    pattern_queries = patterns.select("cell_query").distinct()
    queries = with_unique_ids(
        null_safe_join(users_per_query, pattern_queries, ["cell_query"], "semi"),
        "query",
    )
    patterns = null_safe_join(
        null_safe_join(patterns, groups, GROUP), queries, ["cell_query"]
    )
    patterns = materialize(patterns.select("pattern", "query", "audience", "loading"))
    queries_per_user = user_queries.groupBy("user_id").agg(
        count("*").alias("n_queries")
    )
    user_query_ids = null_safe_join(user_queries, queries, ["cell_query"]).drop(
        "cell_query"
    )
    user_queries = materialize(
        null_safe_join(user_query_ids, queries_per_user, ["user_id"])
    )

    screening_queries = materialize(_select_screening_queries(patterns, min_fit))
    candidates = materialize(
        tiled_join(
            semi_join(user_queries, screening_queries.select("query")),
            screening_queries,
            ["query"],
            "audience",
        )
        .filter(F.pow("total_loading", 2) > min_fit * col("n_queries"))
        .select("pattern", "user_id", "n_queries")
        .distinct()
    )
    candidate_queries = semi_join(
        user_queries.select("user_id", "query"), candidates.select("user_id")
    )
    # Decimal sums are order-independent, so users with the same queries get the same fit.
    dot_product = F.sum(col("loading").cast("decimal(32,17)")).cast("double")
    fit_scores = (
        null_safe_join(
            join_member_items(candidates, candidate_queries),
            patterns,
            ["pattern", "query"],
        )
        .groupBy("pattern", "user_id", "n_queries")
        .agg((F.pow(dot_product, 2) / col("n_queries")).alias("fit"))
        .filter(F.round("fit", DECIMALS) > min_fit)
    )
    return null_safe_join(fit_scores, groups, ["pattern"]).select(
        *MEMBERSHIP_KEYS, "n_queries", "fit"
    )


def _select_screening_queries(patterns: DataFrame, min_fit: float) -> DataFrame:
    """Select queries that cover at least ``1 - min_fit`` of each pattern's squared norm.

    Queries with the fewest users relative to their squared loading are selected first.
    """
    tier = floor(log2("audience") - 2 * log2("loading"))
    tiered_queries = patterns.filter(col("loading") > 0).withColumn("tier", tier)
    tier_totals = tiered_queries.groupBy("pattern", "tier").agg(
        F.sum(F.pow("loading", 2)).alias("mass"), F.sum("loading").alias("sum")
    )
    pattern_window = Window.partitionBy("pattern")
    required_tiers = tier_totals.select(
        "pattern",
        "tier",
        F.sum("sum").over(pattern_window).alias("total_loading"),
        F.sum("mass")
        .over(pattern_window.orderBy(desc("tier")))
        .alias("mass_from_here"),
    ).filter(col("mass_from_here") > min_fit)
    screening_queries = null_safe_join(
        tiered_queries, materialize(required_tiers), ["pattern", "tier"]
    )
    return screening_queries.select("pattern", "query", "audience", "total_loading")
