"""Exact set similarity join to find unlisted accounts whose queries resemble a listed user's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    least,
    lit,
    min_by,
    some,
    struct,
)

from clicksieve.operators.joins import (
    flag_users,
    null_safe_join,
    union_by_name,
    tiled_join,
)
from clicksieve.operators.ranking import get_max_count, rank_rows, top_n_per_group
from clicksieve.operators.sets import compute_set_signatures
from clicksieve.storage.scratch import materialize

_SET_KEYS = ["signature", "set_size"]
_LISTED_COLUMN_ALIASES = {
    "user_id": "listed_user",
    "set_size": "listed_size",
    "remaining": "listed_remaining",
    "parities": "listed_parities",
}


def find_lookalike_users(
    requests: DataFrame,
    listed_users: DataFrame,
    min_jaccard: float = 0.6,
    min_queries: int = 3,
) -> DataFrame:
    """Match each unlisted user to one listed user with query similarity >= ``min_jaccard``.

    Three passes of increasing cost each process only the users still unmatched: identical sets, one
    likely candidate per rare query, and all remaining candidates. The first two resolve the members
    of a botnet, which would otherwise all be compared pairwise.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, got {min_jaccard}"
        )
    user_queries = materialize(requests.select("user_id", "query_text").distinct())
    users = compute_set_signatures(user_queries, "query_text").filter(
        col("set_size") >= min_queries
    )
    users = materialize(flag_users(users, listed_users, "listed"))
    # Deduplicate to one representative user per query set, preferring a listed user.
    query_sets = materialize(
        users.groupBy(*_SET_KEYS, "parities").agg(
            min_by("user_id", struct(~col("listed"), "user_id")).alias("user_id"),
            some("listed").alias("listed"),
        )
    )
    exact_matches = query_sets.filter("listed").select(
        "user_id", col("user_id").alias("listed_user"), lit(1.0).alias("jaccard")
    )
    matches = union_by_name(
        exact_matches,
        _match_similar_sets(user_queries, query_sets.drop("signature"), min_jaccard),
    )
    matches = null_safe_join(query_sets, matches, ["user_id"]).select(
        *_SET_KEYS, "listed_user", "jaccard"
    )
    lookalikes = null_safe_join(users.filter(~col("listed")), matches, _SET_KEYS)
    return lookalikes.select("user_id", "listed_user", "jaccard")


def _match_similar_sets(
    user_queries: DataFrame, query_sets: DataFrame, min_jaccard: float
) -> DataFrame:
    prefix_queries = _select_prefix_queries(user_queries, query_sets, min_jaccard)
    unlisted = prefix_queries.filter(~col("listed")).drop("listed")
    listed = (
        prefix_queries.filter("listed")
        .drop("listed")
        .withColumnsRenamed(_LISTED_COLUMN_ALIASES)
    )

    order_by = [desc("listed_remaining"), "listed_user"]
    top_candidates = top_n_per_group(
        listed, ["query_text", "listed_size"], order_by, 1, "place"
    )
    matched = materialize(
        _find_best_match(unlisted, top_candidates, user_queries, min_jaccard)
    )
    unmatched = null_safe_join(unlisted, matched.select("user_id"), ["user_id"], "anti")
    return union_by_name(
        matched, _find_best_match(unmatched, listed, user_queries, min_jaccard)
    )


def _select_prefix_queries(
    user_queries: DataFrame, query_sets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Select the queries of each set that could be the rarest one it shares with a similar set.

    This is prefix filtering (Xiao et al., 2008). ``remaining`` counts the set's queries from this
    one onward in ascending order of popularity, which is an upper bound on the two sets' overlap.
    """
    popularity = user_queries.groupBy("query_text").agg(count("*").alias("popularity"))
    shared_queries = null_safe_join(
        user_queries, popularity.filter(col("popularity") > 1), ["query_text"]
    )
    set_items = null_safe_join(shared_queries, query_sets, ["user_id"])
    order_by = [desc("popularity"), "query_text"]
    max_set_size = get_max_count(query_sets, "set_size")
    ranked = rank_rows(
        set_items, ["user_id"], order_by, "remaining", max_set_size
    ).drop("popularity")
    return materialize(ranked.filter(col("remaining") / col("set_size") >= min_jaccard))


def _find_best_match(
    unlisted: DataFrame, listed: DataFrame, user_queries: DataFrame, min_jaccard: float
) -> DataFrame:
    """Score pairs that share a prefix query and pass the overlap bound; keep the best per user."""
    total_size = col("set_size") + col("listed_size")

    def jaccard(overlap: Column) -> Column:
        return overlap / (total_size - overlap)

    min_symmetric_diff = bit_count(col("parities").bitwiseXOR(col("listed_parities")))
    max_overlap = least(
        "remaining", "listed_remaining", (total_size - min_symmetric_diff) / 2
    )
    pair_keys = ["user_id", "set_size", "listed_user", "listed_size"]
    unlisted_counts = unlisted.groupBy("query_text").agg(count("*").alias("n_seekers"))
    sides = (
        null_safe_join(side, unlisted_counts, ["query_text"])
        for side in (unlisted, listed)
    )
    candidates = (
        tiled_join(*sides, ["query_text"], "n_seekers")
        .filter(jaccard(max_overlap) >= min_jaccard)
        .select(*pair_keys)
        .distinct()
    )
    unlisted_queries = null_safe_join(candidates, user_queries, ["user_id"])
    listed_queries = user_queries.withColumnsRenamed(_LISTED_COLUMN_ALIASES)
    scored_pairs = (
        null_safe_join(
            unlisted_queries, listed_queries, ["listed_user", "query_text"], "semi"
        )
        .groupBy(*pair_keys)
        .agg(jaccard(count("*")).alias("jaccard"))
        .filter(col("jaccard") >= min_jaccard)
    )
    best_matches = top_n_per_group(
        scored_pairs, ["user_id"], [desc("jaccard"), "listed_user"], 1, "place"
    )
    return best_matches.select("user_id", "listed_user", "jaccard")
