"""Find pairs of accounts that repeatedly send the same queries in the same second.

A *slot* is a (query, whole second) pair. A self-join on slot would be quadratic in the number of
users per slot, so exact filters first prune the search space without losing any matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    least,
    lit,
    struct,
)

from clicksieve.operators.joins import null_safe_join, union_by_name, tiled_join
from clicksieve.operators.ranking import top_n_per_group
from clicksieve.storage.scratch import materialize, with_unique_ids

# Users in a slot of up to this size are compared pairwise.
LARGE_SLOT_THRESHOLD = 32


def find_lockstep_pairs(
    requests: DataFrame,
    min_queries: int = 3,
    slot_threshold: int = LARGE_SLOT_THRESHOLD,
) -> DataFrame:
    """Return one row per user pair whose shared slots cover at least ``min_queries`` queries."""
    if min_queries < 2:
        raise ValueError(
            "a single shared query is no lockstep: min_queries must be at least 2"
        )
    visits = _find_shared_visits(requests, min_queries)
    candidates = _generate_candidate_pairs(visits, min_queries, slot_threshold)

    # Verify each pair by looking up the less active user's slots among the other user's visits.
    probe_visits = visits.select(
        col("user_id").alias("quieter"), "slot", "query_text", "second"
    )
    probe_visits = null_safe_join(candidates, probe_visits, ["quieter"])
    lookup_visits = visits.select(col("user_id").alias("busier"), "slot")
    return (
        null_safe_join(probe_visits, lookup_visits, ["busier", "slot"], "semi")
        .groupBy(
            least("quieter", "busier").alias("user_a"),
            greatest("quieter", "busier").alias("user_b"),
        )
        .agg(
            count("*").alias("n_slots"),
            count_distinct("query_text").alias("n_queries"),
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
        )
        .filter(col("n_queries") >= min_queries)
    )


def _find_shared_visits(requests: DataFrame, min_queries: int) -> DataFrame:
    """Return visits to multi-user slots, for users with at least ``min_queries`` such queries."""
    slot_keys = ["query_text", "second"]
    visits = requests.select("user_id", "query_text", floor("req_time").alias("second"))
    visits = materialize(visits.distinct())
    slots = visits.groupBy(*slot_keys).agg(count("*").alias("n_visitors"))
    visits = null_safe_join(
        visits, with_unique_ids(slots.filter(col("n_visitors") > 1), "slot"), slot_keys
    )
    users = visits.groupBy("user_id").agg(
        count("*").alias("n_visits"), count_distinct("query_text").alias("n_queries")
    )
    users = users.filter(col("n_queries") >= min_queries).drop("n_queries")
    return materialize(null_safe_join(visits, users, ["user_id"]))


def _generate_candidate_pairs(
    visits: DataFrame, min_queries: int, slot_threshold: int
) -> DataFrame:
    """Return a superset of the lockstep pairs as ``(quieter, busier)`` users.

    This is prefix filtering. With queries ranked by descending maximum slot size, a pair's last
    shared query is in neither user's top ``min_queries - 1``. So only the remaining visits, the
    anchors, need to be joined. Where a slot has more than ``slot_threshold`` anchors, a second slot
    is added to the blocking key; a user with at least as many visits as the slot has anchors is
    compared with all of them directly instead.
    """
    max_slot_sizes = visits.groupBy("query_text").agg(
        F.max("n_visitors").alias("crowding")
    )
    user_queries = null_safe_join(
        visits.select("user_id", "query_text").distinct(),
        max_slot_sizes,
        ["query_text"],
    )
    order_by = [desc("crowding"), "query_text"]
    top_queries = top_n_per_group(
        user_queries, ["user_id"], order_by, min_queries - 1, "place"
    )
    visits = materialize(
        null_safe_join(visits, top_queries, ["user_id", "query_text"], "left")
        .select("user_id", "n_visits", "query_text", "slot", "place")
        .fillna({"place": min_queries})
    )
    anchors = _filter_shared_blocks(
        visits.filter(col("place") == min_queries), ["slot"]
    )
    is_small_block = col("block_size") <= greatest(lit(slot_threshold), "n_visits")
    pairs = _pair_within_blocks(anchors.filter(is_small_block), anchors, ["slot"])
    if anchors.filter(~is_small_block).isEmpty():
        return pairs.distinct()

    secondary_visits = visits.filter(col("place") >= min_queries - 1).select(
        "user_id", "query_text", "slot"
    )
    slot_pairs = (
        null_safe_join(
            anchors.filter(~is_small_block),
            secondary_visits.toDF("user_id", "query_2", "slot_2"),
            ["user_id"],
        )
        .filter(col("query_text") != col("query_2"))
        .select("user_id", "n_visits", "slot", "slot_2")
    )
    slot_pairs = _filter_shared_blocks(materialize(slot_pairs), ["slot", "slot_2"])
    return union_by_name(
        pairs, _pair_within_blocks(slot_pairs, slot_pairs, ["slot", "slot_2"])
    ).distinct()


def _filter_shared_blocks(df: DataFrame, block_keys: list[str]) -> DataFrame:
    block_sizes = df.groupBy(*block_keys).agg(count("*").alias("block_size"))
    return null_safe_join(df, block_sizes.filter(col("block_size") > 1), block_keys)


def _pair_within_blocks(
    left_visits: DataFrame, right_visits: DataFrame, block_keys: list[str]
) -> DataFrame:
    user_sort_key = struct("n_visits", "user_id")
    left = left_visits.select(*block_keys, "block_size", user_sort_key.alias("one"))
    right = right_visits.select(*block_keys, "block_size", user_sort_key.alias("other"))
    return (
        tiled_join(left, right, block_keys, "block_size")
        .filter(col("one") != col("other"))
        .select(
            least("one", "other")["user_id"].alias("quieter"),
            greatest("one", "other")["user_id"].alias("busier"),
        )
    )
