"""Frequent itemset mining over users' queries, to find the scripts that botnets run.

Itemsets grow one query at a time, up to a maximum size. Spark's FP-growth has no such limit, and
would enumerate all 2^40 subsets of a script with 40 queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_count,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    posexplode,
    sort_array,
)

from clicksieve.operators.joins import null_safe_join, union_by_name, tiled_join
from clicksieve.operators.sets import deduplicate_sets
from clicksieve.storage.scratch import materialize, with_unique_ids

# Usable bits in a positive bigint bitmask; each of the largest baskets takes one.
_MASK_BITS = 63


def find_frequent_query_sets(
    requests: DataFrame, min_users: int, max_size: int = 4
) -> DataFrame:
    """Find all sets of 2 to ``max_size`` queries sent in full by more than ``min_users`` users.

    ``cohesion`` is the set's user count divided by that of its most popular query.
    """
    if max_size < 2:
        raise ValueError(f"max_size must be at least 2, got {max_size}")
    user_queries = materialize(requests.select("user_id", "query_text").distinct())
    queries = user_queries.groupBy("query_text").agg(count("*").alias("audience"))
    queries = with_unique_ids(queries.filter(col("audience") > min_users), "item")
    baskets = null_safe_join(user_queries, queries, ["query_text"]).select(
        "user_id", "item"
    )

    basket_itemsets = _build_singleton_itemsets(baskets, min(min_users, _MASK_BITS))
    levels = []
    for size in range(2, max_size + 1):
        prefix_cols = [f"item_{position}" for position in range(size - 1)]
        candidates = _extend_itemsets(materialize(basket_itemsets), prefix_cols)
        n_users = (F.sum("weight") + bit_count("giants")).alias("n_users")
        support_counts = candidates.groupBy(*prefix_cols, "item", "giants").agg(n_users)
        frequent = materialize(support_counts.filter(col("n_users") > min_users))
        levels.append(
            frequent.select(array(*prefix_cols, "item").alias("items"), "n_users")
        )
        basket_itemsets = null_safe_join(
            candidates, frequent, [*prefix_cols, "item"], "semi"
        )

    return (
        null_safe_join(
            union_by_name(*levels).withColumn("item", explode("items")),
            queries,
            ["item"],
        )
        .groupBy("items", "n_users")
        .agg(
            sort_array(collect_list("query_text")).alias("queries"),
            (col("n_users") / F.max("audience")).alias("cohesion"),
        )
        .select(
            "queries", array_size("queries").alias("set_size"), "n_users", "cohesion"
        )
    )


def _build_singleton_itemsets(baskets: DataFrame, n_largest: int) -> DataFrame:
    """Return the items of regular baskets, each with a bitmask of the largest baskets holding it.

    Combining the items of the ``n_largest`` baskets would cost more than all the rest. They are too
    few to make an itemset frequent on their own, so every frequent itemset also occurs in a regular
    basket, and the bitmask then adds their exact contribution to its support.
    """
    basket_sizes = baskets.groupBy("user_id").count().orderBy(desc("count"), "user_id")
    largest_baskets = materialize(
        basket_sizes.limit(n_largest)
        .agg(collect_list("user_id").alias("users"))
        .select(posexplode("users").alias("bit", "user_id"))
    )
    masks = (
        null_safe_join(baskets, largest_baskets, ["user_id"])
        .groupBy("item")
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("giants"))
    )
    regular_baskets = deduplicate_sets(
        null_safe_join(baskets, largest_baskets, ["user_id"], "anti"), "item"
    )
    return null_safe_join(regular_baskets, masks, ["item"], "left").fillna(
        {"giants": 0}
    )


def _extend_itemsets(basket_itemsets: DataFrame, prefix_cols: list[str]) -> DataFrame:
    """Within each basket, merge pairs of frequent itemsets differing only in the last ``item``."""
    *shared_cols, last_col = prefix_cols
    left = basket_itemsets.withColumnsRenamed(
        {"item": last_col, "giants": "left_giants"}
    )
    return (
        tiled_join(
            left, basket_itemsets.drop("weight"), ["user_id", *shared_cols], "set_size"
        )
        .filter(col(last_col) < col("item"))
        .withColumn("giants", col("giants").bitwiseAND(col("left_giants")))
        .drop("left_giants", "tile")
    )
