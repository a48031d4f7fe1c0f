"""Fan out users' items, such as queries or addresses, to each of their groups.

A single account, such as the one shared by all cookieless traffic, can cover a large part of the
log. It has millions of items and belongs to most groups, so replicating its items per group would
produce far more rows than the log itself. However, the items that only this account contributes to
a group are interchangeable within it, so they can be aggregated instead of replicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, isnull

from clicksieve.operators.joins import (
    TILE_ROWS,
    null_safe_join,
    union_by_name,
    tiled_join,
)
from clicksieve.operators.ranking import get_max_count, top_n_per_group
from clicksieve.settings import max_task_rows
from clicksieve.storage.scratch import materialize


class FanOutResult(NamedTuple):
    """The items of each group's members, excluding those unique to its ``broadest`` member.

    ``broadest`` holds each group's member with the most items, with ties broken by smallest ID. It
    is empty if every user's fan-out fits in one task, in which case all items are replicated.
    """

    rows: DataFrame
    broadest: DataFrame

    def with_stand_ins(self, items: DataFrame) -> DataFrame:
        """Return ``rows`` plus each broadest member's representative ``items``, where missing."""
        representatives = null_safe_join(self.broadest, items, ["user_id"])
        return self.rows.unionByName(
            null_safe_join(representatives, self.rows, self.rows.columns, "anti")
        )


def join_member_items(members: DataFrame, items: DataFrame) -> DataFrame:
    """Join each membership with all items of its user, salting users that have many items."""
    item_counts = items.groupBy("user_id").agg(count("*").alias("n_items"))
    skewed_users = item_counts.filter(col("n_items") > TILE_ROWS)
    left, right = (
        null_safe_join(side, skewed_users, ["user_id"], "left").fillna({"n_items": 1})
        for side in (items, members)
    )
    joined = tiled_join(left, right, ["user_id"], "n_items")
    return joined.select(*members.columns, *items.drop("user_id").columns)


def fan_out_items(
    members: DataFrame, items: DataFrame, keys: Sequence[str], item_keys: Sequence[str]
) -> FanOutResult:
    """Join ``members`` with materialized ``items``, unique by ``user_id`` and ``item_keys``."""
    members = members.select(*keys, "user_id")
    if _get_max_fan_out(members, items) <= max_task_rows(members.sparkSession):
        return FanOutResult(
            null_safe_join(members, items, ["user_id"]), members.limit(0)
        )
    with_counts = null_safe_join(members, items.groupBy("user_id").count(), ["user_id"])
    broadest = top_n_per_group(
        with_counts, keys, [desc("count"), "user_id"], 1, "place"
    ).drop("count")
    ranked = materialize(
        null_safe_join(with_counts.drop("count"), broadest, members.columns, "left")
    )
    broadest = ranked.filter(col("place") == 1).drop("place")
    replicated = materialize(
        join_member_items(ranked.filter(isnull("place")).drop("place"), items)
    )
    candidate_items = null_safe_join(
        replicated.select(*keys, *item_keys).distinct(), broadest, keys
    )
    return FanOutResult(
        replicated.unionByName(
            null_safe_join(candidate_items, items, ["user_id", *item_keys])
        ),
        broadest,
    )


def _get_max_fan_out(members: DataFrame, items: DataFrame) -> int:
    """Return the maximum, over all users, of group count times item count."""
    sides = members.selectExpr("user_id", "1 AS group"), items.selectExpr(
        "user_id", "1 AS item"
    )
    fan_out = (count("group") * count("item")).alias("n_copies")
    return get_max_count(
        union_by_name(*sides).groupBy("user_id").agg(fan_out), "n_copies"
    )
