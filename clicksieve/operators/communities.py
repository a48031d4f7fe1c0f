"""Detect user-query communities to find botnets that spread their traffic over many queries."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log2,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from clicksieve.operators.joins import null_safe_join
from clicksieve.storage.scratch import IterationCheckpointer, materialize


@dataclass(frozen=True)
class BotCommunityRule:
    """Thresholds for flagging a community as a likely botnet.

    A community with at least ``min_users`` users is flagged if almost all of their queries are
    internal to it, or if most are and they average several internal queries each. Both patterns
    are rare among human users.
    """

    min_users: int = 20
    closed_cohesion: float = 0.97
    script_cohesion: float = 0.6
    script_queries_per_user: float = 2.5

    def holds(self) -> Column:
        """Return a predicate for the rows of :func:`detect_user_communities` that meet the rule."""
        is_closed = col("cohesion") >= self.closed_cohesion
        is_scripted = col("queries_per_user") >= self.script_queries_per_user
        is_scripted &= col("cohesion") >= self.script_cohesion
        return (col("n_users") >= self.min_users) & (is_closed | is_scripted)


DEFAULT_COMMUNITY_RULE = BotCommunityRule()
_RULE_GRID = ((5, 20, 50), (0.9, 0.97, 1.0), (0.4, 0.6, 0.8), (2.0, 2.5, 3.5))


def tune_community_rule(communities: DataFrame, labels: DataFrame) -> BotCommunityRule:
    """Grid-search the most accurate rule on ``(user_id, is_bot)`` labels; ties go to the strictest."""
    rules = list(starmap(BotCommunityRule, product(*_RULE_GRID)))
    correct_aggs = (count_if(rule.holds() == col("is_bot")) for rule in rules)
    correct_counts = communities.join(labels, "user_id").agg(*correct_aggs).first()
    return rules[max(range(len(rules)), key=lambda i: (correct_counts[i], i))]


def detect_user_communities(
    requests: DataFrame,
    rule: BotCommunityRule = DEFAULT_COMMUNITY_RULE,
    max_steps: int = 1000,
) -> DataFrame:
    """Return one row per user with their community's ID (its minimum ``user_id``) and statistics.

    Runs label propagation on the bipartite user-query graph. Queries with more users are weighted
    less, so a botnet stays in one community even if it also sends popular queries as camouflage.

    ``cohesion`` is the fraction of the members' distinct queries that belong to their community.
    Propagation runs until no label changes; the job fails if that takes more than ``max_steps``.
    """
    edges = requests.select("user_id", "query_text").distinct()
    query_degrees = edges.groupBy("query_text").agg(count("*").alias("audience"))
    edges = materialize(null_safe_join(edges, query_degrees, ["query_text"]))
    user_labels, query_labels = _propagate_labels(
        edges.filter(col("audience") > 1), max_steps
    )

    # A user with no shared queries forms a singleton community. Single-user queries belong to none.
    label = coalesce("label", xxhash64(lit("alone"), "user_id"))
    labelled_edges = null_safe_join(edges, user_labels, ["user_id"], "left").withColumn(
        "label", label
    )
    labelled_edges = null_safe_join(
        labelled_edges,
        query_labels.toDF("query_text", "query_label"),
        ["query_text"],
        "left",
    )
    is_internal = col("query_label").eqNullSafe(col("label")).alias("inside")
    labelled_edges = materialize(
        labelled_edges.select("user_id", "query_text", "label", is_internal)
    )

    members = labelled_edges.select("user_id", "label").distinct()
    community_stats = _summarise_communities(labelled_edges).withColumn(
        "crew_like", rule.holds()
    )
    return null_safe_join(members, community_stats, ["label"]).drop("label")


def _propagate_labels(edges: DataFrame, max_steps: int) -> tuple[DataFrame, DataFrame]:
    """Run label propagation, alternating user and query updates to prevent oscillation."""
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges = edges.withColumn("weight", 1 / log2("audience"))
    query_labels = edges.select(
        "query_text", xxhash64("query_text").alias("label")
    ).distinct()
    checksum = None
    for _ in range(max_steps):
        user_labels = _vote_on_labels(edges, query_labels, "query_text", "user_id")
        query_labels = checkpointer.advance(
            _vote_on_labels(edges, user_labels, "user_id", "query_text")
        )
        prev_checksum = checksum
        checksum = query_labels.agg(bit_xor(xxhash64(*query_labels.columns))).first()
        if checksum == prev_checksum:
            return (
                _vote_on_labels(edges, query_labels, "query_text", "user_id"),
                query_labels,
            )
    raise RuntimeError(f"the communities did not settle in {max_steps} steps")


def _vote_on_labels(
    edges: DataFrame, labels: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    # Integer sums are exact, so ties do not depend on row order.
    votes = F.sum(ceil(col("weight") * 1_000_000)).alias("votes")
    return (
        null_safe_join(edges, labels, [src_col])
        .groupBy(dst_col, "label")
        .agg(votes)
        .groupBy(dst_col)
        .agg(max_by("label", struct("votes", "label")).alias("label"))
    )


def _summarise_communities(labelled_edges: DataFrame) -> DataFrame:
    user_stats = labelled_edges.groupBy("label").agg(
        F.min("user_id").alias("community_id"),
        count_distinct("user_id").alias("n_users"),
        (count_if("inside") / count("*")).alias("cohesion"),
        (count_if("inside") / count_distinct("user_id")).alias("queries_per_user"),
    )
    query_stats = (
        labelled_edges.filter("inside")
        .groupBy("label", "query_text")
        .count()
        .groupBy("label")
        .agg(
            count("*").alias("n_queries"),
            min_by("query_text", struct(-col("count"), "query_text")).alias(
                "top_query"
            ),
        )
    )
    return user_stats.join(query_stats, "label", "left").fillna({"n_queries": 0})
