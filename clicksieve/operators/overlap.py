"""Member overlap between groups: one botnet usually promotes several queries, week after week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from clicksieve.operators import GROUP, MEMBERSHIP_KEYS
from clicksieve.operators.detection import DetectionResult
from clicksieve.operators.fanout import fan_out_items
from clicksieve.operators.graph import find_connected_components
from clicksieve.operators.joins import (
    flag_users,
    null_safe_join,
    union_by_name,
    tiled_join,
)
from clicksieve.operators.matrices import count_group_members
from clicksieve.operators.ranking import top_n_per_group
from clicksieve.operators.sets import deduplicate_sets
from clicksieve.storage.scratch import materialize, with_unique_ids

# A user in more groups than this is a hub, e.g. the user ID shared by all cookieless traffic.
HUB_GROUP_THRESHOLD = 32


def compute_group_overlap(detection: DetectionResult) -> DataFrame:
    """Return overlap metrics for each pair of groups with a shared member; ``a`` sorts first."""
    groups = _assign_group_ids(detection)
    memberships = _build_weighted_memberships(detection, groups)
    overlaps = _count_shared_members(memberships, memberships)
    for side in ("smaller", "larger"):
        group_details = groups.select(
            col("group").alias(side), struct(*GROUP, "n_users")
        )
        overlaps = null_safe_join(
            overlaps, group_details.toDF(side, f"{side}_group"), [side]
        )
    a = least("smaller_group", "larger_group")
    b = greatest("smaller_group", "larger_group")
    return overlaps.select(
        a["query_text"].alias("query_a"),
        a["url"].alias("url_a"),
        b["query_text"].alias("query_b"),
        b["url"].alias("url_b"),
        a["n_users"].alias("users_a"),
        b["n_users"].alias("users_b"),
        "n_shared",
        _jaccard_similarity(a["n_users"], b["n_users"]).alias("jaccard"),
        (col("n_shared") / col("smaller_size")).alias("containment"),
    )


def find_botnets(
    detection: DetectionResult,
    overlap_divisor: int = 10,
    hub_threshold: int = HUB_GROUP_THRESHOLD,
) -> DataFrame:
    """Cluster linked groups into botnets, each identified by its first group in sort order.

    Two groups are linked if they share at least ``1 / overlap_divisor`` of the smaller group's
    members.
    """
    groups = _assign_group_ids(detection)
    links = find_spanning_links(
        _build_weighted_memberships(detection, groups), overlap_divisor, hub_threshold
    )
    components = find_connected_components(links).withColumnRenamed("node", "group")
    groups = materialize(
        null_safe_join(groups, components, ["group"], "left").select(
            *GROUP, coalesce("component", "group").alias("botnet")
        )
    )
    roots = groups.groupBy("botnet").agg(
        F.min(struct(*GROUP)).alias("root"), count("*").alias("n_groups")
    )
    user_counts = (
        null_safe_join(detection.members.select(*MEMBERSHIP_KEYS), groups, GROUP)
        .groupBy("botnet")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    return null_safe_join(groups, roots.join(user_counts, "botnet"), ["botnet"]).select(
        *GROUP,
        col("root.query_text").alias("root_query"),
        col("root.url").alias("root_url"),
        "n_groups",
        "n_users",
    )


def find_spanning_links(
    memberships: DataFrame,
    overlap_divisor: int,
    hub_threshold: int = HUB_GROUP_THRESHOLD,
) -> DataFrame:
    """Return a subset of the ``(a, b)`` links that preserves the connected components.

    ``memberships`` is the materialized output of :func:`deduplicate_sets`, with each ``group``'s
    ``n_users``. Linking to each member's largest group connects most of a botnet in linear time.
    After that, only groups in different components need to be compared.
    """
    initial_links = materialize(
        _find_links_to_largest_group(memberships, overlap_divisor)
    )
    cross_memberships = materialize(
        _find_cross_component_memberships(
            memberships, find_connected_components(initial_links)
        )
    )
    return initial_links.unionByName(
        _find_cross_component_links(cross_memberships, overlap_divisor, hub_threshold)
    )


def match_groups(detection: DetectionResult, listed_members: DataFrame) -> DataFrame:
    """Count each detected group's already listed members and find its most similar listed group."""
    match_keys = ["match_query", "match_url"]
    listed_members = listed_members.select(*MEMBERSHIP_KEYS).toDF(
        *match_keys, "user_id"
    )
    listed_members = materialize(
        null_safe_join(
            listed_members, count_group_members(listed_members, match_keys), match_keys
        )
    )
    groups = (
        flag_users(detection.members, listed_members, "known")
        .groupBy(*GROUP, "n_users")
        .agg(count_if("known").alias("n_known"))
    )
    # Among listed groups that share only the highest fan-out member, the smallest is most similar.
    smallest_groups = top_n_per_group(
        listed_members, ["user_id"], ["n_members", *match_keys], 1, "place"
    ).drop("place")
    scored_matches = (
        fan_out_items(
            detection.members, listed_members, [*GROUP, "n_users"], match_keys
        )
        .with_stand_ins(smallest_groups)
        .groupBy(*GROUP, "n_users", *match_keys, "n_members")
        .agg(count("*").alias("n_shared"))
        .withColumn("jaccard", _jaccard_similarity(col("n_users"), col("n_members")))
        .drop("n_users", "n_members")
    )
    best_matches = top_n_per_group(
        scored_matches, GROUP, [desc("jaccard"), *match_keys], 1, "place"
    ).drop("place")
    return null_safe_join(groups, best_matches, GROUP, "left").fillna(
        0, ["n_shared", "jaccard"]
    )


def _jaccard_similarity(size: Column, other_size: Column) -> Column:
    return col("n_shared") / (size + other_size - col("n_shared"))


def _assign_group_ids(detection: DetectionResult) -> DataFrame:
    return with_unique_ids(detection.pairs.select(*GROUP, "n_users"), "group")


def _build_weighted_memberships(
    detection: DetectionResult, groups: DataFrame
) -> DataFrame:
    """Return multi-group users' memberships, keeping one weighted user per distinct group set."""
    memberships = null_safe_join(
        detection.members.select(*MEMBERSHIP_KEYS), groups, GROUP
    ).drop(*GROUP)
    return materialize(deduplicate_sets(memberships, "group"))


def _count_shared_members(
    probes: DataFrame, memberships: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Count the members that each group in ``probes`` shares with each larger group.

    ``probes`` is joined to ``memberships`` on ``user_id`` and ``extra_join_keys``.
    """
    smaller = probes.withColumnsRenamed({"group": "smaller", "n_users": "smaller_size"})
    larger = memberships.withColumnsRenamed(
        {"group": "larger", "n_users": "larger_size"}
    )
    return (
        tiled_join(
            smaller, larger.drop("weight"), ["user_id", *extra_join_keys], "set_size"
        )
        .filter(array("smaller_size", "smaller") < array("larger_size", "larger"))
        .groupBy("smaller", "smaller_size", "larger")
        .agg(F.sum("weight").alias("n_shared"))
    )


def _find_links_to_largest_group(
    memberships: DataFrame, overlap_divisor: int
) -> DataFrame:
    """Find links that meet the threshold when members count only towards their largest group."""
    largest_group = F.max(struct("n_users", "group"))["group"].alias("b")
    return (
        null_safe_join(
            memberships, memberships.groupBy("user_id").agg(largest_group), ["user_id"]
        )
        .groupBy(col("group").alias("a"), "b", "n_users")
        .agg(F.sum("weight").alias("n_shared"))
        .filter(
            (col("a") != col("b"))
            & (overlap_divisor * col("n_shared") >= col("n_users"))
        )
        .select("a", "b")
    )


def _find_cross_component_memberships(
    memberships: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the memberships of users who span several components.

    ``away`` flags those outside the user's primary component, the one with most of their groups.
    """
    labelled = null_safe_join(
        memberships, components.withColumnRenamed("node", "group"), ["group"], "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "group"))
    primary_components = (
        labelled.groupBy("user_id", "component")
        .count()
        .groupBy("user_id")
        .agg(
            F.max(struct("count", "component")).alias("home"),
            count("*").alias("n_parts"),
        )
        .filter(col("n_parts") > 1)
    )
    is_outside_primary = (col("component") != col("home.component")).alias("away")
    return null_safe_join(labelled, primary_components, ["user_id"]).select(
        *memberships.columns, is_outside_primary
    )


def _find_cross_component_links(
    memberships: DataFrame, overlap_divisor: int, hub_threshold: int
) -> DataFrame:
    """Find all links between components without generating every pair of a hub's groups.

    If a group has too few hubs to meet the overlap threshold through hubs alone, candidate pairs
    are generated from its other members, and hubs are looked up only for those pairs.
    """
    hub_memberships = memberships.filter(col("set_size") > hub_threshold)
    groups_with_few_hubs = (
        hub_memberships.groupBy("group", "n_users")
        .agg(F.sum("weight").alias("n_hubs"))
        .filter(overlap_divisor * col("n_hubs") < col("n_users"))
    )
    deferred_hubs = null_safe_join(
        hub_memberships, groups_with_few_hubs.select("group"), ["group"], "semi"
    )
    probes = null_safe_join(memberships, deferred_hubs, ["group", "user_id"], "anti")
    # Skip pairs within a user's primary component, since those groups are already connected.
    away_join_key = explode(array_distinct(array(lit(True), ~col("away"))))
    candidates = materialize(
        _count_shared_members(
            probes.withColumn("away", away_join_key), memberships, "away"
        )
    )

    smaller_group_hubs = deferred_hubs.selectExpr(
        "`group` AS smaller", "user_id", "weight AS n_shared"
    )
    shared_hubs = null_safe_join(
        candidates.drop("n_shared"), smaller_group_hubs, ["smaller"]
    )
    larger_group_hubs = hub_memberships.select(col("group").alias("larger"), "user_id")
    shared_hubs = null_safe_join(
        shared_hubs, larger_group_hubs, ["larger", "user_id"], "semi"
    )
    return (
        union_by_name(candidates, shared_hubs)
        .groupBy(col("smaller").alias("a"), col("larger").alias("b"), "smaller_size")
        .agg(F.sum("n_shared").alias("n_shared"))
        .filter(overlap_divisor * col("n_shared") >= col("smaller_size"))
        .select("a", "b")
    )
