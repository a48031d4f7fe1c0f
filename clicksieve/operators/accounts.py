"""Link accounts through shared IP addresses, devices and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from clicksieve.functions.requests import agent
from clicksieve.operators.graph import find_bipartite_core, find_connected_components
from clicksieve.operators.joins import flag_users, null_safe_join
from clicksieve.storage.scratch import IterationCheckpointer, materialize

# Iterations within one query plan reuse the edge shuffles, but planning slows as the plan grows.
_STEPS_PER_CHECKPOINT = 3


def cluster_users_by_device(requests: DataFrame, listed_users: DataFrame) -> DataFrame:
    """Group users into connected components by shared device (IP address and user agent).

    Each user is linked only to the device's minimum ``user_id``, so a busy gateway adds just one
    edge per user.
    """
    device_keys = ["ip", "ua"]
    user_devices = requests.filter(col("ip").isNotNull()).select(
        "user_id", "ip", agent().alias("ua")
    )
    user_devices = user_devices.distinct()
    owners = user_devices.groupBy(*device_keys).agg(F.min("user_id").alias("owner"))
    edges = materialize(
        null_safe_join(user_devices, owners, device_keys).select("user_id", "owner")
    )

    components = find_connected_components(edges.toDF("a", "b")).toDF(
        "user_id", "component"
    )
    is_owner = col("user_id") == col("owner")
    device_counts = edges.groupBy("user_id").agg(count_if(is_owner).alias("own"))
    users = materialize(
        flag_users(
            null_safe_join(components, device_counts, ["user_id"]),
            listed_users,
            "listed",
        )
    )
    clusters = users.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        count("*").alias("n_users"),
        F.sum("own").alias("n_devices"),
        count_if("listed").alias("n_listed"),
    )
    return null_safe_join(
        users.select("user_id", "component"), clusters, ["component"]
    ).drop("component")


def propagate_suspicion(
    requests: DataFrame,
    listed_users: DataFrame,
    steps: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Propagate suspicion scores from listed users over shared IPs, as in personalised PageRank.

    In each iteration, an IP takes the mean score of its users. Each user then takes the mean score
    of their IPs, blended with their prior (1 if listed, else 0), which has weight ``restart_prob``.
    """
    edges = requests.filter(col("ip").isNotNull()).select("user_id", "ip").distinct()
    edges = materialize(flag_users(edges, listed_users, "listed"))
    prior = col("listed").cast("double")
    n_ips = count("*").alias("n_ips")
    checkpointer = IterationCheckpointer(edges.sparkSession)
    scores = edges.groupBy("user_id", "listed").agg(n_ips, prior.alias("score"))
    for step in range(1, steps + 1):
        ip_scores = (
            null_safe_join(edges, scores.select("user_id", "score"), ["user_id"])
            .groupBy("ip")
            .agg(avg("score").alias("value"))
        )
        scores = (
            null_safe_join(edges, ip_scores, ["ip"])
            .groupBy("user_id", "listed")
            .agg(
                n_ips,
                (restart_prob * prior + (1 - restart_prob) * avg("value")).alias(
                    "score"
                ),
            )
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpointer.advance(scores)
    return scores


def find_dense_core_users(
    requests: DataFrame, min_queries: int = 3, min_users: int = 20
) -> DataFrame:
    """Return the users that remain after iteratively pruning low-degree users and queries."""
    edges = materialize(requests.select("user_id", "query_text").distinct())
    core = find_bipartite_core(edges, {"query_text": min_users, "user_id": min_queries})
    core_degrees = core.groupBy("user_id").agg(count("*").alias("core_queries"))
    return core_degrees.join(
        edges.groupBy("user_id").agg(count("*").alias("all_queries")), "user_id"
    )
