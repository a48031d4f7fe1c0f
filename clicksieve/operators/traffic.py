"""Suspect traffic metrics by hour, host, query, network and user agent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    min_by,
    struct,
    when,
)

from clicksieve.functions.numbers import sum_if
from clicksieve.functions.requests import agent, total_clicks
from clicksieve.functions.text import ip_network, url_host
from clicksieve.functions.times import HOUR, bucket_start
from clicksieve.operators import GROUP
from clicksieve.operators.joins import flag_users
from clicksieve.operators.ranking import rank_rows
from clicksieve.storage.scratch import materialize


def compute_hourly_share(requests: DataFrame, listed_users: DataFrame) -> DataFrame:
    """Count requests, users and clicks per hour, both overall and for listed users."""
    per_user = requests.groupBy(
        bucket_start("req_time", HOUR).alias("hour_start"), "user_id"
    ).agg(count("*").alias("n_requests"), F.sum(total_clicks()).alias("n_clicks"))
    is_listed = col("listed")
    return (
        flag_users(per_user, listed_users, "listed")
        .groupBy("hour_start")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            count("*").alias("n_users"),
            F.sum("n_clicks").alias("n_clicks"),
            sum_if(is_listed, "n_requests").alias("listed_requests"),
            count_if(is_listed).alias("listed_users"),
            sum_if(is_listed, "n_clicks").alias("listed_clicks"),
        )
        .withColumn("listed_share", col("listed_requests") / col("n_requests"))
    )


def find_promoted_hosts(
    current_observations: DataFrame, members: DataFrame
) -> DataFrame:
    """Aggregate suspicious pairs by host and compute their share of each host's clicks."""
    has_url = col("url").isNotNull()
    host = url_host("url").alias("host")
    suspicious_hosts = (
        members.filter(has_url)
        .groupBy(host)
        .agg(
            count_distinct(*GROUP).alias("n_pairs"),
            count_distinct("url").alias("n_urls"),
            count_distinct("user_id").alias("n_suspects"),
            F.sum("n_clicks").alias("suspicious_clicks"),
        )
    )
    by_host = current_observations.filter(has_url).groupBy(host)
    return suspicious_hosts.join(
        by_host.agg(F.sum("n_clicks").alias("all_clicks")), "host"
    ).withColumn("suspicious_share", col("suspicious_clicks") / col("all_clicks"))


def rank_queries_without_suspects(
    requests: DataFrame, suspects: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank queries by request count, with and without suspect traffic.

    Returns the queries in the ``top_n`` of either ranking, with both ranks even if one exceeds it.
    """
    counts = materialize(
        flag_users(requests.select("query_text", "user_id"), suspects, "suspect")
        .groupBy("query_text")
        .agg(count("*").alias("raw"), count_if(~col("suspect")).alias("clean"))
    )
    unpivoted = counts.unpivot("query_text", ["raw", "clean"], "ranking", "n").filter(
        col("n") > 0
    )
    ranked = rank_rows(
        unpivoted, ["ranking"], [desc("n"), "query_text"], "rank", counts.count()
    )
    is_raw = col("ranking") == "raw"
    return (
        ranked.groupBy("query_text")
        .agg(
            sum_if(is_raw, "n").alias("n_requests"),
            sum_if(~is_raw, "n").alias("clean_requests"),
            F.max(when(is_raw, col("rank"))).alias("raw_rank"),
            F.max(when(~is_raw, col("rank"))).alias("clean_rank"),
        )
        .filter(least("raw_rank", "clean_rank") <= top_n)
    )


def compute_network_concentration(
    requests: DataFrame, suspects: DataFrame
) -> DataFrame:
    """Compare suspect and total traffic for each network that contains suspects.

    The totals show how many other users would be affected by blocking the network.
    """
    request_counts = (
        requests.filter(col("ip").isNotNull()).groupBy("ip", "user_id").count()
    )
    is_suspect = col("suspect")
    return (
        flag_users(request_counts, suspects, "suspect")
        .groupBy(ip_network("ip").alias("network"))
        .agg(
            count_distinct("ip").alias("n_ips"),
            count_distinct("user_id").alias("n_users"),
            F.sum("count").alias("n_requests"),
            count_distinct(when(is_suspect, col("user_id"))).alias("n_suspects"),
            sum_if(is_suspect, "count").alias("suspect_requests"),
        )
        .filter(col("n_suspects") > 0)
        .withColumn("suspect_share", col("n_suspects") / col("n_users"))
    )


def compute_user_agent_lift(requests: DataFrame, listed_users: DataFrame) -> DataFrame:
    """Compute each user agent's lift among listed users versus others, with add-one smoothing."""
    user_agents = requests.select("user_id", agent().alias("ua")).distinct()
    user_agents = materialize(flag_users(user_agents, listed_users, "listed"))
    listed_count = count_if("listed")
    other_count = count_if(~col("listed"))
    listed_total, other_total = (
        user_agents.drop("ua").distinct().agg(listed_count, other_count).first()
    )
    lift = ((listed_count + 1) / (listed_total + 2)) / (
        (other_count + 1) / (other_total + 2)
    )
    return user_agents.groupBy("ua").agg(
        listed_count.alias("listed_users"),
        other_count.alias("other_users"),
        lift.alias("lift"),
    )


def find_displaced_results(
    current_observations: DataFrame, bots: DataFrame
) -> DataFrame:
    """Find queries whose most clicked result changes or disappears when bots are excluded.

    These are the queries for which a ranker trained on clicks has been misled.
    """
    clicks = current_observations.filter(col("url").isNotNull())
    clicks = clicks.groupBy(*GROUP, "user_id").agg(F.sum("n_clicks").alias("n_clicks"))
    click_totals = (
        flag_users(clicks, bots, "is_bot")
        .groupBy(*GROUP)
        .agg(
            F.sum("n_clicks").alias("all"),
            sum_if(~col("is_bot"), "n_clicks").alias("clean"),
        )
    )

    def top_result_agg(count_col: str) -> Column:
        sort_key = when(col(count_col) > 0, struct(-col(count_col), "url"))
        return min_by(struct("url", "all", "clean"), sort_key)

    return (
        click_totals.groupBy("query_text")
        .agg(
            top_result_agg("all").alias("top"),
            top_result_agg("clean").alias("rightful"),
        )
        .filter(~col("top.url").eqNullSafe(col("rightful.url")))
        .select(
            "query_text",
            col("top.url").alias("top_url"),
            col("top.all").alias("top_clicks"),
            col("top.clean").alias("top_clean_clicks"),
            col("rightful.url").alias("displaced_url"),
            coalesce("rightful.clean", lit(0)).alias("displaced_clean_clicks"),
        )
    )
