"""Sample accounts for manual review and evaluate detection rules against the resulting labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    least,
    lit,
    some,
    struct,
    try_divide,
    xxhash64,
)

from clicksieve.operators import GROUP, MEMBERSHIP_KEYS
from clicksieve.operators.bots import CORRELATED, BotDetectionResult
from clicksieve.operators.joins import semi_join, union_by_name
from clicksieve.operators.matrices import FOCUSED
from clicksieve.operators.ranking import top_n_per_group


def get_latest_user_labels(reviews: DataFrame) -> DataFrame:
    """Return each user's latest 'bot' or 'human' verdict as ``reviewed_at`` and ``is_bot``.

    Ties resolve to 'bot'.
    """
    label = struct("reviewed_at", (col("verdict") == "bot").alias("is_bot"))
    return (
        reviews.filter(col("verdict").isin("bot", "human"))
        .groupBy("user_id")
        .agg(F.max(label).alias("latest"))
        .select("user_id", "latest.*")
    )


def sample_members(
    members: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` members per group, each with an inverse-probability ``weight``.

    Members are ordered by a seeded hash of group and user, so the sample is uniform, deterministic
    and independent between groups.
    """
    hashed = members.withColumn("lot", xxhash64(lit(seed), *MEMBERSHIP_KEYS))
    weight = col("n_users") / least("n_users", lit(sample_size))
    sampled = top_n_per_group(hashed, GROUP, ["lot", "user_id"], sample_size, "draw")
    return sampled.select(*GROUP, "draw", "user_id", "n_users", weight.alias("weight"))


def evaluate_rules(
    bot_result: BotDetectionResult, labels: DataFrame, current_requests: DataFrame
) -> DataFrame:
    """Compute precision and recall per rule. Recall counts only bots active in the current period."""
    labels = labels.select("user_id", "is_bot")
    known_bots = labels.filter("is_bot").select("user_id")
    active_bots = semi_join(current_requests.select("user_id"), known_bots)
    user_flags = union_by_name(
        bot_result.detection.members.select("user_id", lit(True).alias("suspect")),
        bot_result.bots.select("user_id", "rule"),
        active_bots.withColumn("findable", lit(True)),
        labels,
    )
    users = user_flags.groupBy("user_id").agg(
        *(some(flag).alias(flag) for flag in ("suspect", "findable", "is_bot")),
        *(some(col("rule") == rule).alias(rule) for rule in (FOCUSED, CORRELATED)),
        some(col("rule").isNotNull()).alias("any_rule"),
    )
    count_aggs = (
        struct(
            lit(name).alias("user_set"),
            count_if(name).alias("n_users"),
            count_if(col(name) & col("is_bot")).alias("n_bots"),
            count_if(col(name) & ~col("is_bot")).alias("n_humans"),
            count_if("findable").alias("n_findable"),
        )
        for name in ("suspect", FOCUSED, CORRELATED, "any_rule")
    )
    metrics = {
        "bot_precision": try_divide("n_bots", col("n_bots") + col("n_humans")),
        "bot_recall": try_divide("n_bots", "n_findable"),
    }
    counts_by_set = users.agg(array(*count_aggs).alias("tallies")).select(
        inline("tallies")
    )
    return counts_by_set.withColumns(metrics).drop("n_findable")
