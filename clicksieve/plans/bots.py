"""Jobs that detect bots directly from valid requests, without writing intermediate stage files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clicksieve.functions.requests import in_current_folder
from clicksieve.operators import GROUP, MEMBERSHIP_KEYS
from clicksieve.operators.bots import CORRELATED, detect_bots
from clicksieve.operators.evidence import EVIDENCE, group_evidence
from clicksieve.operators.joins import (
    flag_users_without_shuffle,
    flag_users,
    null_safe_join,
    spread,
)
from clicksieve.operators.matrices import FOCUSED, SKIPPED
from clicksieve.operators.requests import filter_current_period, suspect_requests
from clicksieve.operators.screening import screen_users
from clicksieve.operators.users import compute_user_rates, extract_user_values
from clicksieve.session import run_concurrently, scale_shuffle_partitions
from clicksieve.settings import Settings
from clicksieve.sources.report_files import write_report
from clicksieve.storage.publish import publish_split, publish_table, publishing
from clicksieve.storage.scratch import materialize, scratch_scope


def publish_bots(requests: DataFrame, root: str, settings: Settings) -> DataFrame:
    """Publish the ``bots`` and ``skipped_groups`` tables, and return ``bots``."""
    spark = requests.sparkSession
    with scratch_scope(spark), publishing(spark, root, "bots") as staging:
        bot_result = detect_bots(requests, settings)
        skipped_groups = bot_result.analysis.groups_with(SKIPPED).select(
            *GROUP, "n_users", "n_queries"
        )
        run_concurrently(
            spark,
            lambda: bot_result.bots.write.parquet(f"{staging}/bots"),
            lambda: skipped_groups.write.parquet(f"{staging}/skipped_groups"),
        )
    return spark.read.schema(bot_result.bots.schema).parquet(f"{root}/bots")


def report_bots(requests: DataFrame, root: str, settings: Settings) -> DataFrame:
    """Return the bot evidence for each flagged group, and publish one text report per rule."""
    bot_result = detect_bots(requests, settings)
    bots = materialize(bot_result.bots)
    bot_requests = materialize(
        suspect_requests(requests, bots, settings.default_limit).drop("query_text")
    )
    evidence = group_evidence(
        bots,
        compute_user_rates(bot_requests),
        materialize(extract_user_values(bot_requests)),
    )
    report = materialize(
        null_safe_join(evidence, bot_result.analysis.groups, GROUP).select(
            *GROUP,
            col("outcome").alias("rule"),
            col("n_members").alias("n_bots"),
            "focusness",
            *EVIDENCE,
        )
    )
    with publishing(requests.sparkSession, root, "reports") as staging:
        for rule in (FOCUSED, CORRELATED):
            rule_report = report.filter(col("rule") == rule).drop("rule")
            write_report(rule_report, f"{staging}/{rule}_report")
    return report


def screen_by_patterns(requests: DataFrame, root: str, settings: Settings) -> DataFrame:
    """Publish the correlated groups' ``patterns``, and return the matching current-period users.

    ``is_member`` flags existing members of the matched group, and ``is_bot`` flags users already
    detected as bots.
    """
    bot_result = detect_bots(requests, settings)
    patterns = publish_table(
        bot_result.analysis.loadings.drop("sigma"), root, "patterns"
    )
    submissions = filter_current_period(
        requests.filter(in_current_folder()), settings.cutoff
    )
    members = bot_result.detection.members.select(
        *MEMBERSHIP_KEYS, lit(True).alias("is_member")
    )
    matches = null_safe_join(
        screen_users(patterns, submissions), members, MEMBERSHIP_KEYS, "left"
    )
    return flag_users(matches.fillna({"is_member": False}), bot_result.bots, "is_bot")


def remove_bot_traffic(requests: DataFrame, root: str, settings: Settings) -> DataFrame:
    """Publish the ``clean_log`` and ``removed_requests`` tables, and return ``clean_log``.

    All of a bot's requests are removed, regardless of period or query. Requests from group members
    who were not classified as bots are retained.
    """
    with scratch_scope(requests.sparkSession):
        bots = materialize(detect_bots(requests, settings).bots.select("user_id"))
        flagged = flag_users_without_shuffle(
            spread(scale_shuffle_partitions(requests), "req_time"), bots, "is_bot"
        )
        clean_log, _ = publish_split(
            flagged, ~col("is_bot"), root, ("clean_log", "removed_requests")
        )
    return clean_log.drop("is_bot")
