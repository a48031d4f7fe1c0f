"""Report the last bot detection stage that each account reached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, lit, struct, when

from clicksieve.operators import GROUP, MEMBERSHIP_KEYS
from clicksieve.operators.bots import UNFLAGGED, BotDetectionResult
from clicksieve.operators.clicks import (
    click_histogram,
    extract_click_observations,
    aggregate_clicks,
)
from clicksieve.operators.divergence import (
    QUERY_KEYS,
    compute_query_divergence,
    query_totals,
    compute_smoothed_shares,
)
from clicksieve.operators.joins import null_safe_join, union_by_name
from clicksieve.operators.matrices import SKIPPED
from clicksieve.settings import Settings

# Reasons for not flagging an account, in evaluation order, followed by the bot verdict.
OUTCOMES = [
    "no_observations",
    "ordinary_query",
    "few_users",
    "not_growing",
    "no_submissions",
    "small_matrix",
    "no_pattern",
    "not_chosen",
    "bot",
]


def explain_verdicts(
    requests: DataFrame, result: BotDetectionResult, settings: Settings
) -> DataFrame:
    """Return each user in valid ``requests`` with the latest-stage ``outcome`` across their bins.

    ``query_text`` and ``url`` identify that bin; ties go to the smallest key, no-click bin first.
    A user gets a row for every stage they reach, and a single aggregation keeps the last stage.
    """
    outcome = col("outcome")
    matrix_stage = when(outcome == SKIPPED, _outcome_index("small_matrix"))
    matrix_stage = matrix_stage.when(outcome == UNFLAGGED, _outcome_index("no_pattern"))
    groups = result.analysis.groups.select(*GROUP, "outcome")
    matrix_cells = null_safe_join(result.analysis.solved_cells, groups, GROUP)
    user_stages = union_by_name(
        requests.select("user_id")
        .distinct()
        .withColumn("step", _outcome_index("no_observations")),
        _compute_bin_stages(requests, settings),
        _assign_stage(result.detection.members, _outcome_index("no_submissions")),
        _assign_stage(
            matrix_cells, matrix_stage.otherwise(_outcome_index("not_chosen"))
        ),
        _assign_stage(result.bots, _outcome_index("bot")),
    )
    last_stage_bin = F.min(struct((-col("step")).alias("lead"), *GROUP)).alias("bin")
    outcome_name = get(lit(OUTCOMES), -col("bin.lead")).alias("outcome")
    users = user_stages.groupBy("user_id").agg(last_stage_bin)
    return users.select("user_id", outcome_name, "bin.query_text", "bin.url")


def _compute_bin_stages(requests: DataFrame, settings: Settings) -> DataFrame:
    """Compute the stage that each current user of each bin reaches on click statistics alone."""
    click_counts = aggregate_clicks(
        extract_click_observations(requests), settings.cutoff
    )
    histogram = click_histogram(click_counts)
    shares = compute_smoothed_shares(
        histogram, query_totals(histogram), settings.smoothing
    )
    anomalous_queries = compute_query_divergence(shares).filter(
        col("kld") > settings.min_kld
    )
    anomalous_bins = null_safe_join(
        histogram.select(*GROUP, "n_users"), anomalous_queries, QUERY_KEYS, "semi"
    )
    stage = when(isnull("n_users"), _outcome_index("ordinary_query"))
    stage = stage.when(
        col("n_users") <= settings.min_users, _outcome_index("few_users")
    )
    bin_users = null_safe_join(
        click_counts.dropna(subset="user_id"), anomalous_bins, GROUP, "left"
    )
    return _assign_stage(bin_users, stage.otherwise(_outcome_index("not_growing")))


def _outcome_index(outcome: str) -> Column:
    return lit(OUTCOMES.index(outcome))


def _assign_stage(members: DataFrame, stage: Column) -> DataFrame:
    return members.select(*MEMBERSHIP_KEYS, stage.alias("step"))
