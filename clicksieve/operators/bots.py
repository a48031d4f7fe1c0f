"""Identify bot groups and the bots among their members.

A *focused* group consists of users who submit one query and nothing else; all of them are bots. In
a *correlated* group a single query pattern explains most of the matrix, as happens when many
accounts run the same script; the users closest to that pattern are bots and the rest are treated
as legitimate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    isnull,
    least,
    lit,
    sqrt,
    when,
)

from clicksieve.functions.numbers import snap_to_zero, sum_if
from clicksieve.operators import GROUP
from clicksieve.operators.detection import DetectionResult, detect_groups
from clicksieve.operators.joins import null_safe_join
from clicksieve.operators.matrices import (
    ELIGIBLE,
    FOCUSED,
    build_condensed_cells,
    build_group_cells,
    group_route_expr,
    count_queries_for_users,
    summarise_groups,
    add_cell_weights,
)
from clicksieve.operators.ranking import rank_rows, top_n_per_group
from clicksieve.operators.spectral import compute_top_components
from clicksieve.session import scale_shuffle_partitions
from clicksieve.settings import Settings
from clicksieve.storage.scratch import materialize, materialize_with_metric

CORRELATED = "correlated"
UNFLAGGED = "unflagged"

# Round scores before comparing or ranking so that floating-point error does not break exact ties
# between identical bots.
DECIMALS = 9
GAP_DECIMALS = 6

ScoreMethod = Literal["distance", "gap"]


@dataclass(frozen=True)
class GroupAnalysis:
    """The decomposition of a set of group matrices.

    Attributes:
        keys: The group key columns.
        cells: The matrix cells, with an explicit ``cell_query`` for every query.
        groups: Each group's summary and ``outcome``, with ``sigma``, ``energy`` and ``variance`` if
            it was decomposed, and the number of bots ``k`` if it is correlated.
        solved_cells: The materialized cells that were decomposed, which may be condensed.
        solved_loadings: The loadings of those cells' queries in the correlated groups.
        most_users: The number of users in the largest correlated group.
    """

    keys: Sequence[str]
    cells: DataFrame
    groups: DataFrame
    solved_cells: DataFrame
    solved_loadings: DataFrame
    most_users: int

    @cached_property
    def loadings(self) -> DataFrame:
        """Each query's loading on the leading component of each correlated group."""
        if self.cells is self.solved_cells:
            return self.solved_loadings
        # The queries merged into a condensed cell share its loading equally.
        join_keys = [*self.keys, "cell_query"]
        named_loadings = self.solved_loadings.dropna(subset="cell_query")
        condensed_cells = self.solved_cells.filter(isnull("cell_query"))
        condensed_loadings = null_safe_join(
            condensed_cells, self.solved_loadings, join_keys
        ).select(
            *self.keys,
            "user_id",
            (col("loading") / sqrt("span")).alias("loading"),
            "sigma",
        )
        # Materializing one row per group lets the join drop other groups' cells before any shuffle.
        condensed_loadings, n_condensed = materialize_with_metric(
            condensed_loadings, count("*")
        )
        if not n_condensed:
            return named_loadings
        expanded_loadings = null_safe_join(
            self.cells, condensed_loadings, [*self.keys, "user_id"]
        ).select(*named_loadings.columns)
        return named_loadings.unionByName(
            null_safe_join(expanded_loadings, named_loadings, join_keys, "anti")
        )

    def groups_with(self, outcome: str) -> DataFrame:
        """Filter groups by ``outcome``: 'focused', 'skipped', 'correlated' or 'unflagged'."""
        return self.groups.filter(col("outcome") == outcome)

    def cells_with(self, outcome: str, named: bool = True) -> DataFrame:
        """Return the cells of the groups with the given ``outcome``.

        Passing ``named=False`` is cheaper, but the cells may be condensed.
        """
        cells = self.cells if named else self.solved_cells
        return null_safe_join(
            cells, self.groups_with(outcome).select(*self.keys), self.keys, "semi"
        )


@dataclass(frozen=True)
class BotDetectionResult:
    """The results of bot detection on a log; ``bots`` is the output of :func:`list_bots`."""

    detection: DetectionResult
    analysis: GroupAnalysis
    bots: DataFrame


def detect_bots(requests: DataFrame, settings: Settings) -> BotDetectionResult:
    """Detect bots in valid requests using both the focused and correlated rules."""
    detection = detect_groups(requests, settings)
    query_counts = count_queries_for_users(
        scale_shuffle_partitions(requests), detection.members, settings
    )
    analysis = analyse_groups(
        build_condensed_cells(detection.members, query_counts), settings
    )
    analysis = replace(
        analysis, cells=build_group_cells(detection.members, query_counts)
    )
    return BotDetectionResult(detection, analysis, list_bots(analysis))


def analyse_groups(
    cells: DataFrame, settings: Settings, keys: Sequence[str] = GROUP
) -> GroupAnalysis:
    """Compute the leading component of each group's binary matrix, except focused or tiny groups.

    ``cells`` is read several times, so pass a materialized DataFrame.
    """
    is_eligible = col("route") == ELIGIBLE
    is_correlated = col("outcome") == CORRELATED
    routed_groups = summarise_groups(cells, keys).withColumn(
        "route", group_route_expr(settings)
    )
    routed_groups, max_cells = materialize_with_metric(
        routed_groups, F.max(when(is_eligible, col("n_cells")))
    )
    eligible_cells = null_safe_join(
        cells, routed_groups.filter(is_eligible).select(*keys), keys, "semi"
    )
    # All entries of a non-negative matrix's leading singular vector have the same sign.
    loadings = materialize(
        compute_top_components(
            add_cell_weights(eligible_cells), keys, rank=1, largest=max_cells
        ).select(
            *keys,
            "cell_query",
            F.abs(col("loadings")[0]).alias("loading"),
            col("sigmas")[0].alias("sigma"),
        )
    )
    groups, max_users = materialize_with_metric(
        compute_explained_variance(
            routed_groups, loadings, keys, settings.min_variance
        ),
        F.max(when(is_correlated, col("n_users"))),
    )
    loadings = null_safe_join(
        loadings, groups.filter(is_correlated).select(*keys), keys, "semi"
    )
    return GroupAnalysis(keys, cells, groups, cells, loadings, max_users)


def compute_explained_variance(
    routed_groups: DataFrame,
    loadings: DataFrame,
    keys: Sequence[str],
    min_variance: float,
) -> DataFrame:
    """Classify each decomposed group by the explained variance ratio of its leading component."""
    sigmas = loadings.groupBy(*keys).agg(F.max("sigma").alias("sigma"))
    energy = col("sigma") / sqrt("n_cells")
    is_correlated = F.round(energy * energy, DECIMALS) > min_variance
    outcome = (
        when(is_correlated, CORRELATED)
        .when(~is_correlated, UNFLAGGED)
        .otherwise(col("route"))
    )
    # Without the epsilon, rounding error can undercount an all-ones matrix by one user.
    n_bots = least("n_users", floor(col("n_users") * energy + 10.0**-DECIMALS))
    result_cols = {
        "energy": energy,
        "variance": energy * energy,
        "outcome": outcome,
        "k": when(is_correlated, n_bots),
    }
    return (
        null_safe_join(routed_groups, sigmas, keys, "left")
        .withColumns(result_cols)
        .drop("route")
    )


def score_members(analysis: GroupAnalysis) -> DataFrame:
    """Compute two scores for each member of each correlated group.

    ``distance`` is the squared distance between the user's set of queries and the group's pattern.
    ``gap`` is a legacy score based on submission counts, which is largest for heavy users.
    """
    keys = analysis.keys

    def residual(total: Column, term: Column, decimals: int) -> Column:
        # Decimal sums are order-independent, so identical users get identical scores.
        projection = F.sum(term.cast("decimal(32,17)")).cast("double")
        return snap_to_zero(F.abs(total - F.pow(projection, 2)), 10.0**-decimals)

    n_queries = F.sum("span")
    submits = F.sum("submits")
    projection_term = col("weight") * col("loading")
    weighted_submits = col("submits") * F.pow("loading", 2) / col("span")
    cells = add_cell_weights(analysis.cells_with(CORRELATED, named=False))
    return (
        null_safe_join(cells, analysis.solved_loadings, [*keys, "cell_query"])
        .groupBy(*keys, "user_id")
        .agg(
            n_queries.alias("n_queries"),
            submits.alias("submits"),
            residual(n_queries, projection_term, DECIMALS).alias("distance"),
            residual(submits, weighted_submits, GAP_DECIMALS).alias("gap"),
        )
    )


def rank_members(
    analysis: GroupAnalysis, score_method: ScoreMethod = "distance"
) -> DataFrame:
    """Return :func:`score_members` with each user's ``rank`` and a ``selected`` flag for bots."""
    keys = analysis.keys
    most_suspicious_first = {
        "distance": F.round("distance", DECIMALS).asc(),
        "gap": F.round("gap", GAP_DECIMALS).desc(),
    }
    order_by = [most_suspicious_first[score_method], "user_id"]
    correlated_groups = analysis.groups_with(CORRELATED)
    ranked = rank_rows(
        score_members(analysis), keys, order_by, "rank", analysis.most_users
    )
    ranked = null_safe_join(ranked, correlated_groups.select(*keys, "k"), keys)
    return ranked.withColumn("selected", col("rank") <= col("k")).drop("k")


def select_bots(
    analysis: GroupAnalysis, score_method: ScoreMethod = "distance"
) -> DataFrame:
    """Return the ``k`` most suspicious users of each correlated group, with their scores."""
    return rank_members(analysis, score_method).filter("selected").drop("selected")


def list_bots(analysis: GroupAnalysis) -> DataFrame:
    """Return one row per group and bot, with the ``rule`` that flagged it and the group size."""
    keys = analysis.keys
    bots = analysis.cells_with(FOCUSED, named=False).select(*keys, "user_id").distinct()
    bots = bots.unionByName(select_bots(analysis).select(*keys, "user_id"))
    group_outcomes = analysis.groups.select(
        *keys, col("outcome").alias("rule"), col("n_users").alias("group_users")
    )
    return null_safe_join(bots, group_outcomes, keys)


def get_top_bot_queries(analysis: GroupAnalysis, bots: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` queries of each correlated group by number of bot submissions."""
    keys = analysis.keys
    bot_flags = bots.select(*keys, "user_id", lit(True).alias("is_bot"))
    query_counts = (
        null_safe_join(
            analysis.cells_with(CORRELATED), bot_flags, [*keys, "user_id"], "left"
        )
        .groupBy(*keys, "cell_query")
        .agg(
            sum_if(col("is_bot"), "submits").alias("bot_submits"),
            F.sum("submits").alias("group_submits"),
        )
    )
    return top_n_per_group(
        query_counts, keys, [desc("bot_submits"), "cell_query"], n, "query_rank"
    )
