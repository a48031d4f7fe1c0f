"""Build each group's sparse query-by-user matrix in long format, with one row per cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, isnull, least, lit, sqrt, when

from clicksieve.functions.numbers import sum_if
from clicksieve.operators import GROUP, MEMBERSHIP_KEYS
from clicksieve.operators.fanout import join_member_items, fan_out_items
from clicksieve.operators.joins import null_safe_join, union_by_name
from clicksieve.operators.ranking import rank_rows, route_by_size
from clicksieve.operators.requests import filter_current_period, suspect_requests
from clicksieve.settings import Settings
from clicksieve.storage.scratch import materialize

FOCUSED = "focused"
REST = "rest"
IDLE = "idle"
SKIPPED = "skipped"
ELIGIBLE = "eligible"


def count_user_queries(requests: DataFrame, cutoff: float) -> DataFrame:
    """Count submissions per user and query from the cutoff onward, with or without a click."""
    return (
        filter_current_period(requests, cutoff)
        .groupBy("user_id", "query_text")
        .agg(count("*").alias("submits"))
    )


def build_group_cells(
    members: DataFrame, user_queries: DataFrame, keys: Sequence[str] = GROUP
) -> DataFrame:
    """Fan out each member's queries to all of their groups."""
    user_cells = user_queries.withColumnRenamed("query_text", "cell_query")
    return join_member_items(members.select(*keys, "user_id"), user_cells)


def count_queries_for_users(
    requests: DataFrame, users: DataFrame, settings: Settings
) -> DataFrame:
    """Compute :func:`count_user_queries` for the given users directly from valid requests."""
    user_requests = suspect_requests(requests, users, settings.default_limit)
    return count_user_queries(user_requests, settings.cutoff)


def build_condensed_cells(members: DataFrame, user_queries: DataFrame) -> DataFrame:
    """Materialize a condensed equivalent of :func:`build_group_cells`.

    It yields the same summaries, singular values and bots. Queries submitted only by a group's
    broadest member (the one with the most queries) are collapsed into a single cell with a null
    ``cell_query``. See :func:`add_cell_spans` for the columns that describe it.
    """
    user_cells = add_cell_spans(
        materialize(user_queries.withColumnRenamed("query_text", "cell_query"))
    )
    cells, broadest = fan_out_items(members, user_cells, GROUP, ["cell_query"])
    measures = ("submits", "span", "squares")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    totals = null_safe_join(
        broadest, user_cells.groupBy("user_id").agg(*sum_exprs), ["user_id"]
    )
    broadest_cells = null_safe_join(cells, broadest, MEMBERSHIP_KEYS, "semi")
    negated_cells = broadest_cells.withColumns({name: -col(name) for name in measures})
    remainders = (
        union_by_name(totals, negated_cells).groupBy(*MEMBERSHIP_KEYS).agg(*sum_exprs)
    )
    return materialize(union_by_name(cells, remainders.filter(col("span") > 0)))


def add_cell_spans(cells: DataFrame) -> DataFrame:
    """Add ``span`` (queries per cell) and ``squares`` (sum of squared submissions) if missing."""
    if "span" in cells.columns:
        return cells
    return cells.withColumns(
        {"span": lit(1).cast("bigint"), "squares": F.pow("submits", 2)}
    )


def add_cell_weights(cells: DataFrame, by_submits: bool = False) -> DataFrame:
    """Add each cell's ``weight`` for matrix decomposition: 1, or its submission count.

    The weight of a condensed cell is the L2 norm of the cells it replaces.
    """
    return add_cell_spans(cells).withColumn(
        "weight", sqrt("squares" if by_submits else "span")
    )


def compute_matrix_marginals(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count cells and submissions per user (null ``cell_query``) and query (null ``user_id``)."""
    grouping_sets = [[*keys, "user_id"], [*keys, "cell_query"]]
    return (
        add_cell_spans(cells)
        .groupingSets(grouping_sets, *keys, "user_id", "cell_query")
        .agg(F.sum("span").alias("n_cells"), F.sum("submits").alias("submits"))
    )


def summarise_groups(cells: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Compute each matrix's dimensions, traffic and focusness.

    Focusness is the share of traffic from users with exactly one distinct query, whichever query
    that is. Human users tend to submit varied queries, whereas simple bots repeat one.
    """
    is_user_row = col("user_id").isNotNull()
    query_count = (
        when(is_user_row, 0).when(isnull("cell_query"), col("n_cells")).otherwise(1)
    )
    traffic = sum_if(is_user_row, "submits")
    return (
        compute_matrix_marginals(cells, keys)
        .groupBy(*keys)
        .agg(
            count("user_id").alias("n_users"),
            F.sum(query_count).alias("n_queries"),
            sum_if(is_user_row, "n_cells").alias("n_cells"),
            traffic.alias("traffic"),
            (sum_if(is_user_row & (col("n_cells") == 1), "submits") / traffic).alias(
                "focusness"
            ),
        )
    )


def group_kind_expr(settings: Settings) -> Column:
    """Classify a row of :func:`summarise_groups` as 'focused' or 'rest'."""
    return when(col("focusness") > settings.min_focusness, FOCUSED).otherwise(REST)


def group_route_expr(settings: Settings) -> Column:
    """Return a group's route: 'idle', 'focused', 'skipped' (too small) or 'eligible'."""
    return (
        when(col("traffic") == 0, IDLE)
        .when(col("focusness") > settings.min_focusness, FOCUSED)
        .when(least("n_users", "n_queries") < settings.min_matrix_dim, SKIPPED)
        .otherwise(ELIGIBLE)
    )


def count_group_members(members: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Count the members of each group."""
    return members.groupBy(*keys).agg(count("*").alias("n_members"))


def route_groups(members: DataFrame, cells: DataFrame, settings: Settings) -> DataFrame:
    """Summarise and route every group, including those whose members submitted nothing."""
    return (
        null_safe_join(
            count_group_members(members),
            summarise_groups(cells).drop("n_cells"),
            GROUP,
            "left",
        )
        .fillna(0, ["n_users", "n_queries", "traffic"])
        .withColumn("route", group_route_expr(settings))
    )


def index_cells(
    cells: DataFrame, keys: Sequence[str] = GROUP, max_cells: int | None = None
) -> DataFrame:
    """Add ``row_index`` and ``col_index``, the zero-based dense ranks of a cell's query and user.

    If ``cells`` is materialized, pass ``max_cells``, an upper bound on the cells per matrix.
    """
    index_sources = {"row_index": "cell_query", "col_index": "user_id"}

    def index_with_window(small_groups: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        index_exprs = {
            name: dense_rank().over(window.orderBy(source)) - 1
            for name, source in index_sources.items()
        }
        return small_groups.withColumns(index_exprs)

    def index_with_join(large_groups: DataFrame) -> DataFrame:
        indexed = large_groups
        for name, source in index_sources.items():
            lookup = rank_rows(
                large_groups.select(*keys, source).distinct(), keys, [source], name
            )
            lookup = lookup.withColumn(name, (col(name) - 1).cast("int"))
            indexed = null_safe_join(indexed, lookup, [*keys, source])
        return indexed

    return route_by_size(cells, keys, index_with_window, index_with_join, max_cells)
