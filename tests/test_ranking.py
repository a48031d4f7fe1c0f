import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from clicksieve.operators import ranking
from clicksieve.operators.matrices import index_cells
from clicksieve.settings import MAX_TASK_ROWS
from tests.builders import EDGE_CASE_TEXTS, cells, make_df
from tests.compare import tuples

VALUES = {
    "hot": random.Random(0).sample(range(10_000), 2000),
    None: [5, 3, 9],
    "single": [7],
}


@pytest.fixture(params=[10, 10_000], ids=["across tasks", "by window"])
def rows(spark, configure, request):
    configure(MAX_TASK_ROWS, request.param)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pairs = ((key, value) for key, values in VALUES.items() for value in values)
    return make_df(spark, "key string, value bigint", pairs)


def test_ranks_within_groups(rows):
    expected = {
        (key, value, rank)
        for key, values in VALUES.items()
        for rank, value in enumerate(sorted(values, reverse=True), start=1)
    }
    assert (
        set(tuples(ranking.rank_rows(rows, ["key"], [desc("value")], "rank")))
        == expected
    )


def test_median_ignores_nulls_and_counts_duplicates(spark, rows):
    extra_df = make_df(
        spark, "key string, value bigint", [("single", None), *[("hot", 1)] * 900]
    )
    medians_df = ranking.compute_exact_median(
        rows.union(extra_df), ["key"], "value", "median"
    )
    expected = {
        "hot": statistics.median(VALUES["hot"] + [1] * 900),
        None: 5,
        "single": 7,
    }
    assert dict(tuples(medians_df)) == expected


def test_global_rank_orders_strings_by_code_point(spark):
    texts_df = make_df(spark, "text string", [(text,) for text in EDGE_CASE_TEXTS])
    ranked_df = ranking.rank_rows(texts_df, [], ["text"], "rank")
    assert tuples(ranked_df, "rank", "text") == list(
        enumerate(sorted(EDGE_CASE_TEXTS), start=1)
    )


def test_running_sum_carries_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = sorted(VALUES["hot"])
    weighted_df = make_df(
        spark, "value bigint, weight bigint", [(v, v % 7) for v in VALUES["hot"]]
    )
    running_sums_df = ranking.add_running_sum(
        weighted_df, ["value"], "weight", "so_far"
    )
    expected = zip(values, accumulate(value % 7 for value in values), strict=True)
    assert tuples(running_sums_df, "value", "so_far") == list(expected)


@pytest.fixture
def range_sorted(monkeypatch):
    """Capture the rows of each DataFrame that is sorted using range partitioning."""
    captured_rows = []
    original_fn = ranking._place_in_ranges

    def capture_rows(df, order):
        captured_rows.append(tuples(df))
        return original_fn(df, order)

    monkeypatch.setattr(ranking, "_place_in_ranges", capture_rows)
    return captured_rows


def test_many_small_groups_are_not_range_partitioned(spark, configure, range_sorted):
    configure(MAX_TASK_ROWS, 10)
    df = spark.range(1000).withColumn("key", col("id") % 100)
    ranked_df = ranking.rank_rows(df, ["key"], ["id"], "rank")
    assert tuples(ranked_df, "id", "rank") == [(n, n // 100 + 1) for n in range(1000)]
    assert ranking.compute_exact_median(df, ["key"], "id", "median").count() == 100
    assert not range_sorted


def test_only_long_axis_of_oversized_matrix_is_range_partitioned(
    spark, configure, range_sorted
):
    configure(MAX_TASK_ROWS, 10)
    queries = [f"q{n:02}" for n in range(30)]
    groups = {f"small {n}": {"u": {"a": 1, "b": 1}, "v": {"b": 1}} for n in range(20)}
    groups["tall"] = {"v": dict.fromkeys(queries, 1), "w": {"q07": 1}}
    indexed_df = index_cells(cells(spark, groups))

    assert range_sorted == [[("tall", None, query) for query in queries]]
    assert tuples(
        indexed_df, "query_text", "user_id", "cell_query", "col_index", "row_index"
    ) == [
        (
            name,
            user,
            query,
            col_index,
            sorted(set().union(*matrix.values())).index(query),
        )
        for name, matrix in sorted(groups.items())
        for col_index, user in enumerate(matrix)
        for query in matrix[user]
    ]
