"""Tests that sketch estimates stay within their documented error bounds."""

import pytest
from pyspark.sql.functions import col, lit, when

from clicksieve.operators import GROUP, sketches
from clicksieve.queries import detection_sql, screening, screening_sql
from tests.builders import make_df
from tests.compare import collect_rows, run_sql, tuples


def assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[key] - n) <= max(1, 0.05 * n) for key, n in exact.items())


def index_column_by(rows: list[dict], keys: tuple[str, ...], value_col: str) -> dict:
    return {tuple(row[key] for key in keys): row[value_col] for row in rows}


def test_distinct_clickers(spark, data_dir):
    exact = [
        row
        for row in run_sql(detection_sql.CLICK_HISTOGRAM, data_dir)
        if row["cur_clicks"]
    ]
    approx = collect_rows(screening.approx_distinct_clickers(spark, data_dir))
    keys = (*GROUP, "cur_clicks")
    assert_close_counts(
        index_column_by(approx, keys, "approx_users"),
        index_column_by(exact, keys, "n_users"),
    )
    assert all(row["candidate"] == (row["approx_users"] > 85) for row in approx)


def test_distinct_count_handles_high_cardinality_and_empty_user_id(spark):
    in_large_group = col("id") > 0
    observations_df = spark.range(300_001).select(
        in_large_group.cast("string").alias("query_text"),
        lit(None).cast("string").alias("url"),
        when(in_large_group, col("id").cast("string")).otherwise("").alias("user_id"),
        lit(1).alias("n_clicks"),
    )
    approx = dict(
        tuples(sketches.screen_bins(observations_df, 100), "query_text", "approx_users")
    )
    assert approx["false"] == 1 and abs(approx["true"] - 300_000) < 15_000


def test_rolling_users(spark, data_dir):
    exact = run_sql(screening_sql.EXACT_ROLLING_USERS, data_dir)
    approx = collect_rows(screening.approx_rolling_users(spark, data_dir))
    keys = ("query_text", "day_start", "n_requests")
    for metric in ("day_users", "week_users"):
        assert_close_counts(
            index_column_by(approx, keys, metric), index_column_by(exact, keys, metric)
        )


def test_heavy_hitters(spark, data_dir):
    keys = ("feature", "feature_value", "total")
    exact = index_column_by(
        run_sql(screening_sql.EXACT_VALUE_COUNTS, data_dir), keys, "n_requests"
    )
    heavy_hitters = collect_rows(screening.approx_heavy_hitters(spark, data_dir))
    approx = index_column_by(heavy_hitters, keys, "approx_requests")
    assert {key for key, n in exact.items() if n >= 0.005 * key[2]} <= approx.keys()
    for key, estimate in approx.items():
        assert (
            exact[key] >= 0.004 * key[2]
            and abs(estimate - exact[key]) <= 0.001 * key[2]
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    user_agent = (
        when(bucket < 50, "")
        .when(bucket < 89, "just too rare")
        .when(bucket > 1000, col("id").cast("string"))
    )
    actual_df = sketches.find_heavy_hitters(
        spark.range(400_000).select(user_agent.alias("ua")), ["ua"]
    )
    ((feature, feature_value, estimate, total),) = tuples(actual_df)
    assert (feature, feature_value, total) == ("ua", "", 400_000) and abs(
        estimate - 2000
    ) <= 400


@pytest.mark.parametrize("agents", [[], [None]], ids=["no rows", "no values"])
def test_no_heavy_hitters(spark, agents):
    assert (
        sketches.find_heavy_hitters(
            make_df(spark, "ua string", zip(agents)), ["ua"]
        ).collect()
        == []
    )


def test_user_quantiles(spark, data_dir):
    exact = run_sql(screening_sql.EXACT_USER_ACTIVITY, data_dir)
    approx = collect_rows(screening.approx_user_quantiles(spark, data_dir))
    assert len(approx) == 2 * 3 * 3
    for row in approx:
        values = [
            user[row["metric"]] for user in exact if user["cohort"] == row["cohort"]
        ]
        pct_below = (
            100 * sum(value < row["approx_value"] for value in values) / len(values)
        )
        pct_at_or_below = (
            100 * sum(value <= row["approx_value"] for value in values) / len(values)
        )
        assert row["n_users"] == len(values) and row["approx_value"] in values
        assert pct_below - 0.5 <= row["percentile"] <= pct_at_or_below + 0.5
