"""Tests for the physical plan properties that performance at scale depends on."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, repeat, spark_partition_id, when

from clicksieve.operators import ranking
from clicksieve.operators.detection import detect_groups
from clicksieve.operators.joins import null_safe_join
from clicksieve.operators.matrices import build_group_cells, count_queries_for_users
from clicksieve.queries import detection
from clicksieve.queries.defaults import SETTINGS
from clicksieve.sources.tables import Tables
from clicksieve.storage.scratch import materialize


@pytest.fixture
def final_plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_scoring_scans_log_once_with_column_pruning(spark, data_dir, final_plan):
    plan = final_plan(detection.query_divergence(spark, data_dir))
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    assert "ip:string" not in scan and "IsNotNull(query_text)" in scan
    assert "lambdafunction" not in plan and "Python" not in plan


def test_detection_shares_one_scan_between_scores_filter_and_members(spark, data_dir):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    requests_df = Tables(spark, data_dir).requests()
    detect_groups(requests_df.mapInArrow(count_rows, requests_df.schema), SETTINGS)
    assert rows_read.value == requests_df.count()


def test_folder_and_cutoff_filters_are_pushed_down(spark, data_dir, final_plan):
    tables = Tables(spark, data_dir)
    plan = final_plan(
        count_queries_for_users(tables.requests(), tables.listed_users(), SETTINGS)
    )
    assert "EqualTo(folder,current)" in plan and "GreaterThanOrEqual(req_time," in plan


def test_skew_join_applies_between_aggregations_on_join_key(
    spark, configure, final_plan
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_key = when(col("id") % 4 > 0, -1).otherwise(col("id"))
    df = spark.range(40_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))
    )


def test_skewed_user_cells_are_balanced_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    user_expr = "if(id % 3 = 0, 'no cookie', string(id)) AS user_id"
    submits_df = spark.range(90_000).selectExpr(
        user_expr, "string(id) AS query_text", "1L AS submits"
    )
    members_df = spark.range(60).selectExpr(
        "string(id) AS query_text", "'x' AS url", user_expr
    )
    partition_ids_df = build_group_cells(members_df, submits_df).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 20 * 30_000 + 40
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, final_plan):
    df = spark.range(1000, numPartitions=4).withColumn("key", col("id") % 2)
    plan = final_plan(ranking.top_n_per_group(df, ["key"], ["id"], 100, "place"))
    assert "Partial" in plan.partition("Exchange")[2]


def test_large_table_with_compressible_keys_is_not_broadcast(
    spark, configure, final_plan
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    key = repeat((col("id") % 3).cast("string"), 200).alias("key")
    df = materialize(spark.range(50_000, numPartitions=1).select(key))
    assert "Broadcast" not in final_plan(null_safe_join(df, df, ["key"], "anti"))
