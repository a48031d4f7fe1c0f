"""Skew-aware ranking for groups that may be too large for one task.

A window function sorts each group in a single task, so groups are routed by size: those that fit
in a task use a window, and only the oversized ones use a distributed sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id

from clicksieve.operators.joins import null_safe_join
from clicksieve.settings import max_task_rows
from clicksieve.storage.scratch import (
    materialize,
    materialize_with_metric,
    with_unique_ids,
)

SortOrder = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]


def get_max_count(rows: DataFrame, count: Column | str) -> int:
    """Return the maximum of the ``count`` column, or 0 if there are no rows."""
    return rows.agg(F.max(count)).first()[0] or 0


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in column ``name``.

    Spark limits every partition to ``n`` rows per group before the shuffle, as long as ``n`` is
    within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= n)


def route_by_size(
    rows: DataFrame,
    keys: Sequence[str],
    single_task_transform: Transform,
    distributed_transform: Transform,
    largest: int | None = None,
) -> DataFrame:
    """Apply a single-task transform to small groups and its distributed equivalent to the rest.

    If ``rows`` is already materialized, pass an upper bound on the group size as ``largest``; the
    total row count is sufficient. Groups are counted only if that bound exceeds the task limit.
    """
    if largest is None:
        rows, largest = materialize_with_metric(rows, F.count("*"))
    row_limit = max_task_rows(rows.sparkSession)
    if largest <= row_limit:
        return single_task_transform(rows)
    group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    oversized_keys = group_sizes.filter(col("group_rows") > row_limit).select(*keys)
    oversized_keys, n_oversized = materialize_with_metric(oversized_keys, F.count("*"))
    if not n_oversized:
        return single_task_transform(rows)
    small_groups, oversized_groups = (
        null_safe_join(rows, oversized_keys, keys, how) for how in ("anti", "semi")
    )
    return single_task_transform(small_groups).unionByName(
        distributed_transform(oversized_groups)
    )


def rank_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    name: str,
    largest: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, or over the whole table if ``keys`` is empty.

    See :func:`route_by_size` for ``largest``.
    """

    def rank_with_window(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(name, row_number.cast("bigint"))

    def rank_distributed(df: DataFrame) -> DataFrame:
        return _rank_by_ranges(df, keys, order, name)

    return (
        route_by_size(rows, keys, rank_with_window, rank_distributed, largest)
        if keys
        else rank_distributed(rows)
    )


def add_running_sum(
    rows: DataFrame, order: SortOrder, weight: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``weight`` over the whole table, including the current row."""
    partitioned = _place_in_ranges(rows, order)
    partition_running_sum = F.sum(weight).over(
        Window.partitionBy("range").orderBy("place")
    )
    offsets = _compute_range_offsets(partitioned, [], F.sum(weight))
    with_offsets = null_safe_join(
        partitioned.withColumn(name, partition_running_sum), offsets, ["range"]
    )
    return with_offsets.select(*rows.columns, (col("before") + col(name)).alias(name))


def compute_exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute each group's median of ``value_col`` without collecting its values in one place.

    ``rows`` is read several times, so pass a materialized DataFrame.
    """
    non_null_rows = rows.select(*keys, value_col).filter(col(value_col).isNotNull())
    ranked = rank_rows(
        non_null_rows, keys, [value_col], "position", largest=rows.count()
    )
    is_middle_row = (2 * col("position") - col("count")).between(0, 2)
    middle_rows = null_safe_join(
        ranked, non_null_rows.groupBy(*keys).count(), keys
    ).filter(is_middle_row)
    return middle_rows.groupBy(*keys).agg(avg(value_col).alias(name))


def _rank_by_ranges(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Rank rows by their position in a range partition plus their group's rows in earlier ones."""
    partitioned = _place_in_ranges(rows, [*keys, *order])
    rank = col("before") + col("place") - col("first_place") + 1
    with_offsets = null_safe_join(
        partitioned,
        _compute_range_offsets(partitioned, keys, F.count("*")),
        [*keys, "range"],
    )
    return with_offsets.select(*rows.columns, rank.alias(name))


def _place_in_ranges(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition, sort and materialize the rows.

    Adds ``range``, the partition ID, and ``place``, a row ID that is consecutive in each partition.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return with_unique_ids(
        sorted_rows.withColumn("range", spark_partition_id()), "place"
    )


def _compute_range_offsets(
    partitioned: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Compute each group's first row ID and offset in each range partition.

    The offset, ``before``, is the group's total of ``agg_expr`` over the preceding partitions. The
    result is materialized so that Spark knows it is small and avoids shuffling ``partitioned``.
    """
    partition_totals = partitioned.groupBy(*keys, "range").agg(
        F.min("place").alias("first_place"), agg_expr.alias("amount")
    )
    running_total = F.sum("amount").over(Window.partitionBy(*keys).orderBy("range"))
    return materialize(
        partition_totals.withColumn("before", running_total - col("amount")).drop(
            "amount"
        )
    )
