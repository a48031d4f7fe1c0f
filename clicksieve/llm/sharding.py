"""Shard a corpus along a Hilbert curve over its metadata, using only built-in Spark functions.

A multi-column sort only enables data skipping on the leading column. A contiguous range of the
Hilbert curve is compact in all dimensions, so each shard covers a narrow range of every column and
a filter on any of them prunes most shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import add
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    min_by,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from clicksieve.llm.columns import unwrap_rows, text_or_empty, wrap_rows
from clicksieve.operators.ranking import rank_rows, add_running_sum
from clicksieve.session import run_concurrently
from clicksieve.storage.publish import publishing
from clicksieve.storage.scratch import materialize, materialize_with_metric, save_table

BalanceMode = Literal["bytes", "rows"]

SHARDS_DIR = "shards"
MANIFEST_DIR = "manifest"


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    balance: BalanceMode = "bytes",
    bits: int = 8,
) -> DataFrame:
    """Add each document's ``curve_index``, 0-based ``shard`` and 0-based ``slot`` in that shard.

    A document's ``size`` is its text length in UTF-8 bytes plus one, so null or empty text has size
    1. When balancing by ``bytes``, a shard's size differs from the mean by at most the largest
    document. Documents are never split, so a very long one may leave adjacent shards empty. When
    balancing by ``rows``, shard row counts differ by at most one.

    Each dimension is quantized by global rank, so it may be skewed and of any orderable type. Nulls
    sort first. Documents in the same curve cell are ordered by text hash and then by id, so
    identical texts are adjacent, though a shard boundary may fall between them. Duplicate rows get
    distinct slots. The texts are shuffled once, and the result is in curve order.

    Args:
        documents: A materialized DataFrame.
        dimensions: The metadata columns that readers will filter by.
        n_shards: Number of shards.
        balance: Whether to balance shards by byte size or by row count.
        bits: Each dimension is quantized into ``2 ** bits`` buckets.
    """
    if not dimensions or not 1 <= bits <= min(16, 63 // len(dimensions)):
        raise ValueError(
            "give at least one dimension, 1 to 16 bits for each and at most 63 in all"
        )
    if n_shards < 1 or balance not in ("bytes", "rows"):
        raise ValueError(f"cannot balance {n_shards} shards by {balance!r}")
    axis_cols = {f"value{axis}": col(name) for axis, name in enumerate(dimensions)}
    wrapped = wrap_rows(
        documents,
        size=octet_length(text_or_empty()).cast("long") + 1,
        content=xxhash64("text"),
        doc_id=col("doc_id"),
        **axis_cols,
    )
    indexed = _quantize_columns(wrapped, list(axis_cols), bits)
    indexed = with_hilbert_index(indexed, list(axis_cols), bits).drop(*axis_cols)
    ranked = rank_rows(indexed, [], ["curve_index", "content", "doc_id"], "position")

    weight = col("size") if balance == "bytes" else lit(1)
    boundaries = _compute_bucket_boundaries(
        ranked.select("position", weight).toDF("value", "weight"), n_shards
    )
    return unwrap_rows(
        _assign_buckets(ranked, "position", boundaries, n_shards),
        size=col("size"),
        curve_index=col("curve_index"),
        shard=col("run.number").cast("int"),
        slot=col("position") - col("run.start"),
    )


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add ``curve_index``, the Hilbert index of the coordinates in the ``axes`` columns.

    Coordinates must be below ``2 ** bits`` and are overwritten. From the most significant bit down,
    the lower bits are inverted or swapped to match the orientation of the enclosing sub-cube.
    Interleaving the resulting bits gives the Gray code of the index (Skilling, Programming the
    Hilbert curve, 2004).
    """
    first_axis = axes[0]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = f"getbit({axis}, {level}) = 1"
            swap_mask = f"(({first_axis} ^ {axis}) & {low_mask})"
            updates = {axis: f"{axis} ^ if({is_set}, 0, {swap_mask})"}
            updates[first_axis] = (
                f"{first_axis} ^ if({is_set}, {low_mask}, {swap_mask})"
            )
            df = df.withColumns({name: F.expr(expr) for name, expr in updates.items()})
    interleaved_bits = (
        F.expr(f"bigint(getbit({axis}, {level})) << {level * len(axes) + offset}")
        for level in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn("curve_index", reduce(add, interleaved_bits))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "curve_index", F.expr(f"curve_index ^ (curve_index >> {shift})")
        )
    return df


def describe_shards(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count, byte size and non-null min/max for every dimension."""
    return sharded.groupBy("shard").agg(
        count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
        struct(*(F.min(name).alias(name) for name in dimensions)).alias("lowest"),
        struct(*(F.max(name).alias(name) for name in dimensions)).alias("highest"),
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], root: str) -> None:
    """Publish the output of :func:`assign_shards`, partitioned by shard, along with a manifest."""
    with publishing(
        sharded.sparkSession, root, SHARDS_DIR, last=MANIFEST_DIR
    ) as staging:
        sorted_df = sharded.sortWithinPartitions("shard", "slot")
        partition_cols = [] if sharded.isEmpty() else ["shard"]
        written = save_table(sorted_df, f"{staging}/{SHARDS_DIR}", *partition_cols)
        describe_shards(written, dimensions).write.parquet(f"{staging}/{MANIFEST_DIR}")


def read_shards(
    spark: SparkSession, root: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the documents whose dimensions fall within the inclusive ``ranges``. Nulls never match.

    Shards whose min/max statistics do not overlap the ranges are pruned.
    """
    manifest, documents = (
        spark.read.parquet(f"{root}/{name}") for name in (MANIFEST_DIR, SHARDS_DIR)
    )
    for name, (low, high) in ranges.items():
        manifest = manifest.filter(
            (col("lowest")[name] <= high) & (col("highest")[name] >= low)
        )
        documents = documents.filter(col(name).between(low, high))
    shard_ids = [row["shard"] for row in manifest.select("shard").collect()]
    return documents.filter(col("shard").isin(shard_ids))


def _quantize_columns(df: DataFrame, columns: Sequence[str], bits: int) -> DataFrame:
    """Replace each column's values with their equal-frequency bucket numbers."""
    histograms = (df.groupBy(name).count().toDF("value", "weight") for name in columns)
    tasks = (
        partial(_compute_bucket_boundaries, histogram, 1 << bits)
        for histogram in histograms
    )
    for name, boundaries in zip(
        columns, run_concurrently(df.sparkSession, *tasks), strict=True
    ):
        df = _assign_buckets(df, name, boundaries, 1 << bits).withColumn(
            name, col("run.number")
        )
    return df.drop("run")


def _compute_bucket_boundaries(weighted: DataFrame, n_runs: int) -> DataFrame:
    """Range-partition distinct ``(value, weight)`` rows into buckets of roughly equal weight.

    Each row is assigned by the midpoint of its cumulative weight interval. Returns the ``number``
    and lowest value (``start``) of each non-empty bucket, of which there are at most ``n_runs``.
    """
    weighted, total = materialize_with_metric(weighted, F.sum("weight"))
    bucket_id = F.expr(
        f"cast(2 * so_far - weight AS decimal(20)) * {n_runs} div {2 * max(total, 1)}"
    )
    buckets = add_running_sum(weighted, ["value"], "weight", "so_far").groupBy(
        bucket_id.alias("number")
    )
    return materialize(buckets.agg(min_by("value", "so_far").alias("start")))


def _assign_buckets(
    df: DataFrame, value_col: str, boundaries: DataFrame, n_runs: int
) -> DataFrame:
    """Add each row's bucket as ``run``, by binary search for ``value_col`` in ``boundaries``."""
    boundary_array = boundaries.agg(
        sort_array(collect_list(struct("number", "start")))
    ).scalar()
    df = df.withColumns({"runs": boundary_array, "found": lit(0)})
    for level in reversed(range((n_runs - 1).bit_length())):
        probe = f"found + {1 << level}"
        df = df.withColumn(
            "found",
            F.expr(f"if(get(runs, {probe}).start <= {value_col}, {probe}, found)"),
        )
    return df.withColumn("run", get("runs", col("found"))).drop("runs", "found")
