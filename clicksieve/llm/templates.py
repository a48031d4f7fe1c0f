"""Split large pools of sets that are all near the similarity threshold, such as templated pages.

Signatures cannot distinguish these sets because they share most of their shingles. Each set is
therefore represented by its *differences*: its symmetric difference with the pool's *core*, the
shingles found in a majority of its sets. This preserves the symmetric difference between any two
sets, so a set that is far from the core can only match one that shares many of its differences.
Their rarest shared difference is the blocking key of a small group in which the pair is compared
(prefix filtering; Xiao et al., 2008). No match is lost, regardless of the choice of core.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from clicksieve.llm.batches import strings_to_buffers
from clicksieve.llm.set_blocks import BlockComparer, block_weight
from clicksieve.operators.joins import null_safe_join, union_by_name
from clicksieve.storage.scratch import materialize, materialize_with_metric

# A pool counts as large if it has more than this many blocks outside its largest class.
_LARGE_POOL_BLOCKS = 4
_GROUP_KEYS = ("pool", "difference")


class PoolSplit(NamedTuple):
    """The ``pools`` that were split and the assignments of their sets to new groups.

    ``seats`` has one row per set and group. Its ``hub`` column identifies the group, and its
    ``pool`` column is reassigned to pack small groups into blocks.
    """

    pools: DataFrame
    seats: DataFrame


def split_large_pools(
    candidates: DataFrame, comparer: BlockComparer
) -> PoolSplit | None:
    """Split large pools into small groups that together cover every match between their classes.

    ``candidates`` is a materialised table of ``set, n_shingles, pool, class``. A pool is only split
    if that reduces the estimated number of comparisons. Returns None if there are no large pools.
    """
    pool_costs = _estimate_comparison_cost(candidates, comparer, "pool").filter(
        col("outside") > _LARGE_POOL_BLOCKS
    )
    large_pools, n_large_pools = materialize_with_metric(
        pool_costs.select("pool", "work"), count("*")
    )
    if not n_large_pools:
        return None
    sets = candidates.select("set", "n_shingles", "pool", "class")
    sets = null_safe_join(sets, large_pools, ["pool"], "semi")
    assignments = materialize(
        _assign_prefix_groups(
            _with_core_differences(sets, comparer.shingles), comparer.scheme.ratio
        )
    )

    groups = materialize(
        _estimate_comparison_cost(assignments, comparer, *_GROUP_KEYS).filter(
            col("outside") > 0
        )
    )
    split_costs = groups.groupBy("pool").agg(F.sum("work").alias("work_after"))
    improved_pools = large_pools.join(split_costs, "pool", "left").filter(
        "coalesce(work_after, 0) < work"
    )
    split_pools = materialize(improved_pools.select("pool"))
    assignments = null_safe_join(
        assignments,
        null_safe_join(groups, split_pools, ["pool"], "semi"),
        _GROUP_KEYS,
        "semi",
    )
    assignments, total_weight = materialize_with_metric(
        assignments, F.sum(block_weight())
    )
    group_id = xxhash64(*_GROUP_KEYS)
    n_pools = 1 + math.ceil(2 * total_weight / comparer.block_shingles)
    return PoolSplit(
        split_pools,
        assignments.withColumns({"hub": group_id, "pool": pmod(group_id, n_pools)}),
    )


def _estimate_comparison_cost(
    sets: DataFrame, comparer: BlockComparer, *group_cols: str
) -> DataFrame:
    """Estimate each group's blocks ``outside`` its largest class and its comparisons (``work``)."""
    n_blocks = (F.sum(block_weight()) / comparer.block_shingles).alias("size")
    blocks_outside = F.sum("size") - F.max("size")
    cost = (F.sum("size") * greatest(blocks_outside, lit(1))).alias("work")
    class_sizes = sets.groupBy(*group_cols, "class").agg(n_blocks)
    return class_sizes.groupBy(*group_cols).agg(blocks_outside.alias("outside"), cost)


def _with_core_differences(sets: DataFrame, shingles: DataFrame) -> DataFrame:
    """Add ``differences``, the symmetric difference between each set and its pool's core.

    A core is at most twice the size of the average set in its pool.
    """

    @arrow_udf("array<long>")
    def unpack_shingles(packed: pa.Array) -> pa.Array:
        data, offsets = strings_to_buffers(packed)
        return pa.ListArray.from_arrays(offsets // 8, data.view(np.int64))

    with_shingles = sets.join(shingles.drop("copies"), "set").withColumn(
        "shingles", unpack_shingles("shingles")
    )
    shingle_counts = with_shingles.select("pool", explode("shingles").alias("shingle"))
    shingle_counts = shingle_counts.groupBy("pool", "shingle").agg(
        count("*").alias("n_holders")
    )
    shared_shingles = null_safe_join(
        shingle_counts.filter("n_holders > 1"), sets.groupBy("pool").count(), ["pool"]
    )
    cores = shared_shingles.filter("2 * n_holders > count").groupBy("pool")
    cores = materialize(cores.agg(collect_list("shingle").alias("core")))
    core = coalesce("core", array())
    differences = concat(array_except("shingles", core), array_except(core, "shingles"))
    with_cores = null_safe_join(with_shingles, cores, ["pool"], "left")
    return materialize(
        with_cores.select(*sets.columns, differences.alias("differences"))
    )


def _assign_prefix_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and ``difference`` that could be the rarest it shares with a match.

    Two matching sets share at least as many differences as the sum of their ``excess`` values.
    That overlap must fit in each set's ``room``, the number of its differences from the rarest
    shared one onwards. Both measures are scaled to integers. A null difference groups the sets
    that can match without sharing any.
    """
    scale = threshold.denominator + threshold.numerator
    tolerance = threshold.denominator - threshold.numerator
    excess = size("differences").cast("long") * scale - col("n_shingles") * tolerance
    sets, output_cols = (
        sets.withColumn("excess", excess),
        sets.drop("differences").columns,
    )
    exploded = sets.withColumn("difference", explode("differences")).drop("differences")
    frequency_window = Window.partitionBy("set").orderBy(desc("count"), "difference")
    max_overlap = row_number().over(frequency_window).cast("long") * 2 * scale
    shared = null_safe_join(
        exploded,
        exploded.groupBy(*_GROUP_KEYS).count().filter("count > 1"),
        _GROUP_KEYS,
    )
    candidates = union_by_name(
        shared.withColumn("room", max_overlap), sets.drop("differences")
    ).fillna({"room": 0})

    # In any matching pair, the set with the smaller excess satisfies 2 * excess <= room.
    group_bounds = candidates.filter("2 * excess <= room").groupBy(*_GROUP_KEYS)
    group_bounds = group_bounds.agg(
        F.min("excess").alias("least"), expr("max(room - excess) AS spare")
    )
    eligible = null_safe_join(candidates, group_bounds, _GROUP_KEYS).filter(
        "excess + least <= room AND excess <= spare"
    )
    return eligible.select(*output_cols, "difference")
