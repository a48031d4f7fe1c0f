"""Build a prefix trie of conversations to find shared prefixes and the savings from reusing them.

A *node* at depth d is a distinct sequence of the first d turns, and its *members* are the
conversations that start with that sequence. Texts are never shuffled: each conversation is encoded
as a *path*, consisting of a 128-bit id and a text length for each turn.

Paths are range-partitioned into shards, so a node's members are contiguous and common prefixes do
not cause skew: a prefix shared by a third of all conversations is spread over a third of the shards.
:mod:`clicksieve.llm.turn_matrices` builds a trie for each shard. Only the nodes on a shard's first
and last path can span adjacent shards, so only these boundary nodes are merged afterwards.

A very long conversation is split into several paths. Each overflow path begins with a *stem*, a hash
of all preceding turns, so overflow paths form small tries of their own. These are aggregated first,
and their totals are propagated up to the ends of the preceding paths.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    format_string,
    lag,
    length,
    lit,
    md5,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from clicksieve.llm.columns import text_or_empty
from clicksieve.llm.turn_matrices import (
    OVERFLOW_COLUMNS,
    SHARD_NODES_SCHEMA,
    TURN_ID_BYTES,
    shard_nodes,
)
from clicksieve.operators.joins import null_safe_join, union_by_name
from clicksieve.operators.ranking import rank_rows
from clicksieve.storage.scratch import materialize, materialize_with_metric

NODE = ("conv_id", "depth")
_FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_DIGESTS_PER_BATCH = 10_000


class Trie(NamedTuple):
    """A prefix trie. Each node is keyed by its smallest member's ``conv_id`` and its ``depth``.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null for the root), ``n_convs``,
            ``n_children`` and two totals over its subtree, including the node itself: ``n_leaves``
            and ``saved_tokens``, the code points that need not be stored or encoded again.
        ends: The ``members`` that end at each node, as sorted arrays of bounded length. A node can
            have any number of these arrays, and they cover disjoint id ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = 400_000,
    path_turns: int = 1000,
) -> Trie:
    """Build a trie from ``(conv_id, turn, role, text)`` rows. Other columns are ignored.

    Turns are ordered by ``turn``, nulls first, and are equal if their role and text match. A null
    role or text is treated as empty, and a text may have any length. Rows with the same turn number,
    including exact duplicates, count as separate turns and are ordered deterministically by content.
    Rows with a null ``conv_id`` are dropped. With no conversations, the trie has no root.

    Args:
        turns: The turns of all conversations.
        conversations: Additional ``conv_id`` values. Those without turns end at the root.
        shard_turns: Maximum number of turns per task, excluding those of its longest path.
        path_turns: Maximum number of turns per path. Neither limit affects the result.
    """
    if min(shard_turns, path_turns) < 1:
        raise ValueError("shard_turns and path_turns must be at least 1")
    paths = _build_paths(turns, conversations, path_turns).withColumns(
        dict.fromkeys(OVERFLOW_COLUMNS, lit(0))
    )
    paths, max_depth = materialize_with_metric(paths, F.max("depth"))
    if max_depth:
        overflow = _summarize_overflow_paths(
            paths.filter("depth > 0"), shard_turns, path_turns
        )
        paths = null_safe_join(
            paths.drop(*OVERFLOW_COLUMNS), overflow, NODE, "left"
        ).fillna(0, list(OVERFLOW_COLUMNS))
    nodes, ends = _build_forest(paths, shard_turns)
    return Trie(nodes.filter("depth = 0 OR parent_conv_id IS NOT NULL"), ends)


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-separated ids ending there.

    Hashing is sequential, so a node's id lists all go to one task, which streams them one at a time.
    """
    ids_csv = concat_ws(",", col("members").cast("array<string>")).cast("binary")
    id_lists = trie.ends.select(
        *NODE, col("members")[0].alias("first"), ids_csv.alias("listed")
    )
    sorted_lists = (
        id_lists.repartition(*NODE).sortWithinPartitions(*NODE, "first").drop("first")
    )
    digests = sorted_lists.mapInArrow(
        _hash_id_lists, "conv_id long, depth long, ends_sha256 string"
    )
    nodes_with_digests = trie.nodes.join(digests, list(NODE), "left")
    return nodes_with_digests.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, path_turns: int
) -> DataFrame:
    """Return each ``path`` of turn ids with its text ``sizes``, starting from a stem at ``depth``.

    A full path is flagged ``goes_on`` and always has an overflow path, even if no turns remain.
    """
    role = coalesce("role", lit(""))
    conv_id = col("conv_id").cast("long").alias("conv_id")
    turn_id = unhex(md5(concat_ws(":", length(role), role, text_or_empty()))).alias(
        "id"
    )
    steps = turns.select(
        conv_id, "turn", turn_id, length(text_or_empty()).alias("size")
    )
    steps = rank_rows(
        steps.dropna(subset="conv_id"), ["conv_id"], ["turn", "id"], "position"
    )
    depth = expr(f"(position - 1) div {path_turns} * {path_turns}").alias("depth")
    sorted_steps = sort_array(collect_list(struct("position", "id", "size")))
    segments = materialize(
        steps.groupBy("conv_id", depth).agg(sorted_steps.alias("steps"))
    )

    is_full = size("steps").eqNullSafe(path_turns)
    prefix_window = Window.partitionBy("conv_id").orderBy("depth")
    prefix_hashes = (
        bit_xor(xxhash64(lit(salt), "steps")).over(prefix_window) for salt in range(2)
    )
    overflow_stems = segments.filter(is_full).select(
        "conv_id",
        col("depth") + path_turns,
        format_string("%016X%016X", *prefix_hashes),
    )
    conv_ids = union_by_name(
        *(df.select(conv_id) for df in (segments, conversations) if df is not None)
    )
    root_stems = (
        conv_ids.dropna()
        .distinct()
        .select("conv_id", lit(0), lit("00" * TURN_ID_BYTES))
    )
    return null_safe_join(
        root_stems.union(overflow_stems).toDF(*NODE, "stem"), segments, NODE, "left"
    ).select(
        *NODE,
        unhex(concat_ws("", "stem", transform("steps.id", F.hex))).alias("path"),
        coalesce(array_prepend("steps.size", 0), array(lit(0))).alias("sizes"),
        is_full.alias("goes_on"),
    )


def _summarize_overflow_paths(
    overflow_paths: DataFrame, shard_turns: int, path_turns: int
) -> DataFrame:
    """Aggregate the subtree below each full path.

    Each stem's trie is attributed only to its smallest member, to avoid double counting.
    """
    stems = _build_forest(overflow_paths, shard_turns).nodes.filter(
        "parent_conv_id IS NULL"
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(desc("depth"))
    overflow = null_safe_join(overflow_paths.select(*NODE), stems, NODE, "left").select(
        "conv_id",
        col("depth") - path_turns,
        "n_children",
        F.sum(col("n_leaves") - 1).over(bottom_up_window),
        F.sum("saved_tokens").over(bottom_up_window),
    )
    return materialize(overflow.toDF(*NODE, *OVERFLOW_COLUMNS))


def _build_forest(paths: DataFrame, shard_turns: int) -> Trie:
    """Build one trie per stem from materialized paths."""
    shards = _assign_range_shards(paths, shard_turns).groupBy("shard")
    local_nodes = materialize(shards.applyInArrow(shard_nodes, SHARD_NODES_SCHEMA))
    interior = local_nodes.filter("edge IS NULL")
    boundary = local_nodes.filter("edge IS NOT NULL")
    merged = materialize(_merge_boundary_nodes(boundary))

    def resolve_conv_id(df: DataFrame, join_key: str, output_col: str) -> DataFrame:
        lookup = merged.select(
            col("edge").alias(join_key), col("conv_id").alias(output_col)
        )
        return null_safe_join(df.drop(output_col), lookup, [join_key], "left")

    unresolved = union_by_name(interior.filter("parent_edge IS NOT NULL"), merged)
    nodes = union_by_name(
        interior.filter("parent_edge IS NULL"),
        resolve_conv_id(unresolved, "parent_edge", "parent_conv_id"),
    ).withColumn("n_children", col("n_children") + col("children_beyond"))
    ends = union_by_name(interior, resolve_conv_id(boundary, "edge", "conv_id")).filter(
        size("members") > 0
    )
    return Trie(
        nodes.select(*NODE, "parent_conv_id", *_FIGURES), ends.select(*NODE, "members")
    )


def _assign_range_shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Add ``shard``, an array of partition ids that sorts like the ``(path, conv_id)`` ranges.

    Spark balances range partitions by row count, so those with many long paths are split again.
    """
    n_turns = size("sizes")
    shard_id = array_append("shard", spark_partition_id())
    min_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    completed = []
    remaining = paths.withColumn("shard", array().cast("array<int>"))
    remaining_turns = paths.agg(F.sum(n_turns)).first()[0]
    while remaining_turns:
        n_partitions = max(min_partitions, math.ceil(2 * remaining_turns / shard_turns))
        partitioned = remaining.repartitionByRange(n_partitions, "path", "conv_id")
        remaining = materialize(partitioned.withColumn("shard", shard_id))
        shard_loads = remaining.groupBy("shard").agg(
            (F.sum(n_turns) - F.max(n_turns)).alias("load")
        )
        oversized = shard_loads.filter(col("load") > shard_turns)
        oversized, remaining_turns = materialize_with_metric(oversized, F.sum("load"))
        if remaining_turns:
            completed.append(null_safe_join(remaining, oversized, ["shard"], "anti"))
            remaining = null_safe_join(remaining, oversized, ["shard"], "semi")
    return union_by_name(*completed, remaining)


def _merge_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Merge the partial nodes on each shard's first and last path into one row per ``edge``.

    The nodes a shard continues from the previous shard form a single chain from a root. Their
    metrics need correcting: along this chain, the shard recounted existing children and recorded no
    savings for its own first conversation. The previous shard may also have counted the end of the
    chain as a leaf.
    """
    children_before = lag("n_children").over(
        Window.partitionBy("edge").orderBy("shard")
    )
    is_continued = col("children_before").isNotNull()
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("depth"))

    def sum_over_chain(value: Column) -> Column:
        return when(
            is_continued, F.sum(when(is_continued, value)).over(bottom_up_window)
        ).otherwise(0)

    corrected_cols = {
        "n_children": col("n_children") - (sum_over_chain(lit(1)) > 1).cast("int"),
        "n_leaves": col("n_leaves")
        - sum_over_chain((col("children_before") == 0).cast("int")),
        "saved_tokens": col("saved_tokens") + sum_over_chain(col("size")),
    }
    totals = (F.sum(name).alias(name) for name in (*_FIGURES, "children_beyond"))
    return (
        boundary_nodes.withColumn("children_before", children_before)
        .withColumns(corrected_cols)
        .groupBy("edge", "parent_edge", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *totals)
    )


def _hash_id_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(node_rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(node_rows)[2])
        for *_, ids_csv in node_rows:
            hasher.update(b"," + ids_csv)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    digests = (
        (*node, compute_digest(node_rows))
        for node, node_rows in groupby(rows, itemgetter(0, 1))
    )
    for chunk in iter(lambda: list(islice(digests, _DIGESTS_PER_BATCH)), []):
        yield pa.record_batch(list(zip(*chunk, strict=True)), [*NODE, "ends_sha256"])
