"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Identical shingle sets are deduplicated, so exact copies cost as much as a single document.
2. PartEnum signatures are shuffled in packed buckets. Only those shared by at least two sets are
   expanded into rows.
3. Each set prunes as many of its most frequent signatures as it can without losing a match. Sets
   that still share a signature form a candidate *group*, keyed by its smallest member, the ``hub``.
4. Sets from overlapping groups form a ``pool``, which is partitioned into blocks of bounded size.
   Two blocks are compared exactly by matrix multiplication, so set pairs never become rows.
5. Each block is first compared with itself and with the first block of its pool, which connects
   even a very large group of near duplicates in linear time. After that, two blocks are compared
   only if they share a group and could still merge two different connected components.
6. A pool that still has very many components, such as pages generated from one template, is first
   split into small groups based on how its sets differ from their common shingles.

No step introduces false negatives. Shingles are compared by 64-bit hashes and whole sets by 128-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from clicksieve.llm.batches import sizes_to_offsets, row_chunks
from clicksieve.llm.columns import (
    FINGERPRINT_TYPE,
    fingerprint,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from clicksieve.llm.partenum import PartEnum, ShingleSets
from clicksieve.llm.set_blocks import BlockComparer, block_weight
from clicksieve.llm.signature_buckets import compute_entry_ids, find_shared_signatures
from clicksieve.llm.templates import split_large_pools
from clicksieve.operators.graph import find_connected_components
from clicksieve.operators.joins import null_safe_join, bloom_filter_rows
from clicksieve.storage.scratch import ensure_deterministic_order, materialize


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_shingles: int = 1 << 16,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size`` for every input row.

    A document's shingle set contains its distinct ``width``-word n-grams, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked if the Jaccard similarity of their
    sets is at least ``threshold``. ``component_id`` is the smallest id in the connected component.
    A text that is null or has no words is never linked. Rows with null or duplicate ids are treated
    like any other document; a component with only null ids has a null ``component_id``.

    With ``count_links``, also return ``n_links``, the number of other rows each row is linked to.
    This compares all blocks in a group, so runtime is quadratic in the size of the largest group of
    non-identical near duplicates.
    """
    clustered = _assign_components(
        documents, width, threshold, count_links, block_shingles
    )
    return clustered.drop("key", "is_leader")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 1 << 16,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`cluster_near_duplicates`.

    Null ids sort last. Rows with the same id and text are deduplicated to one arbitrary row, even
    if the text has no words.
    """
    leaders = _assign_components(
        documents, width, threshold, False, block_shingles
    ).filter("is_leader")
    rows = wrap_rows(documents, key=_row_key()).dropDuplicates(["key"])
    return unwrap_rows(rows.join(leaders.select("key").distinct(), "key", "semi"))


def _row_key() -> Column:
    return fingerprint(col("doc_id"), col("text"))


def _assign_components(
    documents: DataFrame,
    width: int,
    threshold: float,
    count_links: bool,
    block_shingles: int,
) -> DataFrame:
    if width < 1:
        raise ValueError(f"width must be at least 1, got {width}")
    scheme = PartEnum(threshold)
    columns = (
        col("doc_id").cast("long"),
        _row_key().alias("key"),
        text_or_empty().alias("text"),
    )
    texts = ensure_deterministic_order(documents.select(*columns))
    rows = materialize(_summarize_shingle_sets(texts, width, scheme))
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "key")
    sets = materialize(
        rows.filter(col("n_shingles") > 0)
        .groupBy("set", "n_shingles", "entries")
        .agg(F.min(sort_key).alias("leader"), count("*").alias("copies"))
    )
    members, candidates = _find_candidates(
        find_shared_signatures(texts, sets, width, scheme), sets
    )
    comparer = BlockComparer(
        _build_candidate_shingles(texts, candidates, width), scheme, block_shingles
    )
    links, labels = _link_candidates(members, candidates, comparer, count_links)

    sets = _with_component_label(sets, labels)
    components = sets.groupBy("class").agg(
        F.min("leader").alias("leader"), F.sum("copies").alias("component_size")
    )
    sets = null_safe_join(sets.select("set", "class", "copies"), components, ["class"])
    output_cols = [
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
        coalesce(col("leader.key") == col("key"), lit(True)).alias("is_leader"),
    ]
    if count_links:
        sets = sets.join(links.groupBy("set").agg(F.sum("n").alias("n")), "set", "left")
        n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("n", lit(0))
        output_cols.append(n_links.alias("n_links"))
    return null_safe_join(rows, sets, ["set"], "left").select(
        "key", "doc_id", "n_shingles", *output_cols
    )


def _summarize_shingle_sets(
    texts: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    """Return the digest, size and band ``entries`` of each row's shingle set.

    Each entry includes ``needed``, the minimum number of signatures shared with any similar set.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in row_chunks(batches):
            sets = ShingleSets.of(chunk["text"], width)
            digests, entries = sets.digests(), scheme.entries(sets.sizes)
            entry_structs = pa.StructArray.from_arrays(
                [compute_entry_ids(digests, entries), entries.needed],
                ["entry", "needed"],
            )
            offsets = sizes_to_offsets(np.bincount(entries.sets, minlength=len(chunk)))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "key": chunk["key"],
                    "set": pa.array([digest.tobytes() for digest in digests]),
                    "n_shingles": sets.sizes,
                    "entries": pa.ListArray.from_arrays(offsets, entry_structs),
                }
            )

    return texts.mapInArrow(
        summarize_batches,
        f"doc_id long, key {FINGERPRINT_TYPE}, set binary, n_shingles long,"
        " entries array<struct<entry: long, needed: long>>",
    )


def _find_candidates(
    shared_signatures: DataFrame, sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(hub, set)`` group memberships and the candidate sets, each with its ``pool``.

    Similar sets share at least ``needed`` signatures, so their rarest shared signature is not among
    the ``needed - 1`` most frequent of either set, and those can safely be pruned.
    """
    signature_stats = shared_signatures.groupBy("signature").agg(
        count("*").alias("n_owners"), shiftright(F.min("entry"), 1).alias("hub")
    )
    counts = (
        null_safe_join(shared_signatures, signature_stats, ["signature"])
        .groupBy("entry", "n_owners", "hub")
        .count()
    )
    frequency_window = Window.partitionBy("entry").orderBy(desc("n_owners"), "hub")
    members = materialize(
        counts.withColumn("reached", F.sum("count").over(frequency_window))
        .join(sets.select("set", inline("entries")), "entry")
        .filter(col("reached") >= col("needed"))
        .select("hub", "set")
        .distinct()
        .withColumn("pool", F.min("hub").over(Window.partitionBy("set")))
    )
    groups = members.groupBy("hub").agg(
        F.min("pool").alias("pool"), count("*").alias("size")
    )
    members = null_safe_join(
        members.drop("pool"), groups.filter(col("size") > 1), ["hub"]
    )
    pools = members.groupBy("set").agg(F.min("pool").alias("pool"))
    candidates = pools.join(
        sets.select("set", "n_shingles", "copies", "leader.key"), "set"
    )
    return members.select("hub", "set"), materialize(candidates)


def _build_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Materialize ``set, copies, shingles`` for each candidate set."""

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in row_chunks(batches):
            packed = pa.array(
                ShingleSets.of(chunk["text"], width).packed(), pa.binary()
            )
            yield chunk.drop_columns("text").append_column("shingles", packed)

    filtered_texts = bloom_filter_rows(
        texts.select("key", "text"), candidates.select("key")
    )
    return materialize(
        filtered_texts.dropDuplicates(["key"])
        .join(candidates, "key")
        .select("set", "copies", "text")
        .mapInArrow(pack_shingles, "set binary, copies long, shingles binary")
    )


def _link_candidates(
    members: DataFrame, candidates: DataFrame, comparer: BlockComparer, exhaustive: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the links found and the connected components of the full similarity graph."""
    blocks = comparer.deal(candidates)
    group_blocks = materialize(
        members.join(blocks, "set").select("hub", "block").distinct()
    )
    if exhaustive:
        pairs = null_safe_join(
            group_blocks, group_blocks.withColumnRenamed("block", "other"), ["hub"]
        )
        links = comparer.compare(blocks, pairs)
        return links, _compute_components(links)

    first_pool_block = col("block").withField("part", lit(0).cast("long"))
    pairs = group_blocks.withColumn("other", explode(array("block", first_pool_block)))
    links = comparer.compare(blocks, pairs)
    labels = _compute_components(links)

    multi_block_groups = (
        group_blocks.groupBy("hub").count().filter(col("count") > 1).select("hub")
    )
    members = materialize(
        _with_component_label(
            null_safe_join(members, multi_block_groups, ["hub"], "semi"), labels
        )
    )
    group_flags = members.groupBy("hub").agg(
        (F.min("class") < F.max("class")).alias("divided")
    )
    members = materialize(
        null_safe_join(members, group_flags.filter("divided"), ["hub"], "semi")
    )
    if members.isEmpty():
        return links, labels
    candidates = materialize(
        candidates.join(members.select("set", "class").distinct(), "set")
    )
    if split := split_large_pools(candidates, comparer):
        assignments = _assign_blocks_by_component(split.seats, comparer, "hub")
        blocks = assignments.select("set", "block").distinct()
        links = links.unionByName(
            comparer.compare(blocks, _cross_component_block_pairs(assignments))
        )
        # A split pool has no internal links left to find, so treat it as one component from here on.
        resolved_pools = split.pools.withColumn(
            "settled", col("pool").cast("string").cast("binary")
        )
        candidates = null_safe_join(candidates, resolved_pools, ["pool"], "left")
        candidates = candidates.withColumn("class", coalesce("settled", "class"))
    blocks = _assign_blocks_by_component(candidates, comparer)
    pairs = _cross_component_block_pairs(members.drop("class").join(blocks, "set"))
    links = links.unionByName(comparer.compare(blocks, pairs))
    return links, _compute_components(links)


def _assign_blocks_by_component(
    candidates: DataFrame, comparer: BlockComparer, *extra_keys: str
) -> DataFrame:
    """Assign dedicated blocks to large components. Small ones share blocks under a null ``class``."""
    keys = ["class", *extra_keys]
    weights = candidates.groupBy(*keys).agg(F.sum(block_weight()).alias("weight"))
    large_component = when(col("weight") > comparer.block_shingles, col("class"))
    partition_cols = {
        "class": large_component,
        "pool": xxhash64("pool", large_component),
    }
    return comparer.deal(
        null_safe_join(candidates, weights, keys).withColumns(partition_cols), *keys
    )


def _cross_component_block_pairs(assignments: DataFrame) -> DataFrame:
    """Pair each block outside a group's largest component with the group's other blocks."""
    group_blocks = materialize(assignments.select("hub", "block", "class").distinct())
    block_counts = (
        group_blocks.filter(col("class").isNotNull()).groupBy("hub", "class").count()
    )
    largest = block_counts.groupBy("hub").agg(
        F.max(struct("count", "class"))["class"].alias("class")
    )
    outside_largest = null_safe_join(group_blocks, largest, ["hub", "class"], "anti")
    other_blocks = group_blocks.withColumnsRenamed(
        {"block": "other", "class": "other_class"}
    )
    return null_safe_join(other_blocks, outside_largest, ["hub"]).filter(
        coalesce(col("class") != col("other_class"), lit(True))
    )


def _compute_components(links: DataFrame) -> DataFrame:
    return find_connected_components(
        links.select(col("set").alias("a"), col("root").alias("b"))
    )


def _with_component_label(sets: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = sets.join(labels.withColumnRenamed("node", "set"), "set", "left")
    return labelled.withColumn("class", coalesce("component", "set")).drop("component")
