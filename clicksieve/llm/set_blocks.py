"""Exact verification step of the similarity join: compare blocks of sets by matrix product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    greatest,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from clicksieve.functions.components import label_connected_components
from clicksieve.llm.batches import (
    group_by_bucket,
    offsets_to_segment_ids,
    strings_to_buffers,
)
from clicksieve.llm.partenum import PartEnum, ShingleSets
from clicksieve.operators.joins import null_safe_join
from clicksieve.storage.scratch import materialize

# Minimum weight of a set when sizing blocks, which limits the number of sets per block.
_MIN_SET_WEIGHT = 128
_COLUMNS_PER_CHUNK = 2048


def block_weight() -> Column:
    """Return a set's contribution to the size of its block."""
    return greatest("n_shingles", lit(_MIN_SET_WEIGHT))


class BlockComparer:
    """Partitions sets into blocks of about ``block_shingles`` and compares block pairs exactly."""

    def __init__(
        self, shingles: DataFrame, scheme: PartEnum, block_shingles: int
    ) -> None:
        self.shingles = shingles
        self.scheme = scheme
        self.block_shingles = block_shingles

    def deal(self, candidates: DataFrame, *extra_cols: str) -> DataFrame:
        """Hash-partition each ``pool`` into blocks and materialize the ``(set, block)`` rows."""
        n_blocks = ceil(F.sum(block_weight()) / self.block_shingles).alias("n_blocks")
        block = struct("pool", pmod(xxhash64("set"), "n_blocks").alias("part")).alias(
            "block"
        )
        pools = candidates.groupBy("pool").agg(n_blocks)
        return materialize(
            null_safe_join(candidates, pools, ["pool"]).select(
                "set", block, *extra_cols
            )
        )

    def compare(self, blocks: DataFrame, pairs: DataFrame) -> DataFrame:
        """Compare the ``(block, other)`` pairs and materialize the ``(set, root, n)`` results.

        Within a block pair, ``n`` is the number of documents that match the set, and ``root``
        identifies its connected component.
        """
        scheme = self.scheme
        output_schema = "set binary, root binary, n long"
        pair = sort_array(array_distinct(array("block", "other"))).alias("pair")
        pairs = pairs.select(pair).distinct()
        sides = pairs.select("pair", posexplode("pair").alias("side", "block"))
        pair_members = null_safe_join(
            blocks.select("set", "block"), sides, ["block"]
        ).drop("block")
        return materialize(
            null_safe_join(pair_members, self.shingles, ["set"])
            .groupBy("pair")
            .applyInArrow(lambda group: _compare_blocks(group, scheme), output_schema)
        )


def _compare_blocks(group: pa.Table, scheme: PartEnum) -> pa.Table:
    data, offsets = strings_to_buffers(group["shingles"].combine_chunks())
    sets = ShingleSets(data.view(np.uint64), offsets // 8)
    sides = group["side"].to_numpy()
    copies = group["copies"].to_numpy()
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == sides.max())
    overlaps = _intersection_sizes(sets, left, right)
    rows, columns = np.nonzero(
        scheme.similar(overlaps, sets.sizes[left, None], sets.sizes[right])
    )
    edges = np.stack([left[rows], right[columns]])
    if not sides.any():
        edges = edges[:, edges[0] < edges[1]]
    n_matches = np.bincount(
        edges.ravel(), copies[edges[::-1].ravel()], len(sides)
    ).astype(np.int64)
    roots = group["set"].take(label_connected_components(len(sides), edges))
    return pa.table({"set": group["set"], "root": roots, "n": n_matches}).filter(
        n_matches > 0
    )


def _intersection_sizes(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes from the set-shingle incidence matrix, in chunks."""
    order = np.argsort(sets.hashes)
    hashes = sets.hashes[order]
    equals_prev = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    is_shared = equals_prev[1:] | equals_prev[:-1]
    set_ids = offsets_to_segment_ids(sets.offsets)[order[is_shared]]
    columns = np.cumsum(~equals_prev[:-1][is_shared]) - 1
    sizes = np.zeros((len(left), len(right)), np.int64)
    for _, indices in group_by_bucket(columns // _COLUMNS_PER_CHUNK):
        chunk = np.zeros(
            (len(sets.sizes), columns[indices[-1]] % _COLUMNS_PER_CHUNK + 1), np.float32
        )
        chunk[set_ids[indices], columns[indices] % _COLUMNS_PER_CHUNK] = 1
        sizes += (chunk[left] @ chunk[right].T).astype(np.int64)
    return sizes
