"""Connected components and dense cores of large graphs, using iterative joins at any graph size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from clicksieve.functions.components import label_connected_components
from clicksieve.operators.joins import null_safe_join
from clicksieve.storage.scratch import IterationCheckpointer, materialize

# Approximate number of edges that a task contracts per batch before the shuffle.
_EDGES_AT_ONCE = 50_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with an ``(a, b)`` edge to another node.

    ``component`` is an arbitrary node of the component. Each iteration merges every node into the
    locally connected node with the smallest hash (randomised contraction; Boegeholz et al., 2020),
    so even long chains need only logarithmically many iterations. Nodes are locally connected if
    the edges read by a single task connect them.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    edges = checkpointer.advance(_normalise_edges(edges))
    parent_maps = []
    while (n_edges := edges.count()) or not parent_maps:
        coalesced = edges.coalesce(math.ceil((n_edges + 1) / _EDGES_AT_ONCE))
        parent_map = materialize(_choose_parents(coalesced, seed=len(parent_maps)))
        for endpoint in ("a", "b"):
            edges = null_safe_join(
                edges, parent_map.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = edges.drop(endpoint).withColumnRenamed("parent", endpoint)
        edges = checkpointer.advance(_normalise_edges(edges))
        parent_maps.append(parent_map)

    labels = parent_maps.pop().withColumnRenamed("parent", "component")
    for parent_map in reversed(parent_maps):
        labels = null_safe_join(
            parent_map, labels.withColumnRenamed("node", "parent"), ["parent"], "left"
        )
        labels = labels.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels


def find_bipartite_core(edges: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Return the largest subset of distinct edges that meets each column's minimum degree."""
    checkpointer = IterationCheckpointer(edges.sparkSession)
    core, n_edges = edges.select(*min_degrees), None
    while True:
        for side, min_degree in min_degrees.items():
            valid_nodes = core.groupBy(side).count().filter(col("count") >= min_degree)
            core = null_safe_join(core, valid_nodes.select(side), [side], "semi")
        core = checkpointer.advance(core)
        prev_n_edges, n_edges = n_edges, core.count()
        if n_edges == prev_n_edges:
            return core


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    hash_cols = (
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_lot")
        for endpoint in ("a", "b")
    )
    return (
        edges.select("a", "b", *hash_cols)
        .mapInArrow(_find_local_parents, edges.toDF("node", "winner").schema)
        .groupBy("node")
        .agg(min_by("winner", xxhash64(lit(seed), "winner")).alias("parent"))
    )


def _find_local_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_AT_ONCE:
            yield _find_batch_parents(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _find_batch_parents(pa.concat_batches(buffer))


def _find_batch_parents(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[node_indices] = np.concatenate([edges["a_lot"], edges["b_lot"]])
    hash_order = np.argsort(hashes)
    nodes = endpoints.dictionary.take(hash_order)
    parent_indices = label_connected_components(
        len(nodes), np.argsort(hash_order)[node_indices].reshape(2, -1)
    )
    return pa.record_batch({"node": nodes, "winner": nodes.take(parent_indices)})
