"""Exact top-k search by inner product with a pivot-distance index (Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance from it. A range of such distances is an
*annulus*. By the triangle inequality, a query is at least ``gap`` away from every vector in an
annulus, so no score there exceeds ``(|query|^2 + largest |vector|^2 - gap^2) / 2``. A query probes
annuli in descending order of this bound, and stops at the first that is below its k-th best score.

The pivot count grows with the square root of the row count, so the fraction of rows scanned per
query shrinks as the table grows. Annuli are split into *tiles*, and consecutive tiles form a *tile
group* (the ``shelf`` column). A query is shuffled once per tile group, however many of its tiles it
probes, and a task holds one tile group and one hash bucket of queries (the ``band`` column).

Pruning depends on the data: the bounds skip nearly everything for clustered vectors, and nothing
for high-dimensional uniform noise. Results are exact either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    floor,
    forall,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from clicksieve.llm.batches import group_by_bucket, sizes_to_offsets
from clicksieve.llm.columns import sample_by_hash
from clicksieve.operators.joins import repartition_for_fan_out
from clicksieve.operators.ranking import top_n_per_group
from clicksieve.storage.scratch import IterationCheckpointer, with_unique_ids

_BLOCK_QUERIES = 512
# Approximate limit on the number of vector components per tile group and per query bucket.
_TASK_COMPONENTS = 1 << 22
# The tiles that a query probes in a tile group are encoded as a bitmask in a long.
_MOST_SHELF_TILES = 63
_SHELVES_PER_CORE = 4
_LEAST_PIVOTS = 64
_MOST_PIVOTS = 2048
_SAMPLE_ROWS_PER_PIVOT = 160
_POINTS_AT_ONCE = 2048
_FIRST_ROUND_ANNULI = 4
_GROWTH_PER_ROUND = 8
_PIVOT_STEPS = 8
# Bounds are widened by this fraction of their squared terms, which covers all rounding errors.
_SLACK = 1e-9
_NO_SCORE = np.iinfo(np.int64).min
_KEYED = "vec_id long, vector array<long>, annulus long, distance double, square double"
_VISITS = (
    "shelf long, slots long, query long, vec_id long, vector array<long>, floor long"
)
_HITS = "query long, query_id long, vec_id long, score long"


@dataclass(frozen=True)
class AnnulusDirectory:
    """Index metadata, with at most ``n_pivots * n_rings`` entries in each array."""

    pivots: np.ndarray
    radii: np.ndarray
    numbers: np.ndarray
    pivot_of: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    largest_square: np.ndarray
    n_tiles: np.ndarray

    def score_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        queries = queries.astype(float)
        pivot_dist = np.stack(
            [np.linalg.norm(queries - p, axis=1) for p in self.pivots], axis=1
        )
        pivot_dist = pivot_dist[:, self.pivot_of]
        gap = np.maximum(
            np.maximum(pivot_dist - self.outer, self.inner - pivot_dist), 0
        )
        sq_norms = np.square(queries).sum(axis=1, keepdims=True) + self.largest_square
        return (sq_norms - gap**2) / 2 + _SLACK * (
            sq_norms + pivot_dist**2 + self.outer**2
        )


@dataclass(frozen=True)
class PivotIndex:
    """The annulus directory and a materialized ``(tile, vec_id, vector)`` row for every vector.

    Tiles are numbered consecutively from 0 in annulus order, with ``shelf_tiles`` per tile group.
    """

    annuli: AnnulusDirectory
    tiles: DataFrame
    shelf_tiles: int


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(vec_id, vector)`` with ``floor(scale * x)`` for each component of ``embedding``.

    Drops all other columns, and rows with a null id, a null vector, or a null or non-finite
    component. A component too large for exact scores makes :func:`search` fail.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def choose_pivot_count(n_rows: int) -> int:
    """Return the pivot count for a table: 64 up to about 250,000 rows, and 2,048 at most."""
    return min(max(math.isqrt(n_rows) // 8, _LEAST_PIVOTS), _MOST_PIVOTS)


def build_index(
    vectors: DataFrame,
    n_pivots: int | None = None,
    n_rings: int = 4,
    sample_rows: int = 50_000,
    tile_rows: int = 2048,
) -> PivotIndex:
    """Index all integer ``(vec_id, vector)`` rows. Shorter vectors are treated as zero-padded.

    Pivots and ring radii are fitted on at most ``sample_rows`` vectors, which affects speed only.
    Each annulus is hash-partitioned into tiles of about ``tile_rows`` rows, even if all its vectors
    are equal. ``n_pivots`` defaults to :func:`choose_pivot_count`.
    """
    vectors = vectors.select("vec_id", "vector")
    n_rows, width = vectors.agg(
        count("*"), coalesce(F.max(size("vector")), lit(0))
    ).first()
    n_pivots = n_pivots or choose_pivot_count(n_rows)
    sample = sample_by_hash(
        vectors, n_rows, min(sample_rows, _SAMPLE_ROWS_PER_PIVOT * n_pivots)
    )
    sample = _to_padded_matrix(sample.toArrow()["vector"].combine_chunks(), width)
    pivots, radii = _fit_pivots(sample, n_pivots, n_rings)
    keyed = with_unique_ids(_with_index_keys(vectors, pivots, radii), "entry")
    annulus_stats = keyed.groupBy("annulus").agg(
        F.min("distance").alias("inner"),
        F.max("distance").alias("outer"),
        F.max("square").alias("largest_square"),
        ceil(count("*") / tile_rows).alias("n_tiles"),
    )
    annulus_ids, *stats = (
        col.to_numpy() for col in annulus_stats.toArrow().sort_by("annulus")
    )
    annuli = AnnulusDirectory(
        pivots, radii, annulus_ids, annulus_ids // n_rings, *stats
    )
    spark = vectors.sparkSession
    offsets = sizes_to_offsets(annuli.n_tiles)
    tile_ranges = pa.table(
        {"annulus": annulus_ids, "first_tile": offsets[:-1], "n_tiles": annuli.n_tiles}
    )
    tile = (F.col("first_tile") + pmod(xxhash64("entry"), "n_tiles")).alias("tile")
    joined = keyed.join(broadcast(spark.createDataFrame(tile_ranges)), "annulus")
    tiles_per_group = min(
        _MOST_SHELF_TILES,
        _TASK_COMPONENTS // (tile_rows * max(width, 1)),
        int(offsets[-1]) // (_SHELVES_PER_CORE * spark.sparkContext.defaultParallelism),
    )
    return PivotIndex(
        annuli, joined.select(tile, "vec_id", "vector"), max(tiles_per_group, 1)
    )


def search(index: PivotIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return up to ``k`` top inner products per query as ``query_id, rank, vec_id, score``.

    ``queries`` holds any number of ``(vec_id, vector)`` rows. A query never matches a row with its
    own id, and ties go to the smaller id. Query rows are deduplicated; duplicate indexed rows are
    ranked separately. Raises ``OverflowError`` if norms are so large that a score could overflow
    64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    spark = queries.sparkSession
    queries = _number_queries_by_annulus(
        queries.select("vec_id", "vector").distinct(), index.annuli
    )
    n_buckets = (
        queries.count() * max(index.annuli.pivots.shape[1], 1) // _TASK_COMPONENTS + 1
    )
    checkpointer = IterationCheckpointer(spark)
    top_k = spark.createDataFrame([], f"{_HITS}, rank int").limit(0)
    start, stop = 0, _FIRST_ROUND_ANNULI
    while start < len(index.annuli.numbers):
        thresholds = top_k.filter(F.col("rank") == k).select(
            "query", F.col("score").alias("floor")
        )
        probes = _plan_probes(
            queries.join(thresholds, "query", "left"), index, start, stop
        )
        candidates = _execute_probes(probes, index, n_buckets, k).unionByName(
            top_k.drop("rank")
        )
        top_k = top_n_per_group(
            candidates, ["query"], [desc("score"), "vec_id"], k, "rank"
        )
        top_k = checkpointer.advance(top_k)
        start, stop = stop, stop * _GROWTH_PER_ROUND
    return top_k.select("query_id", "rank", "vec_id", "score")


def _with_index_keys(
    vectors: DataFrame, pivots: np.ndarray, radii: np.ndarray
) -> DataFrame:
    """Add each vector's ``annulus``, its ``distance`` from the pivot and its squared norm."""
    width = pivots.shape[1]
    n_rings = radii.shape[1] + 1

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_padded_matrix(batch["vector"], width).astype(float)
            pivot, distance = _find_nearest_pivots(points, pivots)
            annulus = pivot * n_rings + (distance[:, None] > radii[pivot]).sum(axis=1)
            keys = {
                "annulus": annulus,
                "distance": distance,
                "square": np.square(points).sum(1),
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"], **keys}
            )

    return vectors.mapInArrow(add_keys, _KEYED)


def _number_queries_by_annulus(
    queries: DataFrame, annuli: AnnulusDirectory
) -> DataFrame:
    """Materialize the queries with a unique ``query`` id assigned in annulus order."""
    keyed = _with_index_keys(queries, annuli.pivots, annuli.radii)
    return with_unique_ids(
        keyed.orderBy("annulus", "vec_id").select("vec_id", "vector"), "query"
    )


def _plan_probes(
    queries: DataFrame, index: PivotIndex, start: int, stop: int
) -> DataFrame:
    """Route each query to the tile groups of its annuli ranked ``[start, stop)`` by score bound.

    Annuli whose bound is below the query's score threshold (``floor``) are pruned. ``slots`` is a
    bitmask of the tiles to probe within the group.
    """
    annuli = index.annuli
    tiles_per_group = index.shelf_tiles
    offsets = sizes_to_offsets(annuli.n_tiles)

    def plan_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.concat_batches(list(batches)).select(columns)
        bounds = annuli.score_bounds(
            _to_padded_matrix(block["vector"], annuli.pivots.shape[1])
        )
        ranks = np.argsort(np.argsort(-bounds, kind="stable"))
        thresholds = block["floor"].fill_null(_NO_SCORE).to_numpy()
        should_probe = (
            (ranks >= start) & (ranks < stop) & (bounds >= thresholds[:, None])
        )
        for group_id, first_tile in enumerate(range(0, offsets[-1], tiles_per_group)):
            tiles = np.arange(
                first_tile, min(first_tile + tiles_per_group, offsets[-1])
            )
            masks = should_probe[:, np.searchsorted(offsets, tiles, "right") - 1] @ (
                1 << (tiles - first_tile)
            )
            if len(rows := np.flatnonzero(masks)):
                routing = {"shelf": np.full(len(rows), group_id), "slots": masks[rows]}
                yield pa.record_batch(
                    routing | {name: block[name].take(rows) for name in columns}
                )

    columns = ["query", "vec_id", "vector", "floor"]
    blocks = queries.selectExpr(*columns, f"query div {_BLOCK_QUERIES} AS block")
    return (
        repartition_for_fan_out(blocks, "block")
        .groupBy("block")
        .applyInArrow(plan_block, _VISITS)
    )


def _execute_probes(
    probes: DataFrame, index: PivotIndex, n_buckets: int, k: int
) -> DataFrame:
    """Return the top ``k`` matches per query and tile group that meet the query's threshold.

    This must not be a join: Spark estimates the probes to be as small as the queries they are
    derived from, and would collect them all on the driver for a broadcast.
    """
    probes = probes.withColumn("band", pmod(xxhash64("query"), lit(n_buckets)))
    tiles = index.tiles.selectExpr(
        f"tile div {index.shelf_tiles} AS shelf",
        f"tile % {index.shelf_tiles} AS slot",
        f"explode(sequence(0L, {n_buckets - 1}L)) AS band",
        "vec_id",
        "vector",
    )
    keys = ("shelf", "band")
    probe_groups, tile_groups = (
        repartition_for_fan_out(df, *keys).groupBy(*keys) for df in (probes, tiles)
    )
    cogrouped = probe_groups.cogroup(tile_groups)
    return cogrouped.applyInArrow(
        lambda left, right: _score_tile_group(left, right, k), _HITS
    )


def _score_tile_group(probes: pa.Table, tiles: pa.Table, k: int) -> pa.Table:
    """Score tiles in order, raising a query's threshold once it has ``k`` matches."""
    if not len(probes) or not len(tiles):
        return pa.table({})
    tiles = tiles.sort_by([("slot", "ascending"), ("vec_id", "ascending")])
    sizes = pc.list_value_length(tiles["vector"]).to_numpy()
    row_slots = tiles["slot"].to_numpy()
    queries = _to_padded_matrix(probes["vector"].combine_chunks(), sizes.max())
    query_ids = probes["vec_id"].to_numpy()
    slot_masks = probes["slots"].to_numpy()
    thresholds = probes["floor"].fill_null(_NO_SCORE).to_numpy().copy()

    top_k = np.empty((3, 0), np.int64)
    for slot in np.unique(row_slots):
        if not len(probe_rows := np.flatnonzero(slot_masks & (1 << slot))):
            continue
        start, end = np.searchsorted(row_slots, [slot, slot + 1])
        ids = tiles["vec_id"][start:end].to_numpy()
        width = sizes[start:end].max()
        points = _to_padded_matrix(tiles["vector"][start:end].combine_chunks(), width)
        candidates = [top_k]
        for block in np.array_split(
            probe_rows, math.ceil(len(probe_rows) / _BLOCK_QUERIES)
        ):
            scores = _exact_inner_products(queries[block, :width], points)
            meets_threshold = scores.max(axis=1) >= thresholds[block]
            block = block[meets_threshold]
            scores = scores[meets_threshold]
            scores[
                (query_ids[block, None] == ids) | (scores < thresholds[block, None])
            ] = _NO_SCORE
            rows, columns = _top_k_indices(scores, k)
            candidates.append(
                np.stack([block[rows], ids[columns], scores[rows, columns]])
            )
        top_k = np.hstack(candidates)
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(top_k[0], top_k[0])
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
    rows, ids, scores = top_k
    query_columns = {"query": probes["query"].take(rows), "query_id": query_ids[rows]}
    return pa.table(query_columns | {"vec_id": ids, "score": scores})


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores; earlier columns win ties."""
    kth_index = max(scores.shape[1] - k, 0)
    kth_score = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
    is_above = scores > kth_score
    is_tied = (scores == kth_score) & (kth_score > _NO_SCORE)
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(is_above | (is_tied & (is_tied.cumsum(axis=1) <= n_remaining)))


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using much faster float arithmetic when lossless."""
    upper_bound = (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    )
    if upper_bound < 2**52:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    if upper_bound * (1 + _SLACK) >= 2**63:
        raise OverflowError("scores do not fit 64 bits; quantise with a smaller scale")
    return left @ right.T


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded or truncated to ``width``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    has_value = np.arange(width) < sizes[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = values[
        (sizes_to_offsets(sizes)[:-1, None] + np.arange(width))[has_value]
    ]
    return matrix


def _find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_norms = np.square(pivots).sum(axis=1)
    chunks = np.array_split(points, len(points) // _POINTS_AT_ONCE + 1)
    nearest = np.concatenate(
        [np.argmin(sq_norms - 2 * chunk @ pivots.T, axis=1) for chunk in chunks]
    )
    return nearest, np.linalg.norm(points - pivots[nearest], axis=1)


def _fit_pivots(
    sample: np.ndarray, n_pivots: int, n_rings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return k-means centroids and the radii that split each cluster into equal-count rings."""
    points = sample.astype(float) if len(sample) else np.zeros((1, sample.shape[1]))
    pivots = points[:n_pivots]
    for _ in range(_PIVOT_STEPS):
        nearest, _ = _find_nearest_pivots(points, pivots)
        pivots = np.stack(
            [points[rows].mean(axis=0) for _, rows in group_by_bucket(nearest)]
        )
    nearest, distance = _find_nearest_pivots(points, pivots)
    used = np.unique(nearest)
    quantiles = np.arange(1, n_rings) / n_rings
    return pivots[used], np.stack(
        [np.quantile(distance[nearest == p], quantiles) for p in used]
    )
