"""Decompose sparse matrices of any size without collecting a full matrix or vector in one place.

The rows and the columns of a matrix are each hash-partitioned into *slabs*. The cells are
partitioned once by row slab and once by column slab, with oversized slabs split into *chunks*. The
cells and the basis keep their partitioning, so each block iteration shuffles only partial vectors.

A single-chunk column slab computes both multiplications of ``A @ (A.T @ x)`` locally. It receives
the vector entries of the rows it has cells in, once per row, and returns the same number.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from clicksieve.functions import linalg
from clicksieve.operators.joins import null_safe_join, union_by_name
from clicksieve.session import run_concurrently
from clicksieve.storage.scratch import (
    IterationCheckpointer,
    materialize,
    save_in_buckets,
    with_unique_ids,
)

SLAB_ROWS = 8192
CHUNK_CELLS = 500_000

_LEAST_SLABS = 4
_BUCKET_SLABS = 16
_SLAB = ["matrix", "slab"]
_CHUNK = (*_SLAB, "chunk")
# Partial vector schema: the entries for the rows or columns ``ids``, keyed by destination slab.
_PIECE = "matrix long, slab long, n_chunks long, ids binary, entries binary"
_STATE = f"{_PIECE}, basis binary, image binary, products binary"
_STEP = "matrix long, eigenvalues binary, turn binary, converged boolean"
_SOLVED = "id long, loadings array<double>, sigmas array<double>"


def decompose_distributed(cells: DataFrame, rank: int, tolerance: float) -> DataFrame:
    """Compute the truncated SVD of each matrix as ``(matrix, cell_query, loadings, sigmas)``.

    ``cells`` has the columns ``(matrix, cell_query, user_id, weight)``, where ``matrix`` is a long.
    It is read several times, so pass a materialized DataFrame.
    """
    # Column slabs store no basis. They are sized to half a chunk, so few need a second chunk.
    rows, columns = run_concurrently(
        cells.sparkSession,
        partial(_assign_slabs, cells, "cell_query", count("*") / SLAB_ROWS),
        partial(_assign_slabs, cells, "user_id", 2 * F.sum("count") / CHUNK_CELLS),
    )
    for label, assignments in (("cell_query", rows), ("user_id", columns)):
        location = struct("id", "slab", "n_chunks").alias(f"{label}_place")
        cells = null_safe_join(
            cells, assignments.select("matrix", label, location), ["matrix", label]
        ).drop(label)
    cells = materialize(cells)
    with (
        _cache_partitioned_cells(
            _build_forward_cells(cells), "cell_query_place", "user_id_place"
        ) as cells_by_row,
        _cache_partitioned_cells(
            cells, "user_id_place", "cell_query_place"
        ) as cells_by_column,
    ):
        components = _iterate_until_converged(
            rows, cells_by_row, cells_by_column, rank, tolerance
        )
    return components.join(rows, "id").select(
        "matrix", "cell_query", "loadings", "sigmas"
    )


def _assign_slabs(cells: DataFrame, label: str, n_slabs: Column) -> DataFrame:
    """Assign each row or column an ``id`` and a ``slab``, with the ``n_chunks`` of that slab."""
    cell_counts = cells.groupBy("matrix", label).count()
    n_slabs = greatest(ceil(n_slabs), lit(_LEAST_SLABS)).alias("n_slabs")
    cell_counts = null_safe_join(
        cell_counts, cell_counts.groupBy("matrix").agg(n_slabs), ["matrix"]
    )
    cell_counts = cell_counts.withColumn("slab", pmod(xxhash64(label), "n_slabs"))
    n_chunks = ceil(F.sum("count") / CHUNK_CELLS).alias("n_chunks")
    slabs = cell_counts.groupBy("matrix", "slab").agg(n_chunks)
    return with_unique_ids(null_safe_join(cell_counts, slabs, ["matrix", "slab"]), "id")


def _build_forward_cells(cells: DataFrame) -> DataFrame:
    """Build the cells for the forward multiplication, from rows to column slabs.

    A row's cells in a single-chunk slab are replaced by one identity cell that passes the row's
    vector entries through unchanged.
    """
    is_single_chunk = col("user_id_place.n_chunks") == 1
    identity_location = col("user_id_place").withField("id", col("cell_query_place.id"))
    identity_cells = cells.filter(is_single_chunk).withColumns(
        {"user_id_place": identity_location, "weight": lit(1.0)}
    )
    return materialize(
        identity_cells.distinct().unionByName(cells.filter(~is_single_chunk))
    )


@contextmanager
def _cache_partitioned_cells(
    cells: DataFrame, near: str, far: str
) -> Iterator[DataFrame]:
    """Yield the cells partitioned by source chunk and cached. Lost partitions are recomputed.

    ``near`` and ``far`` name the location columns of the multiplication's source and destination.
    """
    partitioned = cells.selectExpr(
        "matrix",
        f"{near}.slab",
        f"pmod(xxhash64({far}.id), {near}.n_chunks) AS chunk",
        f"{near}.id",
        *(f"{far}.{field} AS far_{field}" for field in ("id", "slab", "n_chunks")),
        "weight",
    )
    shuffle_partitions = int(
        cells.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = min(
        shuffle_partitions, max(cells.count() // SLAB_ROWS, _LEAST_SLABS)
    )
    partitioned = (
        partitioned.repartition(n_partitions, *_CHUNK)
        .sortWithinPartitions(*_CHUNK)
        .persist()
    )
    try:
        yield partitioned
    finally:
        partitioned.unpersist()


def _iterate_until_converged(
    rows: DataFrame,
    cells_by_row: DataFrame,
    cells_by_column: DataFrame,
    rank: int,
    tolerance: float,
) -> DataFrame:
    """Run the block iteration until all matrices converge, dropping each from the loop as it does."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_slabs = rows.count() // SLAB_ROWS
    n_buckets = max(
        min(shuffle_partitions, n_slabs), n_slabs // _BUCKET_SLABS, _LEAST_SLABS
    )
    state_checkpointer = IterationCheckpointer(
        spark, partial(save_in_buckets, n_buckets=n_buckets, keys=_SLAB)
    )
    step_checkpointer = IterationCheckpointer(spark)
    initial_state = rows.groupBy(*_SLAB).applyInArrow(
        lambda slab: _initialise_state(slab, rank), _STATE
    )
    slabs = search_directions = state_checkpointer.advance(initial_state)
    results, rotations = [], []
    for step in range(linalg.MAX_STEPS):
        updates = union_by_name(
            _multiply(
                cells_by_column, _multiply(cells_by_row, search_directions), back=True
            ),
            *rotations,
        )
        cogrouped = slabs.groupBy(*_SLAB).cogroup(
            updates.repartition(n_buckets, *_SLAB).groupBy(*_SLAB)
        )
        slabs = state_checkpointer.advance(
            cogrouped.applyInArrow(_extend_basis, _STATE)
        )

        convergence_metrics = Observation()
        ritz_solutions = _plan_steps(slabs, rank, tolerance, step).observe(
            convergence_metrics,
            count_if("converged").alias("converged"),
            count("*").alias("all"),
        )
        slabs_with_solutions = null_safe_join(
            slabs, step_checkpointer.advance(ritz_solutions), ["matrix"]
        )
        n_converged = convergence_metrics.get["converged"]
        n_matrices = convergence_metrics.get["all"]
        if n_converged or not n_matrices:
            components = slabs_with_solutions.filter("converged").mapInArrow(
                partial(_extract_components, rank), _SOLVED
            )
            results.append(materialize(components))
        if n_converged == n_matrices:
            return union_by_name(*results)
        active_slabs = slabs_with_solutions.filter(~col("converged"))
        search_directions = active_slabs.mapInArrow(_compute_search_directions, _STATE)
        rotations = [active_slabs.select(*_SLAB, "eigenvalues", "turn")]
    raise ArithmeticError(f"some matrices did not converge in {linalg.MAX_STEPS} steps")


def _multiply(
    cells: DataFrame, partial_vectors: DataFrame, back: bool = False
) -> DataFrame:
    """Multiply the cells by vectors over one axis, returning partial vectors over the other axis."""
    chunk = explode(sequence(lit(0), col("n_chunks") - 1)).alias("chunk")
    partial_vectors = partial_vectors.select(
        "matrix", "slab", chunk, "n_chunks", "ids", "entries"
    )
    cogrouped = cells.groupBy(*_CHUNK).cogroup(partial_vectors.groupBy(*_CHUNK))
    return cogrouped.applyInArrow(
        lambda left, right: _multiply_chunk(left, right, back), _PIECE
    )


def _multiply_chunk(cells: pa.Table, partial_vectors: pa.Table, back: bool) -> pa.Table:
    if not len(cells) or not len(partial_vectors):
        return pa.table({})
    ids, vectors = _sum_partial_vectors(partial_vectors)
    cells = cells.sort_by([("far_slab", "ascending"), ("far_id", "ascending")])
    src_ids, dst_ids, dst_slabs, n_chunks, weights = (
        cells[name].to_numpy()
        for name in ("id", "far_id", "far_slab", "far_n_chunks", "weight")
    )
    if back and partial_vectors["n_chunks"][0].as_py() == 1:
        ids, vectors = _sum_by_id(
            src_ids, weights[:, None] * vectors[np.searchsorted(ids, dst_ids)]
        )
    id_offsets = np.flatnonzero(
        np.diff(dst_ids, prepend=-1) | np.diff(dst_slabs, prepend=-1)
    )
    sums = np.add.reduceat(
        weights[:, None] * vectors[np.searchsorted(ids, src_ids)], id_offsets
    )
    slab_offsets = np.flatnonzero(np.diff(dst_slabs[id_offsets], prepend=-1))
    return pa.table(
        {
            "matrix": cells["matrix"][: len(slab_offsets)],
            "slab": dst_slabs[id_offsets[slab_offsets]],
            "n_chunks": n_chunks[id_offsets[slab_offsets]],
            "ids": [
                part.tobytes()
                for part in np.split(dst_ids[id_offsets], slab_offsets[1:])
            ],
            "entries": [part.tobytes() for part in np.split(sums, slab_offsets[1:])],
        }
    )


def _sum_partial_vectors(partial_vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique IDs in the partial vectors and the summed entries for each ID."""
    ids = np.frombuffer(b"".join(partial_vectors["ids"].to_pylist()), np.int64)
    entries = np.frombuffer(b"".join(partial_vectors["entries"].to_pylist())).reshape(
        len(ids), -1
    )
    return _sum_by_id(ids, entries)


def _sum_by_id(ids: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_ids, inverse_indices = np.unique(ids, return_inverse=True)
    return unique_ids, np.column_stack(
        [np.bincount(inverse_indices, column) for column in entries.T]
    )


def _plan_steps(slabs: DataFrame, rank: int, tolerance: float, step: int) -> DataFrame:
    """Sum the Gram matrices of each matrix's slabs and solve its Rayleigh-Ritz problem."""
    basis_size = 4 * (rank + linalg.GUARD_VECTORS)

    def solve_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_matrices = np.zeros((2, basis_size, basis_size))
        for slab in (slab for batch in batches for slab in batch.to_pylist()):
            gram_matrices += np.frombuffer(slab["products"]).reshape(
                gram_matrices.shape
            )
        eigenvalues, rotation, converged = linalg.solve_rayleigh_ritz(
            gram_matrices, tolerance, step
        )
        solution = {
            "eigenvalues": eigenvalues.tobytes(),
            "turn": rotation.tobytes(),
            "converged": converged,
        }
        yield pa.RecordBatch.from_pylist([{"matrix": slab["matrix"], **solution}])

    return (
        slabs.select("matrix", "products")
        .groupBy("matrix")
        .applyInArrow(solve_step, _STEP)
    )


def _serialise_state(slab: dict, **blocks: np.ndarray) -> pa.RecordBatch:
    empty_blocks = dict.fromkeys(("entries", "basis", "image", "products"), b"")
    metadata = {name: slab[name] for name in ("matrix", "slab", "n_chunks", "ids")}
    serialised_blocks = {name: block.tobytes() for name, block in blocks.items()}
    return pa.RecordBatch.from_pylist([metadata | empty_blocks | serialised_blocks])


def _deserialise_block(slab: dict, name: str) -> np.ndarray:
    return np.frombuffer(slab[name]).reshape(len(slab["ids"]) // 8, -1)


def _initialise_state(rows: pa.Table, rank: int) -> pa.Table:
    slab = rows[:1].to_pylist()[0] | {"ids": np.sort(rows["id"].to_numpy()).tobytes()}
    basis, image, search_directions = linalg.init_solver_state(
        len(rows), rank, seed=slab["slab"]
    )
    return pa.table(
        _serialise_state(slab, entries=search_directions, basis=basis, image=image)
    )


def _extend_basis(state: pa.Table, news: pa.Table) -> pa.Table:
    """Append the search directions to a slab's retained basis, and their products to its image.

    ``news`` holds the slab's updates: the partial products and, after the first step, the rotation
    (``turn``) that selects the retained basis. A slab without updates belongs to a converged matrix.
    """
    if not len(news):
        return pa.table({})
    (slab,), is_rotation = state.to_pylist(), np.asarray(news["ids"].is_null())
    if is_rotation.any():
        (rotation_row,) = (
            news.filter(is_rotation).select(["eigenvalues", "turn"]).to_pylist()
        )
        basis, image, search_directions = _update_slab(slab | rotation_row)
    else:
        basis, image, search_directions = (
            _deserialise_block(slab, name) for name in ("basis", "image", "entries")
        )
    basis = np.hstack([basis, search_directions])
    image = np.hstack([image, _sum_partial_vectors(news.filter(~is_rotation))[1]])
    gram_matrices = linalg.compute_gram_matrices(basis, image)
    return pa.table(
        _serialise_state(slab, basis=basis, image=image, products=gram_matrices)
    )


def _update_slab(slab: dict) -> tuple[np.ndarray, ...]:
    basis = _deserialise_block(slab, "basis")
    eigenvalues = np.frombuffer(slab["eigenvalues"])
    rotation = np.frombuffer(slab["turn"]).reshape(basis.shape[1], -1)
    return linalg.update_basis(
        basis, _deserialise_block(slab, "image"), eigenvalues, rotation
    )


def _iter_updated_slabs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, tuple[np.ndarray, ...]]]:
    for slab in (slab for batch in batches for slab in batch.to_pylist()):
        yield slab, _update_slab(slab)


def _compute_search_directions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each slab's next search directions in the ``entries`` column."""
    for slab, (_, _, search_directions) in _iter_updated_slabs(batches):
        yield _serialise_state(slab, entries=search_directions)


def _extract_components(
    rank: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for slab, (basis, _, _) in _iter_updated_slabs(batches):
        sigmas = np.sqrt(np.frombuffer(slab["eigenvalues"])[:rank])
        ids = np.frombuffer(slab["ids"], np.int64)
        loadings = basis[:, :rank].tolist()
        yield pa.record_batch(
            {"id": ids, "loadings": loadings, "sigmas": [sigmas] * len(ids)}
        )
