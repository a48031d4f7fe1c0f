"""Batch truncated SVD of sparse query-by-user matrices."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clicksieve.functions import linalg
from clicksieve.operators.joins import null_safe_join
from clicksieve.operators.ranking import get_max_count
from clicksieve.operators.slabs import decompose_distributed
from clicksieve.settings import max_task_rows
from clicksieve.storage.scratch import with_unique_ids


def compute_top_components(
    cells: DataFrame,
    keys: Sequence[str],
    rank: int,
    tolerance: float = linalg.VECTOR_TOLERANCE,
    largest: int | None = None,
) -> DataFrame:
    """Compute the truncated SVD of each matrix, without mean-centring.

    ``cells`` has the columns in ``keys``, plus ``cell_query``, ``user_id`` and ``weight``. The
    result has one row per matrix and query, with the top ``rank`` singular values in ``sigmas`` and
    the query's entries of the left singular vectors in ``loadings``. Vector signs are arbitrary.

    Matrices within the per-task row limit are each decomposed in a single task. Larger ones are
    processed together by a distributed iterative solver. Pass ``largest``, an upper bound on the
    cell count of any matrix, to skip the scan that checks for oversized matrices.
    """
    cells = cells.select(*keys, "cell_query", "user_id", "weight")
    null_array = lit(None).cast("array<double>")
    output_template = cells.select(
        *keys, "cell_query", null_array.alias("loadings"), null_array.alias("sigmas")
    )

    def decompose_per_group(small_cells: DataFrame) -> DataFrame:
        return small_cells.groupBy(*keys).applyInArrow(
            lambda matrix: _decompose_locally(matrix, keys, rank, tolerance),
            output_template.schema,
        )

    cell_counts = cells.groupBy(*keys).count()
    row_limit = max_task_rows(cells.sparkSession)
    if largest is None:
        largest = get_max_count(cell_counts, "count")
    if largest <= row_limit:
        return decompose_per_group(cells)
    large_keys = with_unique_ids(
        cell_counts.filter(col("count") > row_limit).select(*keys), "matrix"
    )
    large_components = decompose_distributed(
        null_safe_join(cells, large_keys, keys).drop(*keys), rank, tolerance
    )
    large_components = null_safe_join(large_components, large_keys, ["matrix"]).drop(
        "matrix"
    )
    return decompose_per_group(
        null_safe_join(cells, large_keys, keys, "anti")
    ).unionByName(large_components)


def _decompose_locally(
    matrix: pa.Table, keys: Sequence[str], rank: int, tolerance: float
) -> pa.Table:
    """Decompose one matrix, sorting its cells so the result is independent of input row order."""
    rows, cols = (
        pc.rank(matrix[col_name], tiebreaker="dense").to_numpy().astype(np.int64) - 1
        for col_name in ("cell_query", "user_id")
    )
    order = np.lexsort((cols, rows))
    weights = matrix["weight"].to_numpy()
    sigmas, vectors = linalg.truncated_svd(
        rows[order], cols[order], weights[order], rank, tolerance
    )

    result = matrix.select([*keys, "cell_query"]).take(
        np.unique(rows, return_index=True)[1]
    )
    offsets = np.arange(0, vectors.size + 1, rank, dtype=np.int32)
    for name, values in (
        ("loadings", vectors.ravel()),
        ("sigmas", np.tile(sigmas, len(vectors))),
    ):
        result = result.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return result
