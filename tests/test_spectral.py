"""Tests that each matrix decomposition method matches a dense SVD."""

from collections import defaultdict

import numpy as np
import pytest

from clicksieve.functions import linalg
from clicksieve.operators import GROUP, slabs, spectral
from clicksieve.operators.matrices import add_cell_weights
from clicksieve.queries import (
    accounts,
    archive,
    archive_sql,
    shared_sql,
    watchlist,
    watchlist_sql,
)
from clicksieve.settings import MAX_TASK_ROWS
from clicksieve.storage.scratch import materialize
from tests.builders import cells
from tests.compare import collect_rows, run_sql
from tests.costs import measuring


def make_sparse_matrix(n_rows: int, n_cols: int, density: float) -> np.ndarray:
    rng = np.random.default_rng(n_rows)
    return (rng.random((n_rows, n_cols)) < density) * rng.integers(
        1, 9, (n_rows, n_cols)
    )


def build_dense_matrices(
    rows, keys, query_col, user_col
) -> dict[tuple, tuple[list, np.ndarray]]:
    """Build each group's query labels and query-by-user submission matrix from SQL result rows."""
    rows_by_group = defaultdict(list)
    for row in rows:
        rows_by_group[tuple(row[key] for key in keys)].append(row)
    matrices = {}
    for group, entries in rows_by_group.items():
        query_index, user_index = (
            {label: i for i, label in enumerate({entry[column] for entry in entries})}
            for column in (query_col, user_col)
        )
        matrix = np.zeros((len(query_index), len(user_index)))
        for entry in entries:
            matrix[query_index[entry[query_col]], user_index[entry[user_col]]] = entry[
                "submits"
            ]
        matrices[group] = list(query_index), matrix
    return matrices


EDGE_CASE_MATRICES = {
    "rank one": np.ones((150, 400)),
    "three rows": make_sparse_matrix(3, 20_000, 0.7),
    "three columns": make_sparse_matrix(20_000, 3, 0.7),
    "equal blocks": np.kron(np.eye(7), np.ones((30, 40))),
    "identity": np.eye(300),
    "noise": make_sparse_matrix(500, 700, 0.01),
    "long chain": np.eye(600) + np.eye(600, k=1),
    "one heavy cell": make_sparse_matrix(300, 300, 0.05) + np.diag([1e6] + [0] * 299),
}


@pytest.mark.parametrize("rank", [1, 2, 5])
@pytest.mark.parametrize("name", EDGE_CASE_MATRICES)
def test_truncated_svd_matches_dense_svd(name, rank):
    matrix = EDGE_CASE_MATRICES[name].astype(float)
    rows, cols = np.nonzero(matrix)
    sigmas, vectors = linalg.truncated_svd(rows, cols, matrix[rows, cols], rank, 1e-12)

    expected = np.append(np.linalg.svd(matrix, compute_uv=False), np.zeros(rank))[:rank]
    is_significant = expected > 1e-6 * expected[0]
    assert sigmas[is_significant] == pytest.approx(expected[is_significant], rel=1e-7)
    assert np.all(sigmas[~is_significant] < 1e-6 * expected[0])
    projection_norms = np.linalg.norm(matrix[: len(vectors)].T @ vectors, axis=0)
    assert projection_norms[is_significant] == pytest.approx(
        expected[is_significant], rel=1e-7
    )


def test_leading_vector_is_accurate_with_dominant_singular_value(monkeypatch):
    monkeypatch.setattr(linalg, "_DENSE_ENTRIES", 0)
    for n_rows in range(3, 120):
        matrix = np.sign(make_sparse_matrix(n_rows, 3 + n_rows % 9, 0.8)).astype(float)
        rows, cols = np.nonzero(matrix)
        _, vectors = linalg.truncated_svd(
            rows, cols, matrix[rows, cols], 1, linalg.VECTOR_TOLERANCE
        )
        expected = np.linalg.svd(matrix)[0][: len(vectors), 0]
        assert abs(vectors[:, 0]) == pytest.approx(abs(expected), abs=1e-11)


def test_decomposes_distributed_and_single_task_matrices_together(
    spark, configure, monkeypatch
):
    configure(MAX_TASK_ROWS, 20)
    monkeypatch.setattr(slabs, "SLAB_ROWS", 12)
    monkeypatch.setattr(slabs, "CHUNK_CELLS", 100)
    two_block_matrix = np.kron(
        np.diag([300, 200]), np.ones((30, 20))
    ) + make_sparse_matrix(60, 40, 0.05)
    matrices = {
        "two crews": two_block_matrix,
        "rank one": np.ones((4, 9)),
        "small": np.triu(np.ones((4, 4))),
    }
    cells_df = cells(
        spark,
        {
            name: {
                f"u{col}": {f"{row:02}": int(n) for row, n in enumerate(column) if n}
                for col, column in enumerate(matrix.T)
            }
            for name, matrix in matrices.items()
        },
    )
    weighted_df = add_cell_weights(cells_df, by_submits=True)
    components = collect_rows(
        spectral.compute_top_components(weighted_df, GROUP, rank=2)
    )

    for name, matrix in matrices.items():
        group_rows = sorted(
            (r for r in components if r["query_text"] == name),
            key=lambda r: r["cell_query"],
        )
        vectors, sigmas, _ = np.linalg.svd(matrix)
        assert group_rows[0]["sigmas"] == pytest.approx(sigmas[:2], rel=1e-12, abs=1e-6)
        assert [abs(r["loadings"][0]) for r in group_rows] == pytest.approx(
            abs(vectors[:, 0]), abs=1e-11
        )


def test_explained_variance_of_archived_groups(spark, data_dir):
    rows = run_sql(archive_sql.LOAD_GROUP_MATRICES, data_dir)
    matrices = build_dense_matrices(
        rows, ("query_id", "url_id"), "cell_query_id", "uid"
    )
    groups = collect_rows(archive.group_explained_variance(spark, data_dir))
    assert len(groups) == len(matrices)
    for group in groups:
        _, submits = matrices[group["query_id"], group["url_id"]]
        binary_matrix = np.sign(submits)
        variance = np.linalg.norm(binary_matrix, 2) ** 2 / binary_matrix.sum()
        if submits[:, binary_matrix.sum(axis=0) == 1].sum() / submits.sum() > 0.9:
            expected = "focused", None
        elif min(binary_matrix.shape) < 3:
            expected = "skipped", None
        else:
            outcome = "correlated" if round(variance, 9) > 0.6 else "unflagged"
            expected = outcome, pytest.approx(variance, rel=1e-10)
        assert (group["outcome"], group["variance"]) == expected
        assert (group["n_queries"], group["n_users"], group["n_cells"]) == (
            *binary_matrix.shape,
            binary_matrix.sum(),
        )


def test_count_spectrum_of_watchlist_groups(spark, data_dir):
    rows = run_sql(watchlist_sql.GROUP_CELLS, data_dir)
    matrices = build_dense_matrices(rows, GROUP, "cell_query", "user_id")
    groups = collect_rows(watchlist.group_count_spectrum(spark, data_dir))
    assert len(groups) == sum(min(matrix.shape) >= 3 for _, matrix in matrices.values())
    for group in groups:
        _, matrix = matrices[group["query_text"], group["url"]]
        sigmas = np.linalg.svd(matrix, compute_uv=False)[:2]
        actual = [
            group[name] for name in ("sigma1", "sigma2", "variance1", "variance2")
        ]
        assert actual == pytest.approx(
            [*sigmas, *sigmas**2 / (matrix**2).sum()], abs=1e-9
        )


def test_global_components(spark, data_dir):
    binary_cells_sql = (
        "SELECT DISTINCT user_id, query_text, 1 AS submits FROM current_requests"
    )
    rows = run_sql(f"WITH {shared_sql.REQUESTS_CTE} {binary_cells_sql}", data_dir)
    queries, matrix = build_dense_matrices(rows, (), "query_text", "user_id")[()]
    eigenvalues, vectors = np.linalg.eigh(matrix @ matrix.T)

    components = collect_rows(accounts.global_query_components(spark, data_dir))
    assert sorted(row["component"] for row in components) == [1, 2, 3, 4, 5]
    for row in components:
        eigenvalue = eigenvalues[-row["component"]]
        vector = abs(vectors[:, -row["component"]])
        assert row["sigma"] == pytest.approx(np.sqrt(eigenvalue), rel=1e-10)
        assert row["variance"] == pytest.approx(eigenvalue / matrix.sum(), rel=1e-10)
        assert vector[queries.index(row["top_query"])] >= 0.999 * vector.max()


def test_distributed_decomposition_does_not_shuffle_basis(spark, monkeypatch, tmp_path):
    plan_calls = []
    original_plan_steps = slabs._plan_steps
    monkeypatch.setattr(
        slabs,
        "_plan_steps",
        lambda *args: plan_calls.append(args) or original_plan_steps(*args),
    )
    n_rows, rank = 6000, 5
    key_exprs = "0L AS matrix", "id div 2 AS cell_query", "id % 2 AS user_id"
    cells_df = materialize(
        spark.range(2 * n_rows).selectExpr(*key_exprs, "2 + sin(id) AS weight")
    )
    with measuring(spark, tmp_path) as metrics:
        components_df = slabs.decompose_distributed(
            cells_df, rank, linalg.VALUE_TOLERANCE
        )

    matrix = 2 + np.sin(np.arange(2 * n_rows)).reshape(n_rows, 2)
    assert components_df.first().sigmas[:2] == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)
    )
    block_bytes = 8 * n_rows * (rank + linalg.GUARD_VECTORS)
    assert metrics.shuffled() / block_bytes / len(plan_calls) < 6.5
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
