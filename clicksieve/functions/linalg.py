"""Dense linear algebra routines for truncated SVD, run inside Spark tasks.

The solver is a locally optimal block iteration (LOBPCG; Knyazev, 2001) on ``M = A @ A.T``. Its
``basis`` has one row per matrix row and four equal-width column blocks: the leading Ritz vectors,
the next Ritz vectors, the previous update directions and the new search directions. ``image`` is
``M @ basis``. Every step works on any row partition, so the solver can run locally or distributed.
"""

from __future__ import annotations

import numpy as np

# Extra vectors beyond the requested rank, used to separate clustered and repeated singular values.
GUARD_VECTORS = 3
MAX_STEPS = 2000

# Residual tolerances relative to the eigenvalue. The first gives vectors to near machine precision.
# The second is for callers that need only the values, whose error is about the residual squared.
VECTOR_TOLERANCE = 1e-12
VALUE_TOLERANCE = 1e-6

_ROUNDING_NOISE = 1e-13
_DEPENDENCE = 1e-3
_DENSE_ENTRIES = 40_000


def init_solver_state(
    n_rows: int, rank: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the initial retained basis, its image and the initial search directions."""
    width = rank + GUARD_VECTORS
    search_directions = np.random.default_rng(seed).standard_normal((n_rows, width))
    search_directions[:, 0] = 1.0
    zeros = np.zeros((n_rows, 3 * width))
    return zeros, zeros, search_directions


def compute_gram_matrices(basis: np.ndarray, image: np.ndarray) -> np.ndarray:
    """Compute the Gram matrices for :func:`solve_rayleigh_ritz`, additive across row partitions."""
    return np.stack([basis.T @ basis, basis.T @ image])


def solve_rayleigh_ritz(
    products: np.ndarray, tolerance: float, step: int
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Run a Rayleigh-Ritz step on the Gram matrices in ``products``.

    Returns the Ritz values, the matrix that transforms the basis into the three retained blocks,
    and whether the iteration has converged.
    """
    gram, projected = products
    width = len(gram) // 4
    ortho_coeffs, is_degenerate = _orthonormalize_basis(gram)
    eigenvalues, eigenvectors = np.linalg.eigh(
        ortho_coeffs.T @ (projected + projected.T) / 2 @ ortho_coeffs
    )
    eigenvalues = _zero_pad(np.maximum(eigenvalues[::-1][:width], 0.0), width)
    retained, discarded = np.hsplit(ortho_coeffs @ eigenvectors[:, ::-1], [2 * width])
    previous_directions = discarded @ np.linalg.qr(discarded.T @ gram[:, :width])[0]
    transform = np.hstack(
        [_zero_pad(retained, 2 * width), _zero_pad(previous_directions, width)]
    )

    rank = width - GUARD_VECTORS
    max_residuals = tolerance * eigenvalues[:rank] + _ROUNDING_NOISE * eigenvalues[0]
    converged = is_degenerate[:rank] | (
        np.sqrt(np.diag(gram))[3 * width :][:rank] <= max_residuals
    )
    return eigenvalues, transform, step > 0 and bool(converged.all())


def update_basis(
    basis: np.ndarray, image: np.ndarray, eigenvalues: np.ndarray, turn: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply the transform ``turn`` and return the new basis, its image and the residuals.

    The residuals are the search directions for the next step.
    """
    basis = basis @ turn
    image = image @ turn
    width = len(eigenvalues)
    return basis, image, image[:, :width] - basis[:, :width] * eigenvalues


def truncated_svd(
    rows: np.ndarray, cols: np.ndarray, weights: np.ndarray, rank: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``rank`` singular values and left singular vectors of a sparse COO matrix."""
    n_rows = int(rows.max()) + 1
    n_cols = int(cols.max()) + 1
    if n_rows * n_cols <= _DENSE_ENTRIES:
        dense = np.zeros((n_rows, n_cols))
        dense[rows, cols] = weights
        left_vectors, singular_values, _ = np.linalg.svd(dense, full_matrices=False)
        return _zero_pad(singular_values[:rank], rank), _zero_pad(
            left_vectors[:, :rank], rank
        )

    def matvec(vector: np.ndarray) -> np.ndarray:
        col_sums = np.bincount(cols, weights * vector[rows], n_cols)
        return np.bincount(rows, weights * col_sums[cols], n_rows)

    basis, image, search_directions = init_solver_state(n_rows, rank, seed=0)
    for step in range(MAX_STEPS):
        basis = np.hstack([basis, search_directions])
        image = np.column_stack(
            [image, *map(matvec, np.ascontiguousarray(search_directions.T))]
        )
        eigenvalues, transform, converged = solve_rayleigh_ritz(
            compute_gram_matrices(basis, image), tolerance, step
        )
        basis, image, search_directions = update_basis(
            basis, image, eigenvalues, transform
        )
        if converged:
            return np.sqrt(eigenvalues[:rank]), basis[:, :rank]
    raise ArithmeticError(
        f"a {n_rows} x {n_cols} matrix did not converge in {MAX_STEPS} steps"
    )


def _orthonormalize_basis(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients that orthonormalize the basis, and a mask of the dropped residuals.

    An exact residual is orthogonal to the retained basis. One that is not is degenerate: it consists
    of rounding error, which would be amplified at every step if it were used as a search direction.
    """

    def orthonormalize(directions: np.ndarray) -> np.ndarray:
        eigenvalues, eigenvectors = np.linalg.eigh(directions.T @ gram @ directions)
        is_independent = eigenvalues > _DEPENDENCE
        return (
            directions
            @ eigenvectors[:, is_independent]
            / np.sqrt(eigenvalues[is_independent])
        )

    norms = np.sqrt(np.diag(gram))
    scaling = np.diag(np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0))
    retained, residuals = np.hsplit(scaling, [3 * len(gram) // 4])
    retained = orthonormalize(retained)
    overlap = retained.T @ gram @ residuals
    is_degenerate = (overlap**2).sum(axis=0) > _DEPENDENCE
    return (
        np.hstack(
            [
                retained,
                orthonormalize((residuals - retained @ overlap)[:, ~is_degenerate]),
            ]
        ),
        is_degenerate,
    )


def _zero_pad(values: np.ndarray, width: int) -> np.ndarray:
    """Pad the last axis to ``width`` with zeros."""
    padded = np.zeros((*values.shape[:-1], width))
    padded[..., : values.shape[-1]] = values
    return padded
