"""Test whitening of synthetic vectors against exact rational arithmetic and a dense SVD."""

from fractions import Fraction

import numpy as np
import pytest

from clicksieve.llm import whitening
from tests.builders import make_df
from tests.compare import tuples
from tests.llm.corpus import with_conflicting_columns


def table(spark, vectors):
    return make_df(
        spark, "vec_id long, vector array<long>", enumerate(vectors)
    ).repartition(3)


def fitted(vectors_df, n_components=16):
    distinct_df = whitening.deduplicate_vectors(vectors_df)
    model = whitening.fit_whitening(distinct_df, n_components)
    return model, whitening.identity_error(distinct_df, model)


def reference_whitening(
    vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return SVD-whitened coordinates, explained variance ratios and exact deviations."""
    distinct = np.unique(vectors, axis=0)
    mean = (distinct - distinct[0]).mean(axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct - distinct[0] - mean, full_matrices=False
    )
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    coordinates = (
        (vectors - distinct[0] - mean) @ axes.T / singular_values * len(distinct) ** 0.5
    )
    deviations = (
        len(distinct) * vectors.astype(object) - distinct.astype(object).sum(axis=0)
    ) ** 2
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (
        coordinates[:, :n_components],
        variance_ratios[:n_components],
        deviations.sum(axis=1).tolist(),
    )


def correlated(n: int, spread: float, offset: int) -> np.ndarray:
    rng = np.random.default_rng(n)
    return (rng.normal(size=(n, 6)) @ rng.normal(size=(6, 6)) * spread).astype(
        int
    ) + offset


@pytest.mark.parametrize(
    ("spread", "offset"), [(3, 10**12), (5e10, -7)], ids=["tight", "wide"]
)
def test_covariance_matches_correctly_rounded_exact_value(spark, spread, offset):
    vectors = np.unique(correlated(200, spread, offset), axis=0)
    centred = vectors.astype(object) - vectors.astype(object).sum(axis=0) / Fraction(
        len(vectors)
    )
    model, error = fitted(table(spark, vectors.tolist()))
    assert np.array_equal(
        model.covariance, (centred.T @ centred / len(vectors)).astype(float)
    )
    assert error < 1e-9
    actual_df = whitening.whiten(table(spark, vectors.tolist()), model)
    assert tuples(actual_df, "vec_id", "deviation") == list(
        enumerate(reference_whitening(vectors, 6)[2])
    )


def test_fits_on_distinct_vectors_and_whitens_all_rows(spark):
    vectors = correlated(300, 40, 1_000_000)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, vectors.tolist())
    model, error = fitted(vectors_df, n_components=4)

    coordinates, variance_ratios, deviations = reference_whitening(vectors, 4)
    _, whitened, actual_deviations = zip(
        *tuples(whitening.whiten(vectors_df, model).drop("vector")), strict=True
    )
    assert (model.n, list(actual_deviations)) == (201, deviations) and error < 1e-12
    assert np.allclose(whitened, coordinates, atol=1e-9) and np.allclose(
        model.explained, variance_ratios
    )


def test_identity_error_detects_mismatched_model(spark):
    model, _ = fitted(table(spark, [[0], [2]]))
    assert whitening.identity_error(table(spark, [[-1], [3]]), model) == pytest.approx(
        3
    )


def test_drops_zero_variance_components(spark):
    vectors_df = table(spark, [[n, 2 * n, 5, n * n] for n in range(9)])
    model, error = fitted(vectors_df)
    assert (
        len(model.variances) == 2
        and model.explained.sum() == pytest.approx(1)
        and error < 1e-9
    )


def test_handles_repeated_eigenvalues(spark):
    model, error = fitted(table(spark, [[1, 0], [-1, 0], [0, 1], [0, -1]]))
    assert model.explained.tolist() == [0.5, 0.5] and error < 1e-12


@pytest.mark.parametrize(
    "vectors", [[], [[4, 5]] * 2, [[]]], ids=["none", "one", "no entries"]
)
def test_insufficient_data_yields_no_components(spark, vectors):
    model, error = fitted(table(spark, vectors))
    actual_df = whitening.whiten(table(spark, vectors), model)
    assert (
        tuples(actual_df, "whitened", "deviation") == [([], 0)] * len(vectors)
        and error == 0
    )


def test_drops_invalid_embeddings_and_preserves_extra_columns(spark):
    valid_rows = [(None, [0.5, -0.01]), (1, [-0.5, 0.0]), (1, [-0.5, 0.0])]
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [3e20, 1.0],
    ]
    rows = [
        *valid_rows,
        *((2, vector) for vector in invalid_vectors),
        (3, [1.0]),
        (4, []),
    ]
    embeddings_df = make_df(spark, "vec_id long, embedding array<float>", rows)
    vectors_df = whitening.quantize_to_grid(
        with_conflicting_columns(embeddings_df, "vector", "whitened", "found"), 4, 10
    )
    assert tuples(vectors_df, "vector") == [
        ([],),
        ([8, 10],),
        ([8, 10],),
        ([12, 9],),
        ([14],),
    ]

    actual_df = whitening.whiten(vectors_df, fitted(vectors_df)[0])
    assert tuples(actual_df, "vec_id", "found", "deviation", "whitened") == [
        (None, "found", 17, [pytest.approx(1)]),
        *[(1, "found", 17, [pytest.approx(-1)])] * 2,
    ]
