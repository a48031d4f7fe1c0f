"""Whiten integer embeddings: turn them to their principal axes and scale each to unit variance.

The covariance comes from squares alone, by polarisation: cov(a, b) is half of what var(a + b)
exceeds var(a) + var(b) by. In floating point such a difference would cancel most digits. Here the
squares are summed as exact integers, so the matrix does not depend on how the rows are divided,
and each entry is rounded once.

*Vectors* are a DataFrame with a column ``vector`` of longs, as from :func:`to_grid`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    struct,
    transform,
    when,
)

from clicksieve.llm.columns import unwrap_rows, wrap_rows
from clicksieve.storage.scratch import materialize

# Up to this size of an entry, the squares of 4 * 10^12 vectors add up within 38 digits.
MAX_ABS_ENTRY = 2**40

_EXACT_DECIMAL_TYPE = pa.decimal128(38, 0)
_ENTRIES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening. Its size depends on the number of dimensions alone.

    Attributes:
        n: Number of vectors fitted on.
        sums: Their exact sum in each dimension.
        covariance: Their covariance, with divisor ``n``.
        variances: The eigenvalues of the components, falling.
        axes: The components as columns: unit eigenvectors whose largest entry is positive.
    """

    n: int
    sums: tuple[int, ...]
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / np.trace(self.covariance)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened coordinates of the rows of a matrix."""
        centre, remainders = _split_mean(self.n, self.sums)
        centred = (vectors - centre) - (remainders / max(self.n, 1)).astype(np.float64)
        return np.einsum("rd,dc->rc", centred, self.axes / np.sqrt(self.variances))


def quantize_to_grid(embeddings: DataFrame, scale: float, offset: int = 0) -> DataFrame:
    """Add ``vector``, with ``floor(scale * c) + offset`` for each entry c of ``embedding``.

    Drops the rows whose embedding is null, or holds an entry that is null, not finite, or so large
    that its grid value passes ``LARGEST_ENTRY``.
    """

    def on_grid(entry: Column) -> Column:
        scaled = entry.cast("double") * scale
        return when(F.abs(scaled + offset) < MAX_ABS_ENTRY, floor(scaled) + offset)

    gridded = wrap_rows(
        embeddings, vector=_evaluate_once(transform("embedding", on_grid))
    )
    return unwrap_rows(gridded.filter(_has_no_null_entries()), vector=col("vector"))


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """A stored table with each distinct vector once, so that no copies dominate a fit.

    If the vectors differ in length, only those of the most common length are kept; ties go to the
    longer.
    """
    distinct = materialize(
        vectors.select("vector").filter(_has_no_null_entries()).distinct()
    )
    lengths = distinct.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.agg(F.max(struct("count", "length"))["length"]).first()[0]
    return distinct.filter(F.size("vector") == usual)


def fit_whitening(fit_list: DataFrame, n_components: int) -> WhiteningModel:
    """Fit on all rows of a table from :func:`distinct_vectors`.

    Directions in which the vectors do not vary cannot be scaled, so there are fewer components than
    asked for if the covariance has a lower rank, and none for fewer than two vectors. Of equal
    eigenvalues any orthonormal basis is taken. The calling process collects one number for each
    pair of dimensions.
    """
    if n_components < 1:
        raise ValueError(f"n_components must be at least 1, got {n_components}")
    n, *sums = _aggregate_exact(fit_list, _count_and_sums) or [0]
    covariance = _compute_covariance(fit_list, n, sums) if sums else np.zeros((0, 0))
    variances, axes = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    noise = variances.max(initial=0) * len(sums) * np.finfo(np.float64).eps
    kept = min(n_components, np.count_nonzero(variances > noise))
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[:kept]]
    return WhiteningModel(
        n, tuple(sums), covariance, variances[:kept], axes[:, :kept] * signs
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add each vector's ``whitened`` coordinates and its ``deviation``.

    The deviation is the exact squared distance from the mean, times n^2, as a decimal; null beyond
    38 digits. Rows are dropped if their vector is null, holds a null or has another length than
    those of the fit. Repeated rows are whitened alike.
    """

    @arrow_udf("whitened array<double>, deviation decimal(38, 0)")
    def measure(lists: pa.Array) -> pa.Array:
        matrix = _to_matrix(lists, len(model.sums))
        whitened = model.apply(matrix)
        offsets = np.arange(len(matrix) + 1) * whitened.shape[1]
        fields = pa.ListArray.from_arrays(
            offsets, whitened.ravel()
        ), _squared_deviations(matrix, model)
        return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

    fitting = vectors.filter(
        _has_no_null_entries() & (F.size("vector") == len(model.sums))
    )
    measured = wrap_rows(fitting, found=_evaluate_once(measure("vector")))
    found = col("found")
    return unwrap_rows(
        measured, whitened=found["whitened"], deviation=found["deviation"]
    )


def identity_error(fit_list: DataFrame, model: WhiteningModel) -> float:
    """Whiten all fit vectors, and return how far an entry of their covariance is from the identity.

    It is 0 for a model without components.
    """

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for matrix in _iter_matrix_chunks(batches):
            extended = np.column_stack([model.apply(matrix), np.ones(len(matrix))])
            total += np.einsum("ra,rb->ab", extended, extended)
        yield pa.record_batch({"place": np.arange(total.size), "total": total.ravel()})

    if not (size := len(model.variances)):
        return 0.0
    totals = _merge_partial_sums(
        fit_list.select("vector").mapInArrow(moments, "place long, total double")
    )
    means = np.reshape(totals, (size + 1, size + 1)) / model.n
    covariance = means[:size, :size] - np.outer(means[size, :size], means[size, :size])
    return float(np.abs(covariance - np.eye(size)).max())


def _evaluate_once(value: Column) -> Column:
    """Behind a generator a value is computed once, and not again for every later filter on it."""
    return explode(array(value))


def _has_no_null_entries() -> Column:
    """Whether the vector has no null entry. If it has, a fruitless search in it gives null."""
    return ~array_contains("vector", lit(-(2**63)))


def _split_mean(n: int, sums: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """The mean as a grid point and remainders: it is ``point + remainders / n``."""
    sums = np.array(list(sums), object)
    return (sums // max(n, 1)).astype(np.int64), sums % max(n, 1)


def _compute_covariance(fit_list: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    centre, remainders = _split_mean(n, sums)
    squares = _aggregate_exact(
        fit_list, lambda matrix: _squares_of_pair_sums(matrix - centre)
    )
    one, other = np.triu_indices(len(sums))
    # This is n^2 times the variance of each pair's sum. A dimension is paired with itself too,
    # which gives four times its own variance.
    of_pairs = (
        n * np.array(squares, object) - (remainders[one] + remainders[other]) ** 2
    )
    of_dimensions = of_pairs[one == other] // 4
    covariance = np.zeros((len(sums), len(sums)))
    entries = (of_pairs - of_dimensions[one] - of_dimensions[other]) / (2 * n * n)
    covariance[one, other] = covariance[other, one] = entries
    return covariance


def _count_and_sums(matrix: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(matrix)], matrix.sum(axis=0)])


def _squares_of_pair_sums(centred: np.ndarray) -> np.ndarray:
    """The sum of (a + b)^2 over the rows, for each dimension a and each b from a on."""
    dimensions = _widen_if_needed(centred, 4 * len(centred)).T.copy()
    sums = (dimensions[first] + dimensions[first:] for first in range(len(dimensions)))
    return np.concatenate([(pairs * pairs).sum(axis=1) for pairs in sums])


def _squared_deviations(matrix: np.ndarray, model: WhiteningModel) -> pa.Array:
    """The sum of (n * y - r)^2 for grid offsets y and remainders r, multiplied out."""
    centre, remainders = _split_mean(model.n, model.sums)
    centred = _widen_if_needed(matrix - centre, matrix.shape[1] * max(model.n, 1))
    squares = (centred * centred).sum(axis=1).astype(object)
    products = (centred * remainders.astype(centred.dtype)).sum(axis=1).astype(object)
    exact = (
        model.n * (model.n * squares - 2 * products) + (remainders * remainders).sum()
    )
    return pa.array(
        exact, _EXACT_DECIMAL_TYPE, mask=exact >= 10**_EXACT_DECIMAL_TYPE.precision
    )


def _widen_if_needed(values: np.ndarray, factor: int) -> np.ndarray:
    """The values, as Python integers if ``factor`` times a square could overflow 64 bits."""
    largest = int(np.abs(values).max(initial=0))
    return values if largest * largest * factor < 2**63 else values.astype(object)


def _aggregate_exact(
    fit_list: DataFrame, measure: Callable[[np.ndarray], np.ndarray]
) -> list[int]:
    """Add up the integers that ``measure`` gives for each chunk of vectors; none without rows."""

    def within_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            measure(matrix).astype(object) for matrix in _iter_matrix_chunks(batches)
        )
        if np.ndim(total):
            yield pa.record_batch(
                {
                    "place": range(len(total)),
                    "total": pa.array(total, _EXACT_DECIMAL_TYPE),
                }
            )

    partials = fit_list.select("vector").mapInArrow(
        within_task, "place long, total decimal(38, 0)"
    )
    return [int(total) for total in _merge_partial_sums(partials)]


def _merge_partial_sums(partials: DataFrame) -> list:
    totals = partials.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    return totals.sort_by("place")["total"].to_pylist()


def _iter_matrix_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Vectors of one length, as matrices small enough to stay in the processor's cache."""
    for batch in filter(len, batches):
        matrix = _to_matrix(batch["vector"], len(batch["vector"][0]))
        yield from np.array_split(matrix, 1 + matrix.size // _ENTRIES_PER_CHUNK)


def _to_matrix(lists: pa.Array, length: int) -> np.ndarray:
    return (
        lists.flatten()
        .to_numpy()
        .astype(np.int64, copy=False)
        .reshape(len(lists), length)
    )
