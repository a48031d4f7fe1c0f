"""The gap-weighted subsequence kernel (Lodhi et al., 2002), with gaps of any length.

A string's feature vector holds the weights of all its subsequences of ``ORDER`` characters, and the
kernel is the inner product of two such vectors. Each skipped character, whether a letter or a
space, multiplies the weight by ``DECAY``. A word with inserted characters therefore keeps all its
subsequences at a lower weight, while a word that only looks similar shares almost none of them.

Feature vectors are only enumerated for the landmarks. Each word is first matched against a trie of
the landmark subsequences, which prunes nearly all of them, and the remaining weights are computed
by dynamic programming. Both steps are linear in the word's length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicksieve.llm.batches import chunk_ranges, to_code_points, concat_ranges

ORDER = 6
DECAY = 0.5
# Weights of longer strings are normalized to this length, so that long random strings do not
# score highly just because of their size.
TYPICAL_WORD_LENGTH = 24

_CHARS_PER_BATCH = 1 << 13


def marked(word: str) -> str:
    """Add start and end markers to a word, padding with end markers to ``ORDER`` characters."""
    return f"^{word}$".ljust(ORDER, "$")


class SparseKernel(NamedTuple):
    """A word-by-landmark kernel matrix in sparse coordinate (COO) format, sorted by word.

    Duplicate entries are summed. Nearly all values are zero and are not stored.
    """

    n_words: int
    n_landmarks: int
    words: np.ndarray
    landmarks: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix by a vector of landmark weights."""
        sums = np.bincount(
            self.words, self.values * weights[self.landmarks], self.n_words
        )
        return sums.astype(float, copy=False)

    def sums(self, word_ids: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
        """Sum the rows for ``word_ids`` in consecutive groups and return a dense matrix."""
        start, end = (
            np.searchsorted(self.words, word_ids, side) for side in ("left", "right")
        )
        entries = concat_ranges(start, end - start)
        group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
        flat_idx = (
            np.repeat(group_ids, end - start) * self.n_landmarks
            + self.landmarks[entries]
        )
        sums = np.bincount(
            flat_idx, self.values[entries], len(group_sizes) * self.n_landmarks
        )
        return sums.reshape(len(group_sizes), self.n_landmarks)

    def beside(self, other: SparseKernel) -> SparseKernel:
        """Append the landmark columns of ``other``, a kernel matrix over the same words."""
        words = np.append(self.words, other.words)
        landmarks = np.append(self.landmarks, other.landmarks + self.n_landmarks)
        order = np.argsort(words, kind="stable")
        entries = (
            words[order],
            landmarks[order],
            np.append(self.values, other.values)[order],
        )
        return SparseKernel(
            self.n_words, self.n_landmarks + other.n_landmarks, *entries
        )


class Landmarks:
    """Short reference strings that words are compared against after applying :func:`marked`."""

    def __init__(self, strings: Sequence[str]) -> None:
        self.strings = list(strings)
        features = [_subsequence_weights(string) for string in strings]
        subsequences = sorted(set().union(*features))
        feature_index = {subsequence: i for i, subsequence in enumerate(subsequences)}
        self._bags = np.zeros((len(feature_index), len(features)))
        for column, weights in zip(self._bags.T, features, strict=True):
            column[[feature_index[subsequence] for subsequence in weights]] = list(
                weights.values()
            )
        self._held = np.nonzero(self._bags)

        self._alphabet, char_ids = np.unique(
            to_code_points(subsequences)[0], return_inverse=True
        )
        self._letters = char_ids.reshape(-1, ORDER)
        # A trie node is a range of the sorted subsequences, identified by its start index.
        is_node_start = np.logical_or.accumulate(
            np.diff(self._letters, axis=0, prepend=-1), axis=1
        )
        self._levels = [np.flatnonzero(starts) for starts in is_node_start.T]

    def __len__(self) -> int:
        return len(self.strings)

    def kernel(self, words: pa.Array) -> SparseKernel:
        """Compute the kernel between every word and every landmark."""
        chunks = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for rows in chunk_ranges(
            pc.binary_length(words).to_numpy() + 2, _CHARS_PER_BATCH
        ):
            word_ids, feature_ids, weights = self._bags_of(words[rows])
            chunks.append((word_ids + rows.start, feature_ids, weights))
        word_ids, feature_ids, weights = map(np.concatenate, zip(*chunks, strict=True))
        start, end = (
            np.searchsorted(self._held[0], feature_ids, side)
            for side in ("left", "right")
        )
        coords = tuple(axis[concat_ranges(start, end - start)] for axis in self._held)
        word_ids = np.repeat(word_ids, end - start)
        weights = np.repeat(weights, end - start)
        return SparseKernel(
            len(words), len(self), word_ids, coords[1], weights * self._bags[coords]
        )

    def whitening(self) -> np.ndarray:
        """Return the Nystroem projection matrix, which maps rows of :meth:`kernel` to vectors whose
        inner products approximate the kernel (Williams and Seeger, 2001)."""
        eigenvalues, eigenvectors = np.linalg.eigh(self._bags.T @ self._bags)
        is_stable = eigenvalues > 1e-4
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def _bags_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word ids, feature ids and weights for the landmark subsequences in each word."""
        code_points, offsets = to_code_points(
            map(marked, words.to_numpy(zero_copy_only=False))
        )
        in_alphabet = np.isin(code_points, self._alphabet)
        char_ids = np.where(
            in_alphabet,
            np.searchsorted(self._alphabet, code_points),
            len(self._alphabet),
        )
        word_ids, feature_ids = self._contained(char_ids, offsets)
        weights = _compute_span_weights(
            char_ids,
            offsets[word_ids],
            offsets[word_ids + 1],
            self._letters[feature_ids],
        )
        return (
            word_ids,
            feature_ids,
            weights * np.minimum(TYPICAL_WORD_LENGTH / np.diff(offsets)[word_ids], 1),
        )

    def _contained(
        self, char_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie for all words, matching each character at its earliest position."""
        next_pos = np.full(
            (len(self._alphabet) + 1, len(char_ids) + 1), len(char_ids), np.int32
        )
        next_pos[char_ids, np.arange(len(char_ids))] = np.arange(len(char_ids))
        next_pos = np.minimum.accumulate(next_pos[:, ::-1], axis=1)[:, ::-1]

        word_ids = np.arange(len(offsets) - 1)
        pos = offsets[:-1]
        parents = np.zeros(1, int)
        nodes = np.zeros_like(word_ids)
        for depth, level in enumerate(self._levels):
            child_offsets = np.append(np.searchsorted(level, parents), len(level))
            n_children = np.diff(child_offsets)[nodes]
            nodes = concat_ranges(child_offsets[nodes], n_children)
            word_ids = np.repeat(word_ids, n_children)
            pos = (
                next_pos[self._letters[level, depth][nodes], np.repeat(pos, n_children)]
                + 1
            )
            matched = np.flatnonzero(pos <= offsets[1:][word_ids])
            word_ids = word_ids[matched]
            nodes = nodes[matched]
            pos = pos[matched]
            parents = level
        return word_ids, parents[nodes]


def _subsequence_weights(string: str) -> Counter[str]:
    weights = Counter()
    for positions in combinations(range(len(string)), ORDER):
        n_skipped = positions[-1] - positions[0] + 1 - ORDER
        weights["".join(string[pos] for pos in positions)] += DECAY**n_skipped
    return weights


def _compute_span_weights(
    char_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, subsequences: np.ndarray
) -> np.ndarray:
    """Sum each subsequence's weight over all its occurrences in its span of ``char_ids``."""
    n_chars = len(char_ids)
    occurrences = np.sort(char_ids * n_chars + np.arange(n_chars))
    totals = np.zeros(len(starts))
    for rows in chunk_ranges(ends - starts, 1 << 20):
        prev_pos = weights = None
        for chars in subsequences[rows].T:
            lo, hi = np.searchsorted(
                occurrences, chars * n_chars + [starts[rows], ends[rows]]
            )
            span_ids = np.repeat(np.arange(len(chars)), hi - lo)
            pos = span_ids * n_chars + occurrences[concat_ranges(lo, hi - lo)] % n_chars
            weights = (
                np.ones(len(pos))
                if weights is None
                else _extend_matches(weights, prev_pos, pos, n_chars)
            )
            prev_pos = pos
        totals[rows] = np.bincount(span_ids, weights)
    return totals


def _extend_matches(
    weights: np.ndarray, prev_pos: np.ndarray, next_pos: np.ndarray, n_chars: int
) -> np.ndarray:
    """Extend partial matches ending at ``prev_pos`` to each later ``next_pos`` in the same span.

    Positions are encoded as ``span_id * n_chars + offset``. The decayed prefix sums are computed by
    a scan that doubles its stride on each pass.
    """
    span_ids, stride = prev_pos // n_chars, 1
    while len(src := np.flatnonzero(span_ids[stride:] == span_ids[:-stride])):
        weights[src + stride] += weights[src] * DECAY ** (
            prev_pos[src + stride] - prev_pos[src]
        )
        stride *= 2
    prev_idx = np.searchsorted(prev_pos, next_pos) - 1
    has_predecessor = (prev_idx >= 0) & (span_ids[prev_idx] == next_pos // n_chars)
    return (
        has_predecessor
        * weights[prev_idx]
        * DECAY ** np.abs(next_pos - prev_pos[prev_idx] - 1)
    )
