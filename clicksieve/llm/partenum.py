"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Sets with a Jaccard similarity of at least ``t`` have nearly equal sizes, and their Hamming distance
``k`` is at most ``(1 - t) / (1 + t)`` times the sum of their sizes. Sizes are bucketed into bands,
and a pair is handled in the band of its smaller set, so a set is assigned to its own band and
possibly the one below.

Each band splits the shingle hash space into ``g`` partitions of three parts each. Every combination
of two parts of a partition yields a signature: the hash of the set's shingles in those parts. With
``g > k / 2``, some partition contains at most one difference, so the two sets share a signature.
Bands use 25% more partitions than this minimum. Similar sets then share many signatures, which lets
each set prune its most frequent ones: those that are empty or come from boilerplate.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clicksieve.llm.batches import (
    WordBuffer,
    sizes_to_offsets,
    hash_ngrams,
    concat_ranges,
    mix_hashes,
)

_NUM_PARTS = 3
_PART_SUBSETS = [
    list(subset) for subset in combinations(range(_NUM_PARTS), _NUM_PARTS - 1)
]
_MAX_SET_SIZE = 1 << 30


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit shingle hashes of a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets of ``width``-word shingles with A-Z lowercased. A shorter text is one shingle."""
        words = WordBuffer.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        n_words = np.diff(words.bounds)
        sizes = np.maximum(n_words - width + 1, n_words > 0)
        starts = concat_ranges(words.bounds[:-1], sizes)
        lengths = np.repeat(np.minimum(n_words, width), sizes)
        hashes = np.empty(len(starts), np.uint64)
        for length in range(1, width + 1):
            mask = lengths == length
            hashes[mask] = hash_ngrams(word_hashes, starts[mask], length)

        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        return cls(hashes[is_new[:-1]], sizes_to_offsets(is_new)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def packed(self) -> list[bytes]:
        """Serialize each set to bytes."""
        return [
            self.hashes[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        ]

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set as two signed 64-bit integers."""
        digest_bytes = b"".join(map(xxhash.xxh3_128_digest, self.packed()))
        return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)


@dataclass(frozen=True)
class BandEntries:
    """Assignments of sets to size bands, as parallel arrays with up to two entries per set.

    Attributes:
        sets: The index of the set.
        below: 0 for the set's own band, 1 for the band below.
        bands: The index of the band.
        needed: The minimum number of signatures the set shares with any similar set in that band.
    """

    sets: np.ndarray
    below: np.ndarray
    bands: np.ndarray
    needed: np.ndarray


class PartEnum:
    """The PartEnum signature scheme for a given Jaccard similarity threshold."""

    def __init__(self, threshold: float) -> None:
        ratio = Fraction(threshold).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {threshold}"
            )
        self.ratio = ratio
        self._part = ratio.numerator
        self._whole = ratio.denominator
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                max(
                    self._largest_partner(upper_bounds[-1] + 1),
                    (upper_bounds[-1] + 1) * 11 // 10,
                )
            )
        self._tops = np.array(upper_bounds)
        max_distances = self._differences(self._tops, self._largest_partner(self._tops))
        self._partitions = (max_distances + 1) * 5 // 8 + 2

    def similar(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether sets sharing ``overlap`` shingles meet the threshold, in integer arithmetic."""
        return self._whole * overlap >= self._part * (sizes + other_sizes - overlap)

    def entries(self, sizes: np.ndarray) -> BandEntries:
        """Return the bands in which sets of these sizes can have a similar, non-identical match."""
        set_indices, below = np.divmod(np.arange(2 * len(sizes)), 2)
        sizes = sizes[set_indices]
        bands = np.maximum(np.searchsorted(self._tops, sizes) - below, 0)
        max_other_sizes = np.where(
            below, self._tops[bands], self._largest_partner(sizes)
        )
        max_distances = self._differences(sizes, max_other_sizes)
        n_partitions = self._partitions[bands]
        # The first difference in a partition changes two signatures; a second can change the third.
        min_shared = np.maximum(
            3 * n_partitions - 2 * max_distances, 2 * n_partitions - max_distances
        )
        can_match = (max_distances > 0) & (
            self._whole * max_other_sizes >= self._part * sizes
        )
        return BandEntries(
            set_indices[can_match],
            below[can_match],
            bands[can_match],
            min_shared[can_match],
        )

    def signatures(
        self, sets: ShingleSets, entries: BandEntries
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures of the entries, along with the entry index of each signature."""
        sizes = sets.sizes[entries.sets]
        n_partitions = self._partitions[entries.bands]
        hashes = sets.hashes[concat_ranges(sets.offsets[entries.sets], sizes)]
        part_offsets = sizes_to_offsets(_NUM_PARTS * n_partitions)
        # Parts are equal-width hash ranges, so a sorted set is already ordered by part.
        high_bits = (hashes >> np.uint64(34)).astype(np.int64)
        part_ids = (
            high_bits * np.repeat(_NUM_PARTS * n_partitions, sizes) >> 30
        ) + np.repeat(part_offsets[:-1], sizes)
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix_hashes(hashes))]
        )
        part_hashes = np.diff(
            prefix_sums[
                sizes_to_offsets(np.bincount(part_ids, minlength=part_offsets[-1]))
            ]
        )
        part_hashes = part_hashes.reshape(-1, _NUM_PARTS)

        salts = concat_ranges(entries.bands << 40, n_partitions) * len(_PART_SUBSETS)
        signatures = [
            mix_hashes(
                sum(part_hashes[:, part] for part in subset)
                + mix_hashes((salts + i).view("u8"))
            )
            for i, subset in enumerate(_PART_SUBSETS)
        ]
        entry_indices = np.repeat(np.arange(len(n_partitions)), n_partitions)
        return np.concatenate(signatures), np.tile(entry_indices, len(_PART_SUBSETS))

    def _largest_partner(self, sizes: np.ndarray | int) -> np.ndarray | int:
        return sizes * self._whole // self._part

    def _differences(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets of these sizes."""
        return (
            (sizes + other_sizes)
            * (self._whole - self._part)
            // (self._whole + self._part)
        )
