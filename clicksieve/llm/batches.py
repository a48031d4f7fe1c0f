"""Arrow and NumPy helpers for processing text in chunks of a few megabytes within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20
SPACE_BYTE = 0x20


def chunk_ranges(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into slices whose total size exceeds ``limit`` by less than one row."""
    sizes = sizes.astype(np.int64)
    starts = find_run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_chunks(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield size-bounded chunks from arrays of non-null texts, never splitting a text."""
    for texts in arrays:
        for row_slice in chunk_ranges(pc.binary_length(texts).to_numpy()):
            yield texts[row_slice]


def row_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like :func:`iter_text_chunks`, but for record batches with a ``text`` column."""
    for batch in batches:
        for row_slice in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets; the inverse of :func:`strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(strings: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the strings, and the string offsets."""
    strings = list(strings)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(np.fromiter(map(len, strings), np.int64))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that separate words."""
    return (data == SPACE_BYTE) | ((data >= 0x09) & (data <= 0x0D))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to uint64 hashes; the multiplier is 2^64 over the golden ratio."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a 64-bit hash of the word n-gram beginning at each index in ``starts``."""
    hashes = np.full(len(starts), ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes = mix_hashes(hashes + word_hashes[starts + offset])
    return hashes


@dataclass(frozen=True)
class WordBuffer:
    """The words of several texts packed into one buffer, each followed by exactly one space.

    Attributes:
        data: The UTF-8 bytes. Consecutive words form a contiguous slice.
        starts: The byte offset of each word in ``data``, followed by the final end offset.
        bounds: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBuffer:
        """Build a buffer by splitting non-null texts on whitespace."""
        data, starts, ends, bounds = find_word_boundaries(texts)
        keep_mask = ~is_space(data)
        keep_mask[ends] = True
        packed = data[keep_mask]
        offsets = sizes_to_offsets(ends - starts + 1)
        packed[offsets[1:] - 1] = SPACE_BYTE
        return cls(packed, offsets, bounds)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words as bytes and the indices."""
        encoded = buffers_to_strings(self.data, self.starts).dictionary_encode()
        return pc.binary_slice(encoded.dictionary, 0, -1), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        distinct_words, indices = self.encode()
        digests = map(
            xxhash.xxh3_64_intdigest, distinct_words.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(distinct_words))[indices]

    def phrase_starts(self, ngram_size: int) -> np.ndarray:
        """Return the first word index of every n-gram that does not cross a text boundary."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - ngram_size + 1, 0)
        )


def find_word_boundaries(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes with a space after each text, the word start and end offsets,
    and the index of each text's first word followed by the total word count."""
    data, offsets = strings_to_buffers(texts)
    data = np.insert(data, offsets[1:], SPACE_BYTE)
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return (
        data,
        starts,
        ends,
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


class BoundedCache:
    """Memoizes an expensive function of byte strings for the first ``capacity`` keys in a task."""

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], capacity: int = 500_000
    ) -> None:
        self._function = func
        self._capacity = capacity
        self._keys = pa.array([], pa.large_binary())
        self._values = func(self._keys)

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        """Return the value for each key, calling the function only on cache misses."""
        indices = pc.index_in(distinct_keys, self._keys).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = distinct_keys.take(misses)
        values = pa.concat_arrays([self._values, self._function(new_keys)])
        if len(self._keys) < self._capacity and self._keys.nbytes < 4 * CHUNK_BYTES:
            self._keys, self._values = pa.concat_arrays([self._keys, new_keys]), values
        return values.take(indices)


def iter_partial_sums(
    counts: Iterable[pa.Table], max_rows: int = 750_000
) -> Iterator[pa.Table]:
    """Yield partial sums of ``n`` by ``key`` within a task, flushing at ``max_rows`` input rows."""
    buffered = []
    for table in chain(counts, [None]):
        if table is not None:
            buffered.append(table)
        if buffered and (table is None or sum(map(len, buffered)) >= max_rows):
            combined = pa.concat_tables(buffered)
            buffered = []
            yield _sum_by_key(combined)


def _sum_by_key(table: pa.Table) -> pa.Table:
    """Sum ``n`` by ``key``.

    Integer keys are grouped by sorting, because a hash table would take several times their size.
    """
    if pa.types.is_integer(table["key"].type):
        keys, indices = np.unique(table["key"].to_numpy(), return_inverse=True)
    else:
        encoded = table["key"].combine_chunks().dictionary_encode()
        keys = encoded.dictionary
        indices = encoded.indices.to_numpy()
    return pa.table(
        {"key": keys, "n": np.bincount(indices, table["n"].to_numpy()).astype(np.int64)}
    )


def group_by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct bucket id with the indices at which it occurs."""
    order = np.argsort(buckets, kind="stable")
    starts = find_run_starts(buckets[order])
    return zip(
        buckets[order[starts]].tolist(), np.split(order, starts[1:]), strict=False
    )
