"""Remove long passages that occur more than once, using super-k-mer partitioning.

A window's *minimiser* is the smallest hash of the word n-grams it contains. Identical windows have
the same minimiser, as do most adjacent windows. Consecutive windows that share a minimiser are
therefore shuffled to its bucket as one packed string, a *super-k-mer*, which costs about three
words per window instead of the full window. Within a bucket, duplicate windows are found by sorting
on the words themselves rather than on hashes.

Two kinds of skew are handled before the shuffle. A task that sees the same string many times emits
only two copies. A hot minimiser that would overload a bucket, such as one from boilerplate in
varying contexts, is replaced by the hash of the whole window.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, desc, sort_array, struct

from clicksieve.llm.batches import (
    WordBuffer,
    buffers_to_strings,
    chunk_ranges,
    find_word_boundaries,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_partial_sums,
    hash_ngrams,
    strings_to_buffers,
    row_chunks,
    find_run_starts,
    mix_hashes,
)
from clicksieve.llm.columns import fingerprint, unwrap_rows, text_or_empty, wrap_rows
from clicksieve.operators.joins import null_safe_join
from clicksieve.storage.scratch import (
    ensure_deterministic_order,
    materialize,
    releasing_shuffles,
)

_MINIMISER_WORDS = 6
_MAX_RUN_WINDOWS = 256
# Maximum number of hot minimisers to rehash. Any other covers under a millionth of all strings.
_MAX_SPREAD = 1 << 20
# Location of a super-k-mer: its text's fingerprint and its word range. ``tag`` holds bits of the
# minimiser, and ``periodic`` flags strings that may contain the same window twice.
_PLACE = np.dtype(
    {
        "names": ["high", "low", "start", "end", "tag", "periodic"],
        "formats": ["i8", "i8", "i4", "i4", "u4", "?"],
    }
)
_RANGE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_CUT = "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, bucket_strings: int = 32_768
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs at another position.

    All occurrences are removed, including repeats within one document, and duplicates are detected
    on the original input. Words are compared verbatim, ignoring the whitespace between them, and
    the remaining words keep their whitespace. ``bucket_strings`` is the target number of
    super-k-mers that a task holds in memory at once.

    Adds ``n_words``, ``n_removed`` and ``removed``, the half-open ranges of removed word indices.
    A null text stays null and has no words. Ids do not affect matching, so duplicate rows are
    treated like any other duplicate text.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    doc_key = fingerprint(col("doc_id"), col("text"))
    texts = ensure_deterministic_order(
        documents.select(doc_key.alias("key"), text_or_empty().alias("text"))
    )
    n_buckets, hot_keys = _plan_buckets(texts.select("text"), window, bucket_strings)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_super_kmers(chunk, window, hot_keys, n_buckets)
            for chunk in row_chunks(batches)
        )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for locations in _count_bucket(batches, window, 2 * bucket_strings):
            yield pa.record_batch(
                {name: locations[name] for name in ("high", "low", "start", "end")}
            )

    duplicate_ranges = (
        texts.select("key.*", "text")
        .mapInArrow(pack_batches, "bucket long, places binary, strings binary")
        .groupBy("bucket")
        .applyInArrow(find_duplicates, "high long, low long, start int, end int")
        .groupBy(struct("high", "low").alias("key"))
        .agg(sort_array(collect_set(struct("start", "end"))).alias("covered"))
    )
    with releasing_shuffles(documents.sparkSession):
        duplicate_ranges = materialize(duplicate_ranges)

    @arrow_udf(_CUT)
    def remove_ranges(
        arrays: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, ranges in arrays:
            for rows in chunk_ranges(pc.binary_length(batch).fill_null(0).to_numpy()):
                yield _remove_word_ranges(batch[rows], ranges[rows])

    joined = null_safe_join(
        wrap_rows(documents, key=doc_key), duplicate_ranges, ["key"], "left"
    )
    joined = joined.withColumn("result", remove_ranges("row.text", "covered"))
    result_fields = joined.schema["result"].dataType.names
    return unwrap_rows(joined, **{name: col("result")[name] for name in result_fields})


def _plan_buckets(
    texts: DataFrame, window: int, bucket_strings: int
) -> tuple[int, np.ndarray]:
    """Return the bucket count and the sorted hot minimisers, each of which would overflow a bucket."""
    no_hot_keys = np.empty(0, np.uint64)

    def extract_keys(chunk: pa.RecordBatch) -> pa.Table:
        keys = _find_super_kmers(WordBuffer.of(chunk["text"]), window, no_hot_keys)[
            0
        ].view(np.int64)
        return pa.table({"key": keys, "n": np.ones(len(keys), np.int64)})

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keys that a task sees only once cannot overload a bucket, so count them under the null key.
        for partial_counts in iter_partial_sums(map(extract_keys, row_chunks(batches))):
            repeated = partial_counts.filter(pc.greater(partial_counts["n"], 1))
            yield from repeated.to_batches()
            yield pa.record_batch(
                [[None], [len(partial_counts) - len(repeated)]], partial_counts.schema
            )

    key_counts = (
        texts.mapInArrow(count_keys, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    key_counts = materialize(key_counts)
    total = key_counts.agg(F.sum("n")).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(total / bucket_strings), n_partitions)
    hot_counts = key_counts.filter(
        col("key").isNotNull() & (col("n") > total / n_buckets)
    )
    hot_keys = (
        hot_counts.orderBy(desc("n"), "key")
        .limit(min(n_buckets, _MAX_SPREAD))
        .toArrow()["key"]
    )
    return n_buckets, np.sort(hot_keys.to_numpy().view(np.uint64))


def _find_super_kmers(
    words: WordBuffer, window: int, hot_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each super-k-mer's key, start word index, exclusive end index and periodic flag."""
    window_starts = words.phrase_starts(window)
    if not len(window_starts):
        return np.empty(0, np.uint64), window_starts, window_starts, np.empty(0, bool)
    ngram_size = min(_MINIMISER_WORDS, window)
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(
        word_hashes, np.arange(len(word_hashes) - ngram_size + 1), ngram_size
    )
    keys = _sliding_window_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)[
        window_starts
    ]
    starts_with_minimiser = ngram_hashes[window_starts] == keys
    if len(hot_keys):
        is_hot = hot_keys[np.searchsorted(hot_keys, keys) % len(hot_keys)] == keys
        keys[is_hot] = hash_ngrams(word_hashes, window_starts[is_hot], window)

    is_boundary = np.zeros(len(keys) + 1, bool)
    is_boundary[find_run_starts(keys)] = is_boundary[
        np.searchsorted(window_starts, words.bounds)
    ] = True
    run_offsets = np.flatnonzero(is_boundary)
    is_boundary[:-1] |= (
        np.arange(len(keys)) - run_offsets[offsets_to_segment_ids(run_offsets)]
    ) % _MAX_RUN_WINDOWS == 0
    run_offsets = np.flatnonzero(is_boundary)
    # Identical windows have their first minimiser at the same offset, so a run can only repeat a
    # window if a minimiser slides out of the window between the two occurrences.
    periodic = np.logical_or.reduceat(
        starts_with_minimiser & ~is_boundary[1:], run_offsets[:-1]
    )
    return (
        keys[run_offsets[:-1]],
        window_starts[run_offsets[:-1]],
        window_starts[run_offsets[1:] - 1] + window,
        periodic,
    )


def _pack_super_kmers(
    chunk: pa.RecordBatch, window: int, hot_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition the chunk's super-k-mers by bucket and serialise them as one row per bucket."""
    words = WordBuffer.of(chunk["text"])
    keys, starts, ends, periodic = _find_super_kmers(words, window, hot_keys)
    keys = mix_hashes(keys)
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    locations = np.empty(len(keys), _PLACE)
    locations["high"], locations["low"] = (
        chunk["high"].to_numpy()[text_idx],
        chunk["low"].to_numpy()[text_idx],
    )
    locations["start"], locations["end"] = (
        starts - words.bounds[text_idx],
        ends - words.bounds[text_idx],
    )
    locations["tag"], locations["periodic"] = keys >> np.uint64(32), periodic

    data = words.data.tobytes()
    spans = map(slice, words.starts[starts].tolist(), words.starts[ends].tolist())
    strings = _blank_extra_duplicates(data[span] for span in spans)
    # Blanked strings are known duplicates and need no counting, so any bucket can emit their location.
    buckets = (
        np.where(strings == b"", np.arange(len(keys), dtype=np.uint64), keys)
        % n_buckets
    )
    order = np.argsort(buckets, kind="stable")
    bounds = np.append(find_run_starts(buckets[order]), len(order))
    strings, compress = (
        strings[order].tolist(),
        zstandard.ZstdCompressor(level=3).compress,
    )
    payloads = [
        compress(b"\n".join(strings[start:end]))
        for start, end in pairwise(bounds.tolist())
    ]
    packed_locations = buffers_to_strings(
        locations[order].view(np.uint8), bounds * _PLACE.itemsize
    )
    return pa.record_batch(
        {
            "bucket": buckets[order[bounds[:-1]]].astype(np.int64),
            "places": packed_locations.cast(pa.binary()),
            "strings": pa.array(payloads, pa.binary()),
        }
    )


def _blank_extra_duplicates(strings: Iterable[bytes]) -> np.ndarray:
    """Keep two copies of each string, enough to detect a repeat, and blank any further copies.

    The empty string is a sentinel for a known duplicate.
    """
    counts: dict[bytes, int] = {}
    compacted = []
    for string in strings:
        counts[string] = count = counts.get(string, 0) + 1
        compacted.append(string if count < 3 else b"")
    return np.array(compacted, object)


def _count_bucket(
    batches: Iterator[pa.RecordBatch], window: int, room: int
) -> Iterator[np.ndarray]:
    """Yield the locations of the duplicate windows in a bucket.

    Extra copies are flushed whenever the buffer holds more than ``room`` strings.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    location_chunks, strings = [], []
    for batch in batches:
        for packed_locations, packed_strings in zip(
            batch["places"], batch["strings"], strict=True
        ):
            location_chunks.append(np.frombuffer(packed_locations.as_py(), _PLACE))
            strings += decompress(packed_strings.as_py()).split(b"\n")
            if len(strings) > room:
                locations = np.concatenate(location_chunks)
                compacted = _blank_extra_duplicates(strings)
                is_blank = compacted == b""
                yield locations[is_blank]
                location_chunks = [locations[~is_blank]]
                strings = compacted[~is_blank].tolist()
                room = max(room, 2 * len(strings))

    locations = np.concatenate(location_chunks)
    encoded = pa.array(strings, pa.large_binary()).dictionary_encode()
    string_ids = encoded.indices.to_numpy()
    _, first_indices, counts = np.unique(
        string_ids, return_index=True, return_counts=True
    )
    is_blank = pc.binary_length(encoded.dictionary).to_numpy() == 0
    yield locations[(is_blank | (counts > 1))[string_ids]]

    distinct = locations[first_indices]
    _, tag_ids, tag_counts = np.unique(
        distinct["tag"], return_inverse=True, return_counts=True
    )
    is_candidate = (tag_counts[tag_ids] > 1) | distinct["periodic"]
    yield _find_repeated_windows(
        encoded.dictionary.filter(is_candidate), distinct[is_candidate], window
    )


def _find_repeated_windows(
    strings: pa.Array, places: np.ndarray, window: int
) -> np.ndarray:
    """Return the subranges of ``places`` covered by windows that occur more than once in ``strings``."""
    words = WordBuffer.of(strings)
    window_starts = words.phrase_starts(window)
    ranks = _sliding_window_reduce(
        words.encode()[1].astype(np.int64), window, _rank_pairs
    )[window_starts]
    window_starts = window_starts[np.bincount(ranks)[ranks] > 1]
    string_idx = np.searchsorted(words.bounds, window_starts, "right") - 1
    run_starts = find_run_starts(
        window_starts - np.arange(len(window_starts)) + string_idx
    )
    duplicates = places[string_idx[run_starts]]
    duplicates["start"] += (
        window_starts[run_starts] - words.bounds[string_idx[run_starts]]
    )
    duplicates["end"] = (
        duplicates["start"]
        + np.diff(run_starts, append=len(window_starts))
        - 1
        + window
    )
    return duplicates


def _sliding_window_reduce(
    values: np.ndarray, length: int, combine: np.ufunc
) -> np.ndarray:
    """Reduce each window of ``length`` values by repeatedly doubling spans, which may overlap."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(left << 32 | right, return_inverse=True)[1]


def _remove_word_ranges(texts: pa.Array, word_ranges: pa.Array) -> pa.StructArray:
    """Remove the sorted, possibly overlapping word ranges from each text."""
    data, starts, _, bounds = find_word_boundaries(texts.fill_null(""))
    offsets = strings_to_buffers(texts.fill_null(""))[1] + np.arange(len(texts) + 1)
    output_texts = texts.cast(pa.large_binary()).to_pylist()
    removed: list[list[list[int]]] = [[] for _ in output_texts]
    text_indices = offsets_to_segment_ids(
        sizes_to_offsets(pc.list_value_length(word_ranges).fill_null(0).to_numpy())
    )
    range_starts, range_ends = (
        field.to_numpy().tolist() for field in word_ranges.flatten().flatten()
    )
    for text_idx, start, end in zip(
        text_indices.tolist(), range_starts, range_ends, strict=True
    ):
        if removed[text_idx] and start <= removed[text_idx][-1][1]:
            removed[text_idx][-1][1] = max(removed[text_idx][-1][1], end)
        else:
            removed[text_idx].append([start, end])

    for text_idx in np.unique(text_indices):
        word_offsets = np.append(
            starts[bounds[text_idx] : bounds[text_idx + 1]], offsets[text_idx + 1] - 1
        )
        retained_spans = np.concatenate(
            [
                [offsets[text_idx]],
                word_offsets[np.ravel(removed[text_idx])],
                word_offsets[-1:],
            ]
        )
        output_texts[text_idx] = b"".join(
            data[start:end].tobytes() for start, end in retained_spans.reshape(-1, 2)
        )
    columns = {
        "text": pa.array(output_texts, pa.binary()).view(pa.string()),
        "n_words": pa.array(np.diff(bounds)),
        "n_removed": pa.array(
            [sum(end - start for start, end in ranges) for ranges in removed],
            pa.int64(),
        ),
        "removed": pa.array(
            [list(map(tuple, ranges)) for ranges in removed], pa.list_(_RANGE)
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
