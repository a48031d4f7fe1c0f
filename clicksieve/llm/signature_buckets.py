"""Find the few signatures shared by multiple sets without creating a row for every signature."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.batches import (
    buffers_to_strings,
    strings_to_buffers,
    row_chunks,
    find_run_starts,
)
from clicksieve.llm.partenum import BandEntries, PartEnum, ShingleSets
from clicksieve.storage.scratch import materialize, releasing_shuffles

_BUCKET_SHINGLES = 1 << 20
# An entry is a (set, band) pair. Within a bucket, a 32-bit tag identifies the signature; a hash
# collision only adds a false-positive candidate.
_POSTING = np.dtype([("tag", "u4"), ("entry", "i8")])
_SHARED = np.dtype([("signature", "i8"), ("entry", "i8")])


def compute_entry_ids(digests: np.ndarray, entries: BandEntries) -> np.ndarray:
    """Build each entry's id from 63 bits of its set's digest and one bit identifying the band."""
    return digests[entries.sets, 0] & ~1 | entries.below


def find_shared_signatures(
    texts: DataFrame, sets: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    """Materialize ``(signature, entry)`` rows for signatures that occur in multiple entries."""
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(math.ceil(total_shingles / _BUCKET_SHINGLES), n_partitions)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in row_chunks(batches):
            yield _pack_postings(
                ShingleSets.of(chunk["text"], width), scheme, n_buckets
            )

    packed = texts.select("text").mapInArrow(
        emit_postings, "bucket long, postings binary, shared binary"
    )
    shared = packed.groupBy("bucket").applyInArrow(
        _sift_bucket, "signature long, entry long"
    )
    with releasing_shuffles(texts.sparkSession):
        return materialize(shared)


def _pack_postings(
    sets: ShingleSets, scheme: PartEnum, n_buckets: int
) -> pa.RecordBatch:
    """Serialize a chunk's signatures into one row per bucket.

    Two entries are enough to detect a shared signature. Any further entries are marked as shared
    and distributed across buckets by entry id, so that a hot signature does not cause skew.
    """
    digests = sets.digests()
    sizes = np.zeros_like(sets.sizes)
    unique_idx = np.unique(digests, axis=0, return_index=True)[1]
    sizes[unique_idx] = sets.sizes[unique_idx]
    entries = scheme.entries(sizes)
    hashes, entry_idx = scheme.signatures(sets, entries)
    signatures = (
        (hashes >> np.uint64(32)) % n_buckets << np.uint64(32)
    ) | hashes.astype("u4")
    order = np.argsort(signatures)
    signatures, entry_ids = (
        signatures[order].view("i8"),
        compute_entry_ids(digests, entries)[entry_idx[order]],
    )

    is_known_shared = _is_third_or_later(signatures)
    buckets = np.where(is_known_shared, entry_ids % n_buckets, signatures >> 32)
    order = np.argsort(buckets, kind="stable")
    bucket_ids = buckets[order[find_run_starts(buckets[order])]]

    def serialize(dtype: np.dtype, mask: np.ndarray) -> pa.Array:
        rows = order[mask[order]]
        records = np.rec.fromarrays(
            [signatures[rows].astype(dtype[0]), entry_ids[rows]], dtype
        )
        offsets = (
            np.append(np.searchsorted(buckets[rows], bucket_ids), len(rows))
            * dtype.itemsize
        )
        return buffers_to_strings(np.frombuffer(records, np.uint8), offsets).cast(
            pa.binary()
        )

    postings = serialize(_POSTING, ~is_known_shared)
    shared = serialize(_SHARED, is_known_shared)
    return pa.record_batch(
        {"bucket": bucket_ids, "postings": postings, "shared": shared}
    )


def _sift_bucket(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's shared signatures, retaining at most two entries of each after a flush."""

    def to_record_batch(postings: np.ndarray) -> pa.RecordBatch:
        signatures = key[0].as_py() << 32 | postings["tag"].astype("i8")
        return pa.record_batch({"signature": signatures, "entry": postings["entry"]})

    retained, pending = np.empty(0, _POSTING), []
    for batch in batches:
        known_shared = strings_to_buffers(batch["shared"])[0].view(_SHARED)
        yield pa.record_batch({name: known_shared[name] for name in _SHARED.names})
        pending.append(strings_to_buffers(batch["postings"])[0].view(_POSTING))
        if sum(map(len, pending)) > 2 * _BUCKET_SHINGLES:
            unique, shared = _split_unique_and_shared(
                np.concatenate([retained, *pending])
            )
            is_excess = _is_third_or_later(shared["tag"])
            yield to_record_batch(shared[is_excess])
            retained = np.concatenate([unique, shared[~is_excess]])
            pending = []
    yield to_record_batch(
        _split_unique_and_shared(np.concatenate([retained, *pending]))[1]
    )


def _split_unique_and_shared(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate postings, sort them by tag and split them into single- and multi-entry tags."""
    order = np.argsort(
        postings["tag"].astype("u8") << 32 | postings["entry"].astype("u4")
    )
    tags = postings["tag"][order]
    entries = postings["entry"][order]
    is_first = np.ones(len(tags), bool)
    is_first[1:] = (tags[1:] != tags[:-1]) | (entries[1:] != entries[:-1])
    postings = postings[order[is_first]]
    tags = tags[is_first]
    equals_prev = np.zeros(len(tags) + 1, bool)
    equals_prev[1:-1] = tags[1:] == tags[:-1]
    is_shared = equals_prev[1:] | equals_prev[:-1]
    return postings[~is_shared], postings[is_shared]


def _is_third_or_later(sorted_values: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(sorted_values), bool)
    mask[2:] = sorted_values[2:] == sorted_values[:-2]
    return mask
