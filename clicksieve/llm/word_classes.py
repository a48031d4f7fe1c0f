"""Distributed exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

The items to cluster, *units*, are numbered from 0. Unit 0 marks the end of a text and is the only
member of class 0. Bigram counts are materialized once, sharded by unit. In each round, every shard
sequentially reassigns a subset of its units to the class that maximizes the likelihood of a class
bigram model. Only the class assignments and the class transition counts are passed between rounds.

Words that share a unit then get a separate exchange step, based on how often they are adjacent to
each class. Their counts and classes stay distributed, so the vocabulary can be of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from clicksieve.llm.batches import (
    group_by_bucket,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from clicksieve.storage.scratch import materialize

# Upper bound on the counts in a shard, even if every possible bigram occurs.
_COUNTS_PER_SHARD = 1 << 21
_MIN_SHARDS = 8
# Reassigning all units at once would make them oscillate between classes.
_MOVE_FRACTION = 0.6
_LINK_DTYPE = np.dtype([("unit", "i4"), ("other", "i4"), ("follows", "?"), ("n", "i8")])
_WORDS_PER_BATCH = 1024

# Each word has ``sizes`` consecutive cells and counts. With k classes, cell c is a left neighbor of
# class c, cell k + c is a right neighbor of class c, and cell 2k is the word following itself.
CONTEXTS_SCHEMA = (
    "shard long, words array<binary>, classes array<int>, sizes array<int>,"
    " cells array<int>, counts array<int>"
)


@dataclass(frozen=True)
class Clustering:
    """The class assignment of each unit and the class-to-class transition counts."""

    classes: np.ndarray
    transitions: np.ndarray

    @property
    def likelihood(self) -> float:
        """The training log-likelihood, omitting terms that do not depend on the clustering."""
        return (
            _n_log_n(self.transitions).sum()
            - 2 * _n_log_n(self.transitions.sum(axis=0)).sum()
        )


def cluster_units(
    bigrams: DataFrame, n_units: int, n_classes: int, n_rounds: int
) -> Clustering:
    """Return the most likely clustering found in ``n_rounds`` over ``(first, second, n)`` counts."""
    shards = _build_bigram_shards(bigrams, n_units)
    classes = np.concatenate([[0], 1 + np.arange(n_units - 1) % (n_classes - 1)])
    best = current = _count_transitions(shards, classes, n_classes)
    for round_number in range(n_rounds):
        is_movable = (
            np.random.default_rng(round_number).random(n_units) < _MOVE_FRACTION
        )
        is_movable[0] = False
        current = _count_transitions(
            shards, _run_exchange_round(shards, current, is_movable), n_classes
        )
        best = max(best, current, key=lambda clustering: clustering.likelihood)
    return best


def choose_shard_count(n_bigrams: int) -> int:
    """Return the number of shards needed to store ``n_bigrams`` counts in both directions."""
    return max(math.ceil(2 * n_bigrams / _COUNTS_PER_SHARD), _MIN_SHARDS)


def reassign_word_classes(contexts: DataFrame, transitions: np.ndarray) -> DataFrame:
    """Return each ``word``'s ``count`` and best ``class`` from ``CONTEXTS_SCHEMA`` partial counts.

    All words are scored against the same ``transitions``, which count them in their current
    classes, so the result does not depend on how they are sharded.
    """
    n_cells = 2 * len(transitions) + 1

    def reassign_shard(shard: pa.Table) -> pa.Table:
        words = pc.list_flatten(shard["words"]).combine_chunks().dictionary_encode()
        current_classes, sizes, cells, counts = (
            pc.list_flatten(shard[name]).to_numpy()
            for name in ("classes", "sizes", "cells", "counts")
        )
        ids = words.indices.to_numpy()
        offsets = sizes_to_offsets(sizes)
        totals, classes = np.zeros((2, len(words.dictionary)), np.int64)
        classes[ids] = current_classes
        for batch_id, rows in group_by_bucket(ids // _WORDS_PER_BATCH):
            batch = slice(
                batch_id * _WORDS_PER_BATCH, (batch_id + 1) * _WORDS_PER_BATCH
            )
            entries = concat_ranges(offsets[rows], sizes[rows])
            keys = (
                np.repeat(ids[rows] - batch.start, sizes[rows]) * n_cells
                + cells[entries]
            )
            sums = np.bincount(keys, counts[entries], len(classes[batch]) * n_cells)
            sums = sums.astype(np.int64).reshape(-1, n_cells)
            totals[batch] = sums[:, len(transitions) :].sum(axis=1)
            classes[batch] = _best_classes(sums, classes[batch], transitions)
        return pa.table({"word": words.dictionary, "count": totals, "class": classes})

    return contexts.groupBy("shard").applyInArrow(
        reassign_shard, "word binary, count long, class long"
    )


def _build_bigram_shards(bigrams: DataFrame, n_units: int) -> DataFrame:
    """Key each bigram by both of its units and pack each shard into a single binary row."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        links = np.rec.fromarrays(
            [shard[name].to_numpy() for name in _LINK_DTYPE.names], _LINK_DTYPE
        )
        return pa.table({"links": [links[np.argsort(links["unit"])].tobytes()]})

    def make_link(unit_col: str, other_col: str, follows: bool) -> Column:
        return struct(
            col(unit_col).alias("unit"),
            col(other_col).alias("other"),
            lit(follows).alias("follows"),
        )

    n_shards = choose_shard_count(n_units**2)
    both_directions = array(
        make_link("first", "second", True), make_link("second", "first", False)
    )
    links = bigrams.select(inline(both_directions), "n").withColumn(
        "shard", col("unit") % n_shards
    )
    return materialize(links.groupBy("shard").applyInArrow(pack_shard, "links binary"))


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(row.as_buffer(), _LINK_DTYPE)
        for batch in batches
        for row in batch["links"]
    )


def _count_transitions(
    shards: DataFrame, classes: np.ndarray, n_classes: int
) -> Clustering:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in _unpack_shards(batches):
            cells = classes[links["unit"]] * n_classes + classes[links["other"]]
            sums = np.bincount(cells, links["n"] * links["follows"])
            yield pa.record_batch({"cell": np.flatnonzero(sums), "n": sums[sums > 0]})

    partials = shards.mapInArrow(count_partition, "cell long, n double").toArrow()
    transitions = np.bincount(
        partials["cell"].to_numpy(), partials["n"].to_numpy(), n_classes**2
    )
    return Clustering(classes, transitions.astype(float).reshape(n_classes, n_classes))


def _run_exchange_round(
    shards: DataFrame, initial: Clustering, is_movable: np.ndarray
) -> np.ndarray:
    def propose_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in _unpack_shards(batches):
            classes = initial.classes.copy()
            transitions = initial.transitions.copy()
            for unit, rows in group_by_bucket(links["unit"]):
                if is_movable[unit]:
                    _reassign_unit(
                        unit, links[rows[0] : rows[-1] + 1], classes, transitions
                    )
            moved_units = np.flatnonzero(classes != initial.classes)
            yield pa.record_batch({"unit": moved_units, "class": classes[moved_units]})

    moves = shards.mapInArrow(propose_moves, "unit long, class long").toArrow()
    classes = initial.classes.copy()
    classes[moves["unit"].to_numpy()] = moves["class"].to_numpy()
    return classes


def _reassign_unit(
    unit: int, links: np.ndarray, classes: np.ndarray, transitions: np.ndarray
) -> None:
    """Move a unit to its best class, updating ``classes`` and ``transitions`` in place."""
    n_classes = len(transitions)
    is_self_loop = links["other"] == unit
    cells = classes[links["other"]] + n_classes * links["follows"]
    before, after = np.bincount(
        cells, links["n"] * ~is_self_loop, 2 * n_classes
    ).reshape(2, -1)
    self_loops = links["n"][is_self_loop].sum() / 2

    def update_transitions(class_id: int, sign: int) -> None:
        transitions[class_id] += sign * after
        transitions[:, class_id] += sign * before
        transitions[class_id, class_id] += sign * self_loops

    update_transitions(classes[unit], -1)
    diagonal = transitions.diagonal()
    gains = (
        _n_log_n_delta(transitions[:, after > 0], after[after > 0]).sum(axis=1)
        + _n_log_n_delta(transitions[before > 0].T, before[before > 0]).sum(axis=1)
        + (
            _n_log_n_delta(diagonal, after + before + self_loops)
            - _n_log_n_delta(diagonal, after)
            - _n_log_n_delta(diagonal, before)
        )
        - 2 * _n_log_n_delta(transitions.sum(axis=1) + before, after.sum() + self_loops)
    )
    classes[unit] = 1 + np.argmax(gains[1:])
    update_transitions(classes[unit], 1)


def _best_classes(
    contexts: np.ndarray, classes: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the class :func:`_reassign_unit` would pick for each row if only that word moved."""
    n_classes = len(transitions)
    all_rows = np.arange(len(classes))
    neighbor_counts = contexts[:, :-1].reshape(-1, 2, n_classes)
    self_loops = contexts[:, -1]
    before = neighbor_counts[:, 0]
    after = neighbor_counts[:, 1]
    word, cell = np.nonzero(contexts[:, :-1])
    n, current_class, (side, neighbor_class) = (
        contexts[word, cell],
        classes[word],
        np.divmod(cell, n_classes),
    )

    # Rare words share most of their (count, cell) pairs, so evaluate each distinct pair only once.
    cell_counts = np.concatenate([transitions, transitions.T])
    uniques, inverse = np.unique(n * len(cell_counts) + cell, return_inverse=True)
    deltas = _n_log_n_delta(
        cell_counts[uniques % len(cell_counts)], uniques[:, None] // len(cell_counts)
    )[inverse]
    # The row and column of a word's current class include its own counts, so subtract those first.
    deltas[np.arange(len(n)), current_class] = _n_log_n_delta(
        cell_counts[cell, current_class] - n, n
    )
    same_class = np.flatnonzero(neighbor_class == current_class)
    remaining = (
        cell_counts[cell[same_class]]
        - neighbor_counts[word[same_class], 1 - side[same_class]]
    )
    remaining[np.arange(len(same_class)), current_class[same_class]] -= (
        n[same_class] + self_loops[word[same_class]]
    )
    deltas[same_class] = _n_log_n_delta(remaining, n[same_class, None])
    gains = np.add.reduceat(deltas, find_run_starts(word))

    # Within the target class, left neighbors, right neighbors and self-loops share a diagonal entry.
    word, target = np.nonzero((before > 0) & (after > 0) | (self_loops > 0)[:, None])
    left = before[word, target]
    right = after[word, target]
    combined = left + right + self_loops[word]
    diagonal = transitions[target, target] - combined * (target == classes[word])
    gains[word, target] += (
        _n_log_n_delta(diagonal, combined)
        - _n_log_n_delta(diagonal, left)
        - _n_log_n_delta(diagonal, right)
    )

    class_totals = transitions.sum(axis=1)
    word_totals = after.sum(axis=1) + self_loops
    uniques, inverse = np.unique(word_totals, return_inverse=True)
    marginal_deltas = _n_log_n_delta(class_totals, uniques[:, None])[inverse]
    marginal_deltas[all_rows, classes] = _n_log_n_delta(
        class_totals[classes] - word_totals, word_totals
    )
    return 1 + np.argmax((gains - 2 * marginal_deltas)[:, 1:], axis=1)


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _n_log_n(counts + increment) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
