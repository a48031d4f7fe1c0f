"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

A text is tokenized into words with A-Z lowercased, followed by one end token, which also serves as
the context of the first word. Every training word is assigned a class from its own contexts in two
stages. First, the most frequent words are clustered individually and the rest are clustered in
suffix buckets. Then an exchange step reassigns each bucketed word to its best-fitting class. Only
out-of-vocabulary words fall back to their suffix's class. Both factors use additive smoothing, and
each class reserves a slot for one unknown word.

Word counts over the training texts are exact. The vocabulary stays in a Spark table: tasks receive
a bounded lexicon of the most frequent words, and a join supplies the other counts and classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    length,
    lit,
    log10,
    log2,
    rint,
)

from clicksieve.llm.batches import (
    CHUNK_BYTES,
    WordBuffer,
    buffers_to_strings,
    chunk_ranges,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_partial_sums,
    strings_to_buffers,
    row_chunks,
    find_run_starts,
    mix_hashes,
)
from clicksieve.llm.columns import text_or_empty
from clicksieve.llm.word_classes import (
    CONTEXTS_SCHEMA,
    cluster_units,
    choose_shard_count,
    reassign_word_classes,
)
from clicksieve.operators.joins import null_safe_join
from clicksieve.session import session_option
from clicksieve.storage.scratch import (
    materialize,
    releasing_shuffles,
    save_table,
    new_scratch_path,
    scratch_scope,
    with_unique_ids,
)

_END = 0
_ENDINGS = 512
_ENDING_BYTES = 3
_MAX_HEAD_WORD_BYTES = 64
_CHUNK_TOKENS = 1 << 19
# Building class sequences uses many times the chunk size in memory and, unlike counting, gains
# little from large chunks.
_TRACE_BYTES = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """Lookup table of the most frequent words' counts and classes, plus the suffix classes."""

    words: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    ending_classes: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and count, or its suffix class and 0 if not in the lexicon."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        counts = np.append(self.counts, 0)[indices]
        classes = np.append(self.classes, 0)[indices]
        classes[counts == 0] = self.ending_classes[
            _suffix_unit_ids(words.filter(counts == 0))
        ]
        return classes, counts


@dataclass(frozen=True)
class ClassBigramModel:
    """A trained class-based bigram model.

    Attributes:
        vocabulary: Materialized table with the ``count`` and ``class`` of every ``word``.
        lexicon: In-memory lookup table of the most frequent vocabulary words.
        log_transitions: log10 probability of a transition from one class (row) to another (column).
        log_masses: log10 of each class's smoothed count, the denominator of its emissions.
        smoothing: Additive smoothing constant applied to every count.
        n_texts, n_tokens, n_types: The numbers of training texts, tokens and distinct tokens.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    log_transitions: np.ndarray
    log_masses: np.ndarray
    smoothing: float
    n_texts: int
    n_tokens: int
    n_types: int


def train_and_score(
    documents: DataFrame,
    is_training: Column,
    n_classes: int = 64,
    clustered_words: int = 4096,
    rounds: int = 10,
    smoothing: float = 1.0,
    head_words: int = 1 << 18,
) -> tuple[ClassBigramModel, DataFrame]:
    """Train on the rows where ``is_training`` is true and score all rows as in :func:`score_texts`.

    Both steps need the class of every token, so each text's class sequence is built only once.
    Duplicate rows are counted each time they occur, and a null text is a single end token.

    ``n_classes`` includes the end token's own class. The ``clustered_words`` most frequent words
    are clustered over ``rounds`` iterations; every other word is then reassigned in one exchange
    step. At most ``head_words`` short words are sent to the tasks, which only affects performance.
    With no training texts, all classes are equally likely and every word is unknown.
    """
    if n_classes < 2 or smoothing <= 0 or head_words < clustered_words:
        raise ValueError(
            "need n_classes >= 2, smoothing > 0 and head_words >= clustered_words"
        )
    spark = documents.sparkSession
    texts = _select_texts(documents, is_training)
    training_df = texts.filter("is_training").select("text")
    with releasing_shuffles(spark), _limit_arrow_batch_size(spark):
        vocabulary, suffix_classes = _assign_word_classes(
            training_df, n_classes, clustered_words, rounds
        )
    top_words = _top_words(
        vocabulary.filter(length("word") <= _MAX_HEAD_WORD_BYTES), head_words
    )
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    lexicon = Lexicon(
        words,
        top_words["count"].to_numpy(),
        top_words["class"].to_numpy(),
        suffix_classes,
    )
    output_path = new_scratch_path(spark, "paths")
    with scratch_scope(spark), releasing_shuffles(spark):
        sequences_df = save_table(
            _build_class_sequences(texts, vocabulary, lexicon, n_classes, smoothing),
            output_path,
        )
    transitions = _count_class_transitions(
        sequences_df.filter("is_training"), n_classes
    )

    by_class = vocabulary.groupBy("class").agg(count("*").alias("types")).toArrow()
    type_counts = np.bincount(
        by_class["class"].to_numpy(), by_class["types"].to_numpy(), n_classes
    )
    emission_slots = type_counts + 1
    emission_slots[_END] = 1

    token_counts = transitions.sum(axis=0)
    smoothed = transitions + smoothing
    model = ClassBigramModel(
        vocabulary=vocabulary,
        lexicon=lexicon,
        log_transitions=np.log10(smoothed / smoothed.sum(axis=1, keepdims=True)),
        log_masses=np.log10(token_counts + smoothing * emission_slots),
        smoothing=smoothing,
        n_texts=int(token_counts[_END]),
        n_tokens=int(token_counts.sum()),
        n_types=int(type_counts.sum()),
    )
    return model, _score_class_sequences(sequences_df, model)


def train_model(documents: DataFrame, **options: float) -> ClassBigramModel:
    """Train on all rows, passing ``options`` to :func:`train_and_score`. IDs are not required."""
    training_df = documents.select("text", lit(None).alias("doc_id"))
    return train_and_score(training_df, lit(True), **options)[0]


def score_texts(documents: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, unigram_score, score, perplexity`` for every row.

    ``score`` is the model's log10 probability of the whole text. ``unigram_score`` is the log10
    probability under the same smoothed word counts without classes. ``n_known`` counts the tokens
    seen in training. A null or empty text is a single end token. Rows are scored independently,
    even if their IDs are null or duplicated.
    """
    texts = _select_texts(documents, lit(False))
    n_classes = len(model.log_masses)
    sequences_df = _build_class_sequences(
        texts, model.vocabulary, model.lexicon, n_classes, model.smoothing
    )
    return _score_class_sequences(sequences_df, model)


def _select_texts(documents: DataFrame, is_training: Column) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), text_or_empty(), is_training)
    return texts.toDF("doc_id", "text", "is_training")


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batches sent to Python workers at ``CHUNK_BYTES``.

    Spark's default batches can reach 64 MB, and a task holds several off-heap copies of a batch.
    """
    return session_option(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(CHUNK_BYTES)
    )


def _score_class_sequences(
    sequences_df: DataFrame, model: ClassBigramModel
) -> DataFrame:
    smoothing = model.smoothing
    n_texts = model.n_texts
    n_classes = len(model.log_masses)
    log_steps = model.log_transitions - model.log_masses

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, prev_classes, classes in _iter_transitions(batches, n_classes):
            row_starts = sizes_to_offsets(chunk["n_tokens"].to_numpy())[:-1]
            sums = pa.array(
                np.add.reduceat(log_steps[prev_classes, classes], row_starts)
            )
            yield chunk.drop_columns(["path", "fixes"]).append_column("log_steps", sums)

    scored_df = sequences_df.drop("is_training").mapInArrow(
        score_batches,
        "doc_id long, n_tokens long, n_known long, log_counts double, log_steps double",
    )
    log_counts = col("log_counts") + math.log10(n_texts + smoothing)
    log_total = math.log10(model.n_tokens + smoothing * (model.n_types + 1))
    return scored_df.select(
        "doc_id",
        "n_tokens",
        (col("n_known") + int(n_texts > 0)).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("unigram_score"),
        (log_counts + col("log_steps")).alias("score"),
    ).withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _assign_word_classes(
    texts: DataFrame, n_classes: int, clustered_words: int, rounds: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the materialized ``word, count, class`` table of all tokens and the suffix classes."""
    word_counts_df = materialize(
        texts.mapInArrow(_count_tokens, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("count"))
    )
    top_words = _top_words(word_counts_df, clustered_words)
    words = top_words["word"].combine_chunks()
    counts = top_words["count"].to_numpy()
    suffix_units, word_units = np.split(
        np.arange(1 + _ENDINGS + len(top_words)), [1 + _ENDINGS]
    )
    units = Lexicon(words.cast(pa.large_binary()), counts, word_units, suffix_units)
    n_units = len(suffix_units) + len(word_units)
    clustering = cluster_units(
        _count_bigrams(texts, units, n_units), n_units, n_classes, rounds
    )
    classes = clustering.classes
    transitions = clustering.transitions

    initial_lexicon = replace(
        units, classes=classes[word_units], ending_classes=classes[suffix_units]
    )
    fixed_entries = {
        "word": pa.concat_arrays([words, pa.array([b""], words.type)]),
        "count": np.append(counts, int(transitions[_END].sum())),
        "class": np.append(initial_lexicon.classes, _END),
    }
    n_shards = choose_shard_count(int(transitions.sum() - fixed_entries["count"].sum()))
    reassigned_df = reassign_word_classes(
        _count_contexts(texts, initial_lexicon, n_classes, n_shards), transitions
    )
    vocabulary = reassigned_df.unionByName(
        texts.sparkSession.createDataFrame(pa.table(fixed_entries))
    )
    return (
        materialize(vocabulary.filter(col("count") > 0)),
        initial_lexicon.ending_classes,
    )


def _build_class_sequences(
    texts: DataFrame,
    vocabulary: DataFrame,
    lexicon: Lexicon,
    n_classes: int,
    smoothing: float,
) -> DataFrame:
    """Return ``doc_id, is_training, n_tokens, n_known, log_counts, path, fixes`` for every text.

    ``n_known`` and ``log_counts`` exclude the end token. ``path`` is the sequence of token classes
    according to the lexicon. ``fixes`` holds corrections for vocabulary words that are not in the
    lexicon, encoded as ``place * n_classes + class``, where ``place`` is the token position.
    """
    class_dtype = np.min_scalar_type(n_classes)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in row_chunks(batches, _TRACE_BYTES):
            words = _tokenize(chunk)
            unique_words, word_ids = words.encode()
            classes, counts = lexicon.look_up(unique_words)
            sequence = np.insert(
                classes.astype(class_dtype)[word_ids], words.bounds[1:], _END
            )
            row_ids = offsets_to_segment_ids(words.bounds)
            tail_idx = np.flatnonzero((counts == 0)[word_ids])
            n_words = np.diff(words.bounds)
            n_tail = np.bincount(row_ids[tail_idx], None, len(chunk))
            log_counts = np.bincount(
                row_ids, np.log10(counts + smoothing)[word_ids], len(chunk)
            )
            byte_offsets = sizes_to_offsets(n_words + 1) * class_dtype.itemsize
            tail_words = pa.StructArray.from_arrays(
                [
                    unique_words.take(word_ids[tail_idx]).cast(pa.binary()),
                    tail_idx - words.bounds[row_ids[tail_idx]],
                ],
                ["word", "place"],
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "is_training": chunk["is_training"],
                    "n_tokens": n_words + 1,
                    "n_known": n_words - n_tail,
                    "log_counts": log_counts.astype(float),
                    "path": buffers_to_strings(
                        sequence.view(np.uint8), byte_offsets
                    ).cast(pa.binary()),
                    "tail": pa.ListArray.from_arrays(
                        sizes_to_offsets(n_tail), tail_words
                    ),
                }
            )

    # Words not in the lexicon start out as unknown. The join corrects those in the vocabulary.
    encoded_df = texts.mapInArrow(
        encode_batches,
        "doc_id long, is_training boolean, n_tokens long, n_known long, log_counts double,"
        " path binary, tail array<struct<word: binary, place: long>>",
    )
    with _limit_arrow_batch_size(texts.sparkSession):
        indexed_df = with_unique_ids(encoded_df, "row")
    # Round to multiples of 2^-32 so the sum is exact in any order and reruns are deterministic.
    gain = rint(log10(1 + col("count") / smoothing) * 2.0**32) / 2.0**32
    corrections_df = (
        null_safe_join(indexed_df.select("row", inline("tail")), vocabulary, ["word"])
        # Repartition first: map-side aggregation of collect_list does not reduce the shuffle size.
        .repartition("row")
        .groupBy("row")
        .agg(
            count("*").alias("more_known"),
            F.sum(gain).alias("gain"),
            collect_list(col("place") * n_classes + col("class")).alias("fixes"),
        )
    )
    return indexed_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "is_training",
        "n_tokens",
        (col("n_known") + coalesce("more_known", lit(0))).alias("n_known"),
        (col("log_counts") + coalesce("gain", lit(0.0))).alias("log_counts"),
        "path",
        "fixes",
    )


def _iter_transitions(
    batches: Iterator[pa.RecordBatch], n_classes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of :func:`_build_class_sequences` with each token's previous and own class."""
    for batch in batches:
        for row_range in chunk_ranges(batch["n_tokens"].to_numpy(), _CHUNK_TOKENS):
            chunk = batch[row_range]
            sequence = (
                strings_to_buffers(chunk["path"])[0]
                .view(np.min_scalar_type(n_classes))
                .astype(np.int64)
            )
            row_starts = sizes_to_offsets(chunk["n_tokens"].to_numpy())[:-1]
            n_fixes = pc.list_value_length(chunk["fixes"]).fill_null(0).to_numpy()
            positions, classes = np.divmod(
                chunk["fixes"].flatten().to_numpy(), n_classes
            )
            sequence[np.repeat(row_starts, n_fixes) + positions] = classes
            # Every sequence ends with the end token, so rolling makes it the next one's context.
            yield chunk, np.roll(sequence, 1), sequence


def _count_class_transitions(sequences_df: DataFrame, n_classes: int) -> np.ndarray:
    """Return the matrix of transition counts from each class (row) to each class (column)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_classes**2, np.int64)
        for _, prev_classes, classes in _iter_transitions(batches, n_classes):
            counts += np.bincount(prev_classes * n_classes + classes, None, len(counts))
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = sequences_df.mapInArrow(count_partition, "cell long, n long")
    totals = materialize(
        partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n"))
    ).toArrow()
    transitions = np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), n_classes**2
    )
    return transitions.reshape(n_classes, n_classes)


def _tokenize(chunk: pa.RecordBatch) -> WordBuffer:
    return WordBuffer.of(pc.ascii_lower(chunk["text"]))


def _suffix_unit_ids(words: pa.Array) -> np.ndarray:
    """Hash each word's last bytes to a suffix unit ID. The empty word maps to the end token."""
    data, offsets = strings_to_buffers(words)
    lengths = np.diff(offsets)
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, _ENDING_BYTES + 1):
        has_byte = lengths >= i
        suffixes[has_byte] = (
            suffixes[has_byte] << np.uint64(8) | data[offsets[1:][has_byte] - i]
        )
    return np.where(
        lengths > 0, 1 + (mix_hashes(suffixes) % _ENDINGS).astype(np.int64), _END
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_chunk(chunk: pa.RecordBatch) -> pa.Table:
        unique_words, word_ids = _tokenize(chunk).encode()
        keys = pa.concat_arrays([unique_words, pa.array([b""], unique_words.type)])
        return pa.table(
            {"key": keys, "n": np.append(np.bincount(word_ids), len(chunk))}
        )

    for partial_counts in iter_partial_sums(map(count_chunk, row_chunks(batches))):
        words = partial_counts["key"].combine_chunks().cast(pa.binary())
        yield pa.record_batch(
            {"word": words, "n": partial_counts["n"].combine_chunks()}
        )


def _top_words(vocabulary: DataFrame, n: int) -> pa.Table:
    """Return the ``n`` most frequent words, using a histogram to prune most rows before sorting."""
    words = vocabulary.filter(length("word") > 0)
    bucket_col = floor(8 * log2("count"))
    min_bucket = 0
    n_candidates = 0
    for bucket, n_words in sorted(
        words.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if n_candidates < n:
            min_bucket = bucket
            n_candidates = n_candidates + n_words
    return (
        words.filter(bucket_col >= min_bucket)
        .orderBy(desc("count"), "word")
        .limit(n)
        .toArrow()
    )


def _count_bigrams(texts: DataFrame, units: Lexicon, n_units: int) -> DataFrame:
    """Return ``(first, second, n)`` unit bigram counts, treating each unit as its own class."""

    def count_chunk(chunk: pa.RecordBatch) -> pa.Table:
        words = _tokenize(chunk)
        unique_words, word_ids = words.encode()
        sequence = np.insert(
            units.look_up(unique_words)[0][word_ids], words.bounds, _END
        )
        keys, counts = np.unique(
            sequence[:-1] * n_units + sequence[1:], return_counts=True
        )
        return pa.table({"key": keys, "n": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partial_counts in iter_partial_sums(map(count_chunk, row_chunks(batches))):
            yield from partial_counts.to_batches()

    counts_df = (
        texts.mapInArrow(count_partition, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    first = f"int(key div {n_units}) AS first"
    second = f"int(key % {n_units}) AS second"
    return counts_df.selectExpr(first, second, "n")


def _count_contexts(
    texts: DataFrame, start: Lexicon, n_classes: int, n_shards: int
) -> DataFrame:
    """Count contexts of words not in ``start``, as one ``CONTEXTS_SCHEMA`` row per chunk and shard."""
    n_cells = 2 * n_classes + 1

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = _tokenize(chunk)
        unique_words, word_ids = words.encode()
        classes, counts = start.look_up(unique_words)
        tail_word_ids = np.flatnonzero(counts == 0)
        tail_words = unique_words.take(tail_word_ids).to_numpy(zero_copy_only=False)
        shards = (
            np.fromiter(
                map(xxhash.xxh32_intdigest, tail_words), np.int64, len(tail_word_ids)
            )
            % n_shards
        )
        order = np.argsort(shards)
        tail_word_ids = tail_word_ids[order]
        shards = shards[order]
        word_ranks = np.full(len(unique_words), -1)
        word_ranks[tail_word_ids] = np.arange(len(tail_word_ids))

        sequence = np.insert(classes[word_ids], words.bounds, _END)
        token_ranks = np.insert(word_ranks[word_ids], words.bounds, -1)
        tail_idx = np.flatnonzero(token_ranks >= 0)
        ranks = token_ranks[tail_idx]
        left_keys = (ranks * n_cells + sequence[tail_idx - 1])[
            token_ranks[tail_idx - 1] != ranks
        ]
        right_keys = (
            ranks * n_cells
            + n_classes
            + np.where(
                token_ranks[tail_idx + 1] == ranks, n_classes, sequence[tail_idx + 1]
            )
        )
        keys, cell_counts = np.unique(
            np.concatenate([left_keys, right_keys]), return_counts=True
        )

        sizes = np.bincount(keys // n_cells)
        shard_starts = find_run_starts(shards)
        word_bounds = np.append(shard_starts, len(tail_word_ids))
        to_word_lists = partial(pa.ListArray.from_arrays, word_bounds)
        to_cell_lists = partial(
            pa.ListArray.from_arrays, sizes_to_offsets(sizes)[word_bounds]
        )
        return pa.record_batch(
            {
                "shard": shards[shard_starts],
                "words": to_word_lists(
                    unique_words.take(tail_word_ids).cast(pa.binary())
                ),
                "classes": to_word_lists(classes[tail_word_ids].astype(np.int32)),
                "sizes": to_word_lists(sizes.astype(np.int32)),
                "cells": to_cell_lists((keys % n_cells).astype(np.int32)),
                "counts": to_cell_lists(cell_counts.astype(np.int32)),
            }
        )

    return texts.mapInArrow(
        lambda batches: map(count_chunk, row_chunks(batches)), CONTEXTS_SCHEMA
    )
