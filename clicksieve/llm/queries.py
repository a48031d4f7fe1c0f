"""Named queries that run the corpus operators on a directory of Parquet tables.

Each query takes a SparkSession and the directory, applies one operator to a full table, and returns
row-level results. Large outputs such as texts and token lists are reported as SHA-256 digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    exists,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from clicksieve.llm import (
    bpe,
    language_model,
    line_dedup,
    mixing,
    personal_data,
    quality,
    sharding,
    substring_dedup,
    toxicity,
    vector_search,
    whitening,
)
from clicksieve.llm.columns import normalize_whitespace, text_or_empty
from clicksieve.llm.near_duplicates import cluster_near_duplicates

SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"

_BASIC_KINDS = ("email", "ip", "card", "phone")
_BASIC_RULES = ("too_short", "repeated_phrases")


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(Path(folder, TOKENIZER_FILE))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding, ranked by integer inner product."""
    vectors = vector_search.quantize_embeddings(
        read_table(spark, folder, "embeddings"), scale=1024
    )
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return vector_search.search(vector_search.build_index(vectors), queries, k=10)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the basic PII kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", labels)

    return personal_data.find_personal_data(read_table(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASIC_KINDS
        ),
        sha2(format_spans(filter_spans(*_BASIC_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove three-line windows that already occurred earlier in the corpus."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, folder), window=3)
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 35-word windows and return word counts and a digest per document."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_table(spark, folder), window=35
    )
    digest = sha2(normalize_whitespace(text_or_empty()), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, short-or-repetitive flag and filter result."""
    return quality.evaluate_quality(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        exists("failed_rules", lambda rule: rule.isin(*_BASIC_RULES)).alias(
            "base_failed"
        ),
        "kept",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 3 out of 4 folds."""
    documents = read_table(spark, folder)
    held_out = _is_held_out(folds=4)
    model = toxicity.train_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6 out of 7 folds."""
    documents = read_table(spark, folder)
    held_out = _is_held_out(folds=7)
    model, scores = language_model.train_and_score(documents, ~held_out, smoothing=1.0)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    clusters = cluster_near_duplicates(
        read_table(spark, folder), width=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, folder), load_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    documents = read_table(spark, folder)
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(documents, weights, share=1.0, max_copies=3)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight size-balanced shards, clustered by source, language and length."""
    balance = "bytes"
    sharded = sharding.assign_shards(
        read_table(spark, folder), SHARD_DIMENSIONS, 8, balance
    )
    return sharded.select(
        "doc_id",
        "size",
        crc32(text_or_empty()).alias("text_crc32"),
        lit(balance).alias("law"),
        "shard",
        "slot",
        # Adding a shard shifts every boundary, so there is no stable assignment to report.
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's top 16 whitened components, fitted on the deduplicated vectors."""
    vectors = whitening.quantize_to_grid(
        read_table(spark, folder, "embeddings"), 64, offset=1_000_000
    )
    distinct_vectors = whitening.deduplicate_vectors(vectors)
    model = whitening.fit_whitening(distinct_vectors, n_components=16)
    explained = lit(model.explained.tolist()).cast("array<double>")
    coordinates = whitening.whiten(vectors, model).select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        get(explained, col("place")).alias("explained"),
        lit(whitening.identity_error(distinct_vectors, model)).alias("identity_error"),
    )


def _is_held_out(folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
