"""Build a mixed, tokenized training corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output and the table directory. All but the
last preserve the input schema and keep ``n_chars`` consistent with the text. The first stage drops
null and empty texts; each stage documents how it handles IDs, sources and duplicate rows.

Every stage processes texts without truncation, returns an empty DataFrame for empty input, and
passes extra columns through unchanged, even if their names collide with an operator's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from clicksieve.llm import bpe, line_dedup, mixing, near_duplicates, quality
from clicksieve.llm.columns import has_word, unwrap_rows, text_or_empty, wrap_rows
from clicksieve.llm.queries import SOURCE_WEIGHTS, load_vocabulary, read_table
from clicksieve.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule. Each row is evaluated on its text alone."""
    return _restore_columns(
        quality.evaluate_quality(_pack_passthrough_columns(docs)).filter("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents that lose every line.

    Null IDs sort last. Rows with the same ID and text get the same result, and texts that had no
    lines are retained.
    """
    deduped_df = line_dedup.remove_repeated_lines(
        _pack_passthrough_columns(docs, "doc_id")
    )
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    overrides = {"n_chars": n_chars} if "n_chars" in docs.columns else {}
    return _restore_columns(
        deduped_df.filter(is_unchanged | has_word(text_or_empty())), **overrides
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on 5-word shingles).

    Null IDs sort last, and one copy of duplicate rows is kept. Null and empty texts never match.
    """
    return near_duplicates.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match cyclic source weights of 1, 2 and 3.

    Copies keep their ID. A null source sorts last, and texts without words are excluded.
    """
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return _restore_columns(
        mixing.mix_sources(_pack_passthrough_columns(docs, "doc_id", "source"), weights)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id, source, n_tokens, ids``. Null text has no tokens."""
    encoded_df = bpe.encode(docs, load_vocabulary())
    return encoded_df.select(
        "doc_id", "source", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Expose ``text`` and ``input_cols``, nesting the rest in a struct to avoid name collisions."""
    wrapped_df = wrap_rows(docs, **{name: col(name) for name in ("text", *input_cols)})
    return wrapped_df.withColumn("row", col("row").withField("text", lit("")))


def _restore_columns(rows: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the original columns, applying the operator's output text and any overrides."""
    return unwrap_rows(rows, text=col("text"), **overrides)
