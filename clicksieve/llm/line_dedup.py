"""Deduplicate runs of consecutive lines across the corpus, keeping the first occurrence.

Uses only built-in Spark functions. Line windows are shuffled as 128-bit hashes, and the texts are
shuffled once, to join them with the line ranges to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from clicksieve.llm.columns import (
    fingerprint,
    has_word,
    bind_once,
    unwrap_rows,
    text_or_empty,
    wrap_rows,
)
from clicksieve.operators.joins import null_safe_join
from clicksieve.storage.scratch import materialize


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each run of ``window`` lines from ``text``.

    Lines are split on line feeds and compared verbatim. Blank lines are skipped when building
    windows and are removed only if they fall inside a removed window. Windows overlap and are
    computed on the original text. The first occurrence in the document with the lowest ID is kept.

    Adds ``n_lines`` and ``n_removed_lines``, which count non-blank lines. A null text stays null,
    and a text with fewer than ``window`` lines is unchanged. Null IDs sort last, and ties on ID are
    broken by hash. Rows with the same ID and text count as one document and get the same result.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    document_key = fingerprint(col("doc_id"), col("text"))
    windows_df = materialize(
        documents.select("doc_id", document_key.alias("document"), "text").select(
            "doc_id", "document", inline(_hash_line_windows(text_or_empty(), window))
        )
    )
    ranges_df = _merge_ranges(_find_duplicate_windows(windows_df))
    wrapped_df = wrap_rows(documents, document=document_key)
    text = col("row.text")
    wrapped_df = null_safe_join(wrapped_df, ranges_df, ["document"], "left").withColumn(
        "rest",
        when(col("cuts").isNull(), text).otherwise(
            _remove_line_ranges(text, col("cuts"))
        ),
    )
    return unwrap_rows(
        wrapped_df.withColumn("n_lines", _line_count(text)),
        text=col("rest"),
        n_lines=col("n_lines"),
        n_removed_lines=col("n_lines") - _line_count(col("rest")),
    )


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return each sliding window's ``content`` hash and its ``first`` and ``last`` line numbers."""

    def with_line_number(line: Column, number: Column) -> Column:
        return struct(line.alias("line"), number.alias("number"))

    def build_windows(lines: Column) -> Column:
        def build_window(first_line: Column, i: Column) -> Column:
            content = concat_ws(
                "\n", *(lines[i + offset]["line"] for offset in range(window_size))
            )
            return struct(
                bind_once(content, fingerprint).alias("content"),
                first_line["number"].alias("first"),
                lines[i + window_size - 1]["number"].alias("last"),
            )

        first_lines = F.slice(lines, 1, greatest(size(lines) - window_size + 1, lit(0)))
        return transform(first_lines, build_window)

    lines = transform(split(text, "\n"), with_line_number)
    return bind_once(
        F.filter(lines, lambda entry: has_word(entry["line"])), build_windows
    )


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    """Return all windows except the first occurrence of each content hash.

    Hot keys are handled by map-side aggregation and by Spark's skew join optimization.
    """
    sort_key = struct(
        col("doc_id").isNull().alias("nameless"), "doc_id", "document", "first"
    )
    earliest_df = (
        windows_df.groupBy("content")
        .agg(F.min(sort_key).alias("earliest"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return null_safe_join(windows_df, earliest_df, ["content"]).filter(
        sort_key > col("earliest")
    )


def _merge_ranges(windows_df: DataFrame) -> DataFrame:
    """Merge overlapping windows into sorted, disjoint line ranges for each document."""
    window_spec = Window.partitionBy("document").orderBy("first")
    is_range_start = col("first") > lag("last", default=-1).over(window_spec)
    return (
        windows_df.select("document", "first", "last")
        .distinct()
        .withColumn("opens", is_range_start.cast("int"))
        .withColumn("range", F.sum("opens").over(window_spec))
        .groupBy("document", "range")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("document")
        .agg(sort_array(collect_list(struct("first", "last"))).alias("cuts"))
    )


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    """Return the text with the given line ranges removed."""

    def slice_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(
            transform(ranges, lambda line_range: line_range["last"] + 1), 0
        )
        ends = array_append(ranges["first"], size(lines))
        return zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )

    return concat_ws("\n", flatten(bind_once(split(text, "\n"), slice_remaining_lines)))


def _line_count(text: Column) -> Column:
    return size(F.filter(split(coalesce(text, lit("")), "\n"), has_word)).cast("long")
