"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
    xxhash64,
)

FINGERPRINT_TYPE = "struct<high: long, low: long>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split text into an array of words on whitespace, without normalizing them."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in the text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def has_word(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return btrim(text, lit(string.whitespace)) != ""


def fingerprint(*values: Column) -> Column:
    """Hash the values into a non-null 128-bit join key that also encodes which ones are null."""
    hash_inputs = [*values, *(value.isNull() for value in values)]
    # Cast to the exact type it has when read back, so joins can reuse a partitioning on this key.
    return struct(xxhash64(*hash_inputs), xxhash64(lit(1), *hash_inputs)).cast(
        FINGERPRINT_TYPE
    )


def sample_by_hash(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` of a table's ``n_rows`` rows for model fitting.

    A hash threshold prefilters the rows, so only candidates for the lowest hashes are sorted.
    """
    row_hash = xxhash64(*df.columns)
    fraction = 2 * max_rows / max(n_rows, 1)
    return (
        df.filter(row_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def wrap_rows(documents: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with the helper columns."""
    aliased_cols = (column.alias(name) for name, column in helper_cols.items())
    return documents.select(struct("*").alias("row"), *aliased_cols)


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`wrap_rows`, adding the result columns or replacing those of the same name."""
    columns = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in wrapped_df.schema["row"].dataType.names
    }
    return wrapped_df.select(
        *(column.alias(name) for name, column in (columns | results).items())
    )
