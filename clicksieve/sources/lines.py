"""Helpers for line-delimited files of JSON records and ``key TAB JSON`` records."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    instr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    struct,
    substr,
    substring_index,
    to_json,
    try_parse_json,
    when,
)

from clicksieve.functions.text import escape_field, unescape_field
from clicksieve.operators.joins import semi_join
from clicksieve.storage.scratch import materialize

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_FAIL_FAST_OPTIONS = {"mode": "FAILFAST"}
# Randomized to avoid collisions with field names in the input.
_ENVELOPE_KEY = f"envelope_{uuid.uuid4().hex[:16]}"


class ParseResult(NamedTuple):
    """Successfully parsed rows and rejected input lines."""

    rows: DataFrame
    rejects: DataFrame


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files as ``raw_line`` rows, with a ``line_id`` that sorts by file and position."""
    return assign_line_ids(spark.read.text(list(paths)))


def assign_line_ids(lines: DataFrame) -> DataFrame:
    """Convert a text file scan to the ``(line_id, raw_line)`` schema of :func:`read_lines`."""
    position = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return lines.select(position.alias("line_id"), col("value").alias("raw_line"))


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return a single row with the line count in ``n_lines``.

    Files are split on commas to avoid loading an entire array into memory.
    """
    newline_count = regexp_count("value", lit("\n"))
    fragments = spark.read.text(path, lineSep=",")
    return fragments.agg(coalesce(F.sum(newline_count), lit(0)).alias("n_lines"))


def with_json_record(lines: DataFrame, text: Column, record_schema: str) -> DataFrame:
    """Add a parsed ``record`` struct, null unless ``text`` is exactly one strict JSON object.

    A field with the wrong type becomes null without affecting the other fields.
    """
    # Spark ignores content after the first object. To detect it, wrap the text in an array ending
    # in a sentinel, which is the second and last element only if the text is exactly one value.
    envelope = concat(
        lit(f'{{"{_ENVELOPE_KEY}":['), text, lit(f',{{"{_ENVELOPE_KEY}":true}}]}}')
    )
    schema = f"{_ENVELOPE_KEY} array<struct<{record_schema}, {_ENVELOPE_KEY}: boolean>>, damaged string"
    # The generator ensures the text is parsed once, however many downstream filters use its fields.
    parsed = lines.select(
        "*", inline(array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)))
    )
    is_well_formed = col("damaged").isNull() | try_parse_json("damaged").isNotNull()
    record = when(
        get(_ENVELOPE_KEY, 1)[_ENVELOPE_KEY] & is_well_formed, get(_ENVELOPE_KEY, 0)
    )
    return parsed.select(
        *lines.columns, record.dropFields(_ENVELOPE_KEY).alias("record")
    )


def split_records(parsed: DataFrame, is_valid: Column, store: bool) -> ParseResult:
    """Split ``parsed`` into valid rows, without ``raw_line``, and unmodified rejected lines.

    Set ``store`` when consuming both outputs, so that the lines are parsed only once.
    """
    parsed = parsed.withColumn("usable", is_valid)
    parsed = parsed.withColumn("raw_line", when(~col("usable"), col("raw_line")))
    if store:
        parsed = materialize(parsed)
    rejects = parsed.filter(~col("usable")).select("line_id", "raw_line")
    return ParseResult(parsed.filter("usable").drop("usable", "raw_line"), rejects)


def leading_id() -> Column:
    """Return the signed 64-bit integer before the first tab of ``raw_line``, or null if absent."""
    return regexp_extract("raw_line", r"\A(-?[0-9]+)\t", 1).try_cast("bigint")


def filter_lines_by_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the lines whose leading id is in ``ids``, a single-column DataFrame.

    Only the id is parsed, and nearly all unmatched lines are dropped before any shuffle.
    """
    keyed = lines.withColumn("leading_id", leading_id())
    return semi_join(keyed, ids.toDF("leading_id")).drop("leading_id")


def after_first_tab() -> Column:
    """Return the substring of ``raw_line`` after its first tab."""
    return substr("raw_line", instr("raw_line", "\t") + 1)


def write_records(rows: DataFrame, path: str) -> None:
    """Write one JSON object per row, omitting null fields."""
    rows.write.json(path)


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by :func:`write_records`. A malformed line fails the job."""
    return spark.read.schema(schema).options(**_FAIL_FAST_OPTIONS).json(path)


def write_keyed_records(rows: DataFrame, key: str, path: str) -> None:
    """Write each row as its escaped ``key``, a tab, and a JSON object of the other columns."""
    record = to_json(struct(*(name for name in rows.columns if name != key)))
    rows.select(
        concat_ws("\t", escape_field(col(key).cast("string")), record)
    ).write.text(path)


def read_keyed_records(
    spark: SparkSession, path: str, key: str, schema: str
) -> DataFrame:
    """Read files written by :func:`write_keyed_records`. A malformed line fails the job."""
    return (
        spark.read.text(path)
        .toDF("raw_line")
        .select(
            unescape_field(substring_index("raw_line", "\t", 1)).alias(key),
            inline(array(from_json(after_first_tab(), schema, _FAIL_FAST_OPTIONS))),
        )
    )
