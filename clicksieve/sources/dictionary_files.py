"""Read and write the query dictionary, stored as ``id TAB text`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, max_by

from clicksieve.functions.text import escape_field, unescape_field
from clicksieve.operators.ranking import top_n_per_group
from clicksieve.sources.lines import (
    ParseResult,
    after_first_tab,
    leading_id,
    filter_lines_by_ids,
)


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write one line per row, percent-encoding tabs, line breaks and percent signs in the text."""
    line = concat_ws("\t", "query_id", escape_field(col("query_text")))
    dictionary.select(line).write.text(path)


def parse_dictionary_entries(lines: DataFrame, escaped: bool) -> ParseResult:
    """Parse ``query_id`` and ``query_text`` from each line, rejecting lines without a valid id.

    Set ``escaped`` to True for files written by :func:`write_dictionary`, and False for raw text.
    """
    text = unescape_field(after_first_tab()) if escaped else after_first_tab()
    entries = lines.select(
        "line_id", leading_id().alias("query_id"), text.alias("query_text")
    )
    return ParseResult(
        entries.filter(col("query_id").isNotNull()), lines.filter(leading_id().isNull())
    )


def parse_dictionary_lines(lines: DataFrame, escaped: bool) -> ParseResult:
    """Parse and deduplicate by id, keeping the last text. ``n_texts`` > 1 indicates a conflict."""
    entries, rejects = parse_dictionary_entries(lines, escaped)
    dictionary = (
        entries.groupBy("query_id", "query_text")
        .agg(count("*").alias("n_lines"), F.max("line_id").alias("last_line"))
        .groupBy("query_id")
        .agg(
            max_by("query_text", "last_line").alias("query_text"),
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_texts"),
        )
    )
    return ParseResult(dictionary, rejects)


def lookup_query_texts(lines: DataFrame, ids: DataFrame, escaped: bool) -> DataFrame:
    """Return the ``query_id`` and latest ``query_text`` of the ``ids`` found in the dictionary."""
    entries = parse_dictionary_entries(filter_lines_by_ids(lines, ids), escaped).rows
    latest = top_n_per_group(entries, ["query_id"], [desc("line_id")], 1, "recency")
    return latest.select("query_id", "query_text")
