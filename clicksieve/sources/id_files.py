"""Parse externally produced stage files that use 64-bit ids in place of all text values.

The formats match :mod:`clicksieve.sources.stage_files`, whose writers also accept ids. Id columns
keep the names of the text columns they replace, and URL 0 means no click. Unlike the library's
own files, these may contain malformed lines, which are returned as rejects. A line too long for
one task yields several rows, each with one page of the user's arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, concat, desc, expr, forall

from clicksieve.operators import GROUP
from clicksieve.operators.ranking import top_n_per_group
from clicksieve.sources.lines import (
    ParseResult,
    after_first_tab,
    leading_id,
    split_records,
    with_json_record,
)
from clicksieve.sources.long_lines import LongLines, Records, parse_records

# Maps each output array column to its parallel arrays in the file and their struct field names.
_ARRAY_FIELDS = {
    "targets": dict(zip(("target_queries", "target_urls"), GROUP, strict=True)),
    "queries": {"queries": "query_text", "submits": "submits"},
}


def parse_memberships(lines: DataFrame) -> ParseResult:
    """Parse ``uid TAB {query, url}`` lines into distinct ``(query_text, url, user_id)`` rows."""
    keyed = lines.withColumn("user_id", leading_id())
    parsed = with_json_record(keyed, after_first_tab(), "query: bigint, url: bigint")
    is_valid = expr(
        "user_id IS NOT NULL AND record.query IS NOT NULL AND record.url IS NOT NULL"
    )
    rows, rejects = split_records(parsed, is_valid, store=True)
    return ParseResult(
        rows.select("record.*", "user_id").toDF(*GROUP, "user_id").distinct(), rejects
    )


def parse_user_lists(
    lines: DataFrame, long: LongLines | None, name: str
) -> ParseResult:
    """Parse ``targets`` or ``queries`` from each user's last valid ``uid TAB JSON`` line."""
    records = parse_records(
        lines,
        long,
        after_first_tab(),
        _build_record_schema(name),
        _get_array_fields(name),
    )
    return _get_latest_records(records, leading_id(), name)


def parse_profiles(lines: DataFrame, long: LongLines | None) -> ParseResult:
    """Parse ``targets`` and ``queries`` from each user's last valid JSON line."""
    record_schema = f"uid: bigint, {_build_record_schema(*_ARRAY_FIELDS)}"
    records = parse_records(
        lines, long, col("raw_line"), record_schema, _get_array_fields(*_ARRAY_FIELDS)
    )
    return _get_latest_records(records, col("record.uid"), *_ARRAY_FIELDS)


def _get_array_fields(*names: str) -> list[str]:
    return [field for name in names for field in _ARRAY_FIELDS[name]]


def _build_record_schema(*names: str) -> str:
    return ", ".join(f"{field}: array<bigint>" for field in _get_array_fields(*names))


def _get_latest_records(records: Records, user_id: Column, *names: str) -> ParseResult:
    def zip_arrays(name: str) -> Column:
        struct_fields = ", ".join(
            f"{field}: bigint" for field in _ARRAY_FIELDS[name].values()
        )
        return (
            arrays_zip(*_ARRAY_FIELDS[name])
            .cast(f"array<struct<{struct_fields}>>")
            .alias(name)
        )

    is_valid = col("user_id").isNotNull()
    for left, right in map(_get_array_fields, names):
        is_valid &= records.size(left) == records.size(right)
        is_valid &= forall(concat(left, right), lambda item: item.isNotNull())
    flattened = records.rows.select("*", user_id.alias("user_id"), "record.*").drop(
        "record"
    )
    rows, rejects = split_records(flattened, is_valid.eqNullSafe(True), store=True)
    latest = top_n_per_group(rows, ["user_id"], [desc("line_id")], 1, "recency")
    return ParseResult(
        records.paged(latest).select("user_id", *map(zip_arrays, names)), rejects
    )
