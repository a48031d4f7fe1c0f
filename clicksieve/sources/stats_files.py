"""Read and write per-user statistics, with all strings encoded as 64-bit ids.

Each line is ``user TAB {js, rss, limit, queries: [], ua: [], ip: [], created, reqs, tspan}``, where
``js`` is the fraction of requests *without* JavaScript.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, array_distinct, col, desc, sort_array

from clicksieve.functions.hashing import text_id
from clicksieve.functions.numbers import to_fixed_point
from clicksieve.operators.ranking import top_n_per_group
from clicksieve.operators.users import RATE_COLUMNS, UserStats, explode_user_values
from clicksieve.sources.fragments import Lists, cut_records, write_fragments
from clicksieve.sources.lines import (
    ParseResult,
    after_first_tab,
    leading_id,
    filter_lines_by_ids,
    split_records,
)
from clicksieve.sources.long_lines import LongLines, Records, parse_records
from clicksieve.storage.scratch import materialize

RATE_DECIMALS = 3
AGE_DECIMALS = 2

_RECORD_SCHEMA = (
    "js: double, rss: double, limit: double, queries: array<bigint>, ua: array<bigint>,"
    " ip: array<bigint>, created: bigint, reqs: bigint, tspan: double"
)


def write_user_stats(stats: UserStats, path: str) -> None:
    """Write materialized user statistics, with each id list sorted in ascending order."""

    def build_id_list(name: str, feature: str) -> Lists:
        values = stats.values.filter(col("feature") == feature)
        return Lists(
            values.withColumn("value", text_id("value")), ["value"], {name: "value"}
        )

    fields = [
        to_fixed_point("no_js_rate", RATE_DECIMALS).alias("js"),
        to_fixed_point("rss_rate", RATE_DECIMALS).alias("rss"),
        to_fixed_point("limit_rate", RATE_DECIMALS).alias("limit"),
        build_id_list("queries", "query_text"),
        build_id_list("ua", "ua"),
        build_id_list("ip", "ip"),
        col("created"),
        col("n_requests").alias("reqs"),
        to_fixed_point("tspan", AGE_DECIMALS).alias("tspan"),
    ]
    write_fragments(
        cut_records(stats.rates, ["user_id"], fields, text_id("user_id")), path
    )


def parse_stat_lines(lines: DataFrame, store: bool = False) -> ParseResult:
    """Parse each user's latest valid line into a typed row. Set ``store`` to also read rejects."""
    latest, rejects = _get_latest_records(_parse_stat_records(lines, None), store)
    return ParseResult(_to_typed_columns(latest), rejects)


def lookup_user_stats(
    lines: DataFrame, users: DataFrame, long_lines: LongLines | None = None
) -> UserStats:
    """Look up rates, IPs and user agents for ``users``. Only their lines are parsed, once each."""
    long_lines = long_lines and long_lines._replace(
        outlines=filter_lines_by_ids(long_lines.outlines, users)
    )
    records = _parse_stat_records(filter_lines_by_ids(lines, users), long_lines)
    pages = _to_typed_columns(
        records.paged(_get_latest_records(records, store=False).rows)
    )
    materialized = materialize(pages.select("user_id", *RATE_COLUMNS, "ips", "uas"))
    rates = materialized.select("user_id", *RATE_COLUMNS)
    values = explode_user_values(materialized)
    return (
        UserStats(rates.distinct(), values.distinct())
        if long_lines
        else UserStats(rates, values)
    )


def _parse_stat_records(lines: DataFrame, long_lines: LongLines | None) -> Records:
    return parse_records(
        lines, long_lines, after_first_tab(), _RECORD_SCHEMA, ["ip", "ua"]
    )


def _get_latest_records(records: Records, store: bool) -> ParseResult:
    is_valid = col("user_id").isNotNull() & col("record").isNotNull()
    valid_rows, rejects = split_records(
        records.rows.withColumn("user_id", leading_id()), is_valid, store
    )
    flattened = valid_rows.select("*", "record.*").drop("record")
    return ParseResult(
        top_n_per_group(flattened, ["user_id"], [desc("line_id")], 1, "recency"),
        rejects,
    )


def _to_typed_columns(records: DataFrame) -> DataFrame:
    def normalize_ids(field: str) -> Column:
        return sort_array(array_distinct(array_compact(field)))

    return records.select(
        "user_id",
        col("js").alias("no_js_rate"),
        col("rss").alias("rss_rate"),
        col("limit").alias("limit_rate"),
        normalize_ids("queries").alias("queries"),
        normalize_ids("ua").alias("uas"),
        normalize_ids("ip").alias("ips"),
        "created",
        col("reqs").alias("n_requests"),
        "tspan",
    )
