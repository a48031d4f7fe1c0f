"""Test data builders. All users, queries and addresses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicksieve import Settings
from clicksieve.sources.tables import SCHEMAS

CUTOFF = 1000
SMALL_SETTINGS = Settings(cutoff=CUTOFF, min_users=2)

# Strings that tend to break file I/O, joins and sorting.
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "tab\there",
    "line\nbreak\r\n",
    'a "quote" \\n and \\',
    "100%25 %0A%",
    "\N{BYTE ORDER MARK}marked",
    "nul\x00",
    "café",
    "cafe\u0301",
    "\uffee",
    "\U0001f600",
    "long " * 500,
]


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries using a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def entry(url: str | None, n_clicks: int | None = 1) -> dict:
    """Build a search result. If ``n_clicks`` is None, its click list is null."""
    return {"url": url, "clicks": None if n_clicks is None else ["click"] * n_clicks}


def make_request(
    user: str | None = "u",
    query: str | None = "q",
    url: str | None = "x",
    time=1100.0,
    **overrides,
) -> dict:
    """Build a request with one click on ``url``, or with no results if ``url`` is None."""
    defaults = {
        "query_text": query,
        "req_time": time,
        "user_id": user,
        "created": 900,
        "results": [] if url is None else [entry(url)],
        "ip": "A",
        "page_limit": "10",
        "js_events": 0,
        "folder": "history" if time is not None and time < CUTOFF else "current",
        "arrived": at(2000),
    }
    return defaults | overrides


def at(epoch_second: float) -> datetime:
    return datetime.fromtimestamp(epoch_second, UTC)


def log(spark: SparkSession, requests: Iterable[dict]) -> DataFrame:
    return make_df(spark, SCHEMAS["search_log"], requests)


def users(spark: SparkSession, user_ids: Iterable[str]) -> DataFrame:
    return make_df(spark, "user_id string", [(user_id,) for user_id in user_ids])


def make_numbered_lines(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "line_id bigint, raw_line string", enumerate(lines))


def cells(spark: SparkSession, matrices: Mapping[str, Mapping]) -> DataFrame:
    """Build matrix cells for no-click groups from ``{group: {user: {query: submits}}}``."""
    schema = "query_text string, url string, user_id string, cell_query string, submits bigint"
    rows = (
        (group, None, user, query, submits)
        for group, matrix in matrices.items()
        for user, query_counts in matrix.items()
        for query, submits in query_counts.items()
    )
    return make_df(spark, schema, rows)


def make_small_campaign() -> list[dict]:
    """Build requests for regular users h*, single-query bots f*, coordinated bots s* and benign m."""
    return [
        *(
            make_request(user, "weather", "w", t)
            for user in ("h1", "h2", "h3")
            for t in (100.0, 1100.0)
        ),
        make_request("f1", "promo", "p", rss="false"),
        make_request("f1", "promo", "p", 1200.0),
        make_request("f2", "promo", "p", page_limit="50"),
        make_request("f2", "promo", "p", 1200.0, page_limit="50", ip="B"),
        make_request("f3", "promo", "p", ip="C"),
        make_request("f3", "promo", "p", 1200.0, ip="C", js_events=2),
        *(
            make_request(user, query)
            for user in ("s1", "s2", "s3", "s4")
            for query in "abc"
        ),
        make_request("m", "a"),
        make_request("m", "y", None),
        make_request("m", "z", None),
    ]


def to_log_line(row: Mapping) -> str:
    record = {
        "time": row["req_time"],
        "query": row["query_text"],
        "user": {"id": row["user_id"], "created": row["created"]},
        "result": row["results"],
        "limit": row["page_limit"],
    }
    return json.dumps(
        record | {name: row.get(name) for name in ("ip", "ua", "rss", "js_events")}
    )


def write_log_folders(root: Path, requests: list[dict]) -> tuple[str, str]:
    """Write requests as raw log files, each ending with a deliberately truncated record."""
    for folder in ("history", "current"):
        lines = [to_log_line(row) for row in requests if row["folder"] == folder]
        (root / folder).mkdir(parents=True)
        (root / folder / "00.json").write_text("\n".join([*lines, '{"time": 11']))
    return str(root / "history"), str(root / "current")
