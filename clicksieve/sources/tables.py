"""Schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clicksieve.operators import watchlist
from clicksieve.operators.requests import filter_valid_requests
from clicksieve.sources.dictionary_files import parse_dictionary_lines
from clicksieve.sources.lines import ParseResult
from clicksieve.sources.log_files import restore_log_folders
from clicksieve.sources.matrix_files import parse_matrix_lines
from clicksieve.sources.stats_files import parse_stat_lines
from clicksieve.storage.files import ManagedFolder
from clicksieve.storage.scratch import get_scratch_root

REQUEST_SCHEMA = (
    "query_text string, req_time double, user_id string, created bigint,"
    " results array<struct<url: string, clicks: array<string>>>,"
    " ip string, ua string, rss string, page_limit string, js_events bigint"
)
_NUMBERED_LINES_SCHEMA = "line_id bigint, raw_line string"

SCHEMAS = {
    "search_log": f"{REQUEST_SCHEMA}, folder string, arrived timestamp",
    "log_lines": "line_id bigint, folder string, file_name string, raw_line string",
    "watchlist": "user_id string, query_text string, url string, listed_at timestamp",
    "review_labels": "user_id string, verdict string, reviewed_at timestamp",
    "matrix_lines": _NUMBERED_LINES_SCHEMA,
    "dictionary_lines": _NUMBERED_LINES_SCHEMA,
    "user_stat_lines": _NUMBERED_LINES_SCHEMA,
}


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``SCHEMAS``, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without transformations."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def log(self) -> DataFrame:
        """Read the search log, including invalid rows."""
        return self.read("search_log")

    def requests(self) -> DataFrame:
        """Return the valid requests in the search log."""
        return filter_valid_requests(self.log())

    def listed_members(self) -> DataFrame:
        """Return the distinct memberships on the watchlist."""
        return watchlist.listed_members(self.read("watchlist"))

    def listed_users(self) -> DataFrame:
        """Return the distinct users on the watchlist."""
        return watchlist.listed_users(self.read("watchlist"))

    @contextmanager
    def log_folders(self) -> Iterator[tuple[str, str]]:
        """Restore raw log lines to temporary history and current directories, deleted on exit."""
        with ManagedFolder(self.spark, get_scratch_root(self.spark)) as scratch:
            yield restore_log_folders(self.read("log_lines"), f"{scratch.path}/logs")

    def matrices(self, store: bool = False) -> ParseResult:
        """Parse the archived matrices into cells. Set ``store`` to also read rejects."""
        return parse_matrix_lines(self.read("matrix_lines"), store=store)

    def dictionary(self) -> ParseResult:
        """Parse the archived dictionary, whose strings are stored unescaped."""
        return parse_dictionary_lines(self.read("dictionary_lines"), escaped=False)

    def user_stats(self, store: bool = False) -> ParseResult:
        """Parse the archived user statistics. Set ``store`` to also read rejects."""
        return parse_stat_lines(self.read("user_stat_lines"), store)
