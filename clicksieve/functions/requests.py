"""Column expressions for search request rows.

Expressions that every job evaluates on every log row avoid higher-order functions, which Spark
interprets instead of including them in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, coalesce, col, expr, lit, when

from clicksieve.functions.times import HOUR, epoch_seconds

VALID = "valid"
HISTORY = "history"
CURRENT = "current"

# A row that arrives more than this many seconds after its request time is late.
MAX_DELAY = 3 * HOUR

# Fast path for most pages: array_contains returns false only if there is no match and no null.
_ALL_URLS_KNOWN = "array_contains(results.url, '') <=> false"
# Entries sort by URL, nulls first, so once all-null entries are removed, any entry with clicks but
# no URL is the minimum.
_MIN_RESULT_ENTRY = (
    "array_min(array_remove(results,"
    " named_struct('url', CAST(NULL AS string), 'clicks', CAST(NULL AS array<string>))))"
)

# Predicates a request must satisfy, keyed by the status assigned on failure. None evaluates to
# null, and NaN fails the upper bound on req_time because Spark sorts it above infinity.
_VALIDATION_RULES = {
    "bad_time": "req_time IS NOT NULL AND req_time > double('-inf') AND req_time < double('inf')",
    "no_query": "query_text IS NOT NULL",
    "no_user": "user_id IS NOT NULL",
    "bad_results": (
        f"results IS NOT NULL AND ({_ALL_URLS_KNOWN}"
        f" OR {_MIN_RESULT_ENTRY}.url IS NOT NULL OR {_MIN_RESULT_ENTRY}.clicks IS NULL)"
    ),
}


def request_status() -> Column:
    """Return the status of the first failed validation rule, or 'valid' if all pass."""
    failures = (
        when(~expr(predicate), status)
        for status, predicate in _VALIDATION_RULES.items()
    )
    return coalesce(*failures, lit(VALID))


def is_valid() -> Column:
    """Check that all validation rules pass, as a conjunction that allows predicate pushdown."""
    return expr(" AND ".join(_VALIDATION_RULES.values()))


def is_current(cutoff: float) -> Column:
    """Check whether the request time is in the current period, regardless of source folder."""
    return col("req_time") >= cutoff


def in_current_folder() -> Column:
    """Check whether the request was read from the current folder, regardless of request time."""
    return col("folder") == CURRENT


def entry_click_count(entry: Column) -> Column:
    """Count the clicks on one result page entry, treating a null click list as empty."""
    return coalesce(array_size(entry.clicks), lit(0))


def clicked_entries() -> Column:
    """Return the result page entries that have at least one click, in page order."""
    return F.filter("results", lambda entry: entry_click_count(entry) > 0)


def total_clicks() -> Column:
    """Count the clicks on the whole result page."""
    return aggregate(
        "results",
        lit(0).cast("bigint"),
        lambda acc, entry: acc + entry_click_count(entry),
    )


def agent() -> Column:
    """Return the user agent, mapping null to '' because a missing one is itself a bot signal."""
    return coalesce("ua", lit(""))


def script_flags(default_limit: str) -> dict[str, Column]:
    """Return flags for scripted requests: no JavaScript, an RSS marker, a non-default page size.

    ``no_js`` and ``odd_limit`` are null when their source column is null.
    """
    return {
        "no_js": col("js_events") == 0,
        "has_rss": col("rss").isNotNull(),
        "odd_limit": col("page_limit") != default_limit,
    }


def delivery_delay() -> Column:
    """Return the seconds from request to arrival; negative if the source clock was ahead."""
    return epoch_seconds("arrived") - col("req_time")


def is_on_time() -> Column:
    """Check whether the row arrived between 0 and ``MAX_DELAY`` seconds after its request."""
    return delivery_delay().between(0, MAX_DELAY)
