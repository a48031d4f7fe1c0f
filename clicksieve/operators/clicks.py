"""Build click histograms from search result pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from clicksieve.functions.numbers import sum_if
from clicksieve.functions.requests import is_current
from clicksieve.operators import GROUP, MEMBERSHIP_KEYS


def extract_click_observations(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per clicked result, weighted by ``n_clicks``, including any ``extra_cols``.

    A page on which no entry has a click list yields one observation with a null ``url``. An empty
    click list yields no observation, but still excludes its page from that no-click bin.
    """
    has_click_list = array_max("results.clicks").isNotNull()
    no_click_entry = struct(
        lit(None).cast("string").alias("url"), lit([""]).alias("clicks")
    )
    entries = when(has_click_list, col("results")).otherwise(array(no_click_entry))
    n_clicks = array_size("entry.clicks").cast("bigint").alias("n_clicks")
    return (
        requests.withColumn("entry", explode(entries))
        .select("query_text", "entry.url", "user_id", "req_time", n_clicks, *extra_cols)
        .filter(col("n_clicks") > 0)
    )


def add_period_flag(rows: DataFrame, cutoff: float) -> DataFrame:
    """Add an ``is_current`` column that flags rows in the current period."""
    return rows.withColumn("is_current", is_current(cutoff))


def aggregate_clicks(
    observations: DataFrame, cutoff: float, **extra: Column
) -> DataFrame:
    """Compute click counts and any ``extra`` aggregates per bin and current-period user.

    Historical clicks are not needed per user, so each bin's history is collapsed into a single row
    with a null ``user_id``. The user is part of the shuffle key, which avoids skew on hot bins.
    """
    clicks = observations.withColumn(
        "user_id", when(is_current(cutoff), col("user_id"))
    )
    return _aggregate_with_shared_shuffle(
        clicks, MEMBERSHIP_KEYS, n_clicks=F.sum("n_clicks"), **extra
    )


def click_histogram(click_counts: DataFrame) -> DataFrame:
    """Count historical clicks, current clicks and distinct current users per bin."""
    is_historical = col("user_id").isNull()
    return _aggregate_with_shared_shuffle(
        click_counts,
        GROUP,
        hist_clicks=sum_if(is_historical, "n_clicks"),
        cur_clicks=sum_if(~is_historical, "n_clicks"),
        n_users=count("user_id"),
    )


def _aggregate_with_shared_shuffle(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate so that all consumers in a plan reuse one shuffle, whichever columns they select.

    Column pruning would otherwise drop each consumer's unused aggregates, so Spark would recompute
    the rest once per consumer. Spark does not prune the output of a generator such as ``inline``.
    """
    agg_struct = struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    grouped = rows.groupBy(*keys).agg(array(agg_struct).alias("results"))
    return grouped.select(*keys, inline("results"))
