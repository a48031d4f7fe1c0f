"""Detect suspicious groups and their members in a request log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, struct

from clicksieve.operators import GROUP, MEMBERSHIP_KEYS
from clicksieve.operators.clicks import (
    click_histogram,
    extract_click_observations,
    aggregate_clicks,
)
from clicksieve.operators.divergence import find_suspicious_pairs
from clicksieve.operators.joins import null_safe_join, bloom_filter_rows
from clicksieve.session import scale_shuffle_partitions
from clicksieve.settings import Settings
from clicksieve.storage.scratch import materialize

PAIR_COLUMNS = (*GROUP, "kld", "n_users", "rel_change", "abs_change", "cur_clicks")

# Bloom filter capacity, fixed because counting the candidate bins would take another scan.
# Exceeding it increases the false positive rate.
_EXPECTED_CANDIDATE_BINS = 30_000_000


@dataclass(frozen=True)
class DetectionResult:
    """The detected groups. Both DataFrames are cheap to read repeatedly.

    Attributes:
        pairs: One row per group, with its scores.
        members: One row per group and member, with the member's ``n_clicks`` on the pair and the
            group's ``kld`` and ``n_users``.
    """

    pairs: DataFrame
    members: DataFrame


def detect_groups(
    requests: DataFrame, settings: Settings, **member_aggs: Column
) -> DetectionResult:
    """Detect groups in a single scan of valid requests, reusing one shuffle for scores and members.

    ``member_aggs`` are additional aggregates over each member's current observations of the pair.
    """
    observations = extract_click_observations(scale_shuffle_partitions(requests))
    click_counts = aggregate_clicks(observations, settings.cutoff, **member_aggs)
    histogram = click_histogram(click_counts)
    candidate_bins = histogram.filter(col("n_users") > settings.min_users).select(
        *GROUP
    )
    pairs = find_suspicious_pairs(histogram, settings).select(*PAIR_COLUMNS)
    suspicious_clicks = materialize(
        null_safe_join(
            bloom_filter_rows(click_counts, candidate_bins, _EXPECTED_CANDIDATE_BINS),
            pairs,
            GROUP,
        )
    )
    members = suspicious_clicks.filter(col("user_id").isNotNull())
    return DetectionResult(
        pairs=suspicious_clicks.select(*PAIR_COLUMNS).distinct(),
        members=members.select(
            *MEMBERSHIP_KEYS, "n_clicks", *member_aggs, "kld", "n_users"
        ),
    )


def count_memberships(members: DataFrame) -> DataFrame:
    """Return a single row with the counts of groups, memberships and distinct members."""
    return members.agg(
        count_distinct(struct(*GROUP)).alias("n_groups"),
        count("*").alias("n_memberships"),
        count_distinct("user_id").alias("n_users"),
    )
