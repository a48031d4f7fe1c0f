"""Timing analysis: bursts, regular intervals and near-simultaneous requests.

Rows are first reduced to distinct timestamps, and windows are partitioned by key *and* a short time
bucket. This mitigates skew by splitting a hot key into one window partition per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lag,
    least,
    lit,
    min_by,
    percentile,
    some,
    struct,
    try_subtract,
    when,
)

from clicksieve.functions.numbers import sum_if
from clicksieve.functions.times import HOUR, MINUTE
from clicksieve.operators import GROUP
from clicksieve.operators.joins import (
    flag_users,
    null_safe_join,
    semi_join,
    union_by_name,
)
from clicksieve.operators.users import account_created_agg
from clicksieve.storage.scratch import materialize


def compute_window_totals(
    events: DataFrame, keys: Sequence[str], window_seconds: int
) -> DataFrame:
    """Compute a forward-looking sliding window sum of ``weight`` per group.

    Returns each distinct ``time``, its ``weight``, and the sum for the window that starts there,
    ``in_window``. A window covers the rest of its own time bucket and the start of the next one.
    Shifting the next bucket back by ``window_seconds`` lets one running sum supply both parts.
    """
    weights_by_time = events.groupBy(*keys, "time").agg(F.sum("weight").alias("weight"))
    is_unshifted = col("shift") == 0
    bucketed = weights_by_time.withColumn("shift", explode(lit([0, 1]))).withColumns(
        {
            "stretch": floor(col("time") / window_seconds) - col("shift"),
            "place": try_subtract("time", col("shift") * window_seconds),
        }
    )
    bucket_window = Window.partitionBy(*keys, "stretch")
    desc_window = bucket_window.orderBy(desc("place"))
    current_sum = sum_if(is_unshifted, "weight").over(desc_window)
    next_sum = sum_if(~is_unshifted, "weight").over(bucket_window) - sum_if(
        ~is_unshifted, "weight"
    ).over(desc_window)
    totals = bucketed.withColumn("in_window", current_sum + next_sum).filter(
        is_unshifted
    )
    return totals.select(*keys, "time", "weight", "in_window")


def find_activity_peaks(
    current_observations: DataFrame, pairs: DataFrame, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Return each pair's click time range and the sliding window with the most clicks."""
    clicks = semi_join(current_observations, pairs.select(*GROUP))
    clicks = clicks.withColumnsRenamed({"req_time": "time", "n_clicks": "weight"})
    return (
        compute_window_totals(clicks, GROUP, window_seconds)
        .groupBy(*GROUP)
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum("weight").alias("n_clicks"),
            count_distinct(floor(col("time") / HOUR)).alias("active_hours"),
            min_by("time", struct(-col("in_window"), "time")).alias("peak_start"),
            F.max("in_window").alias("peak_clicks"),
        )
    )


def find_signup_bursts(
    members: DataFrame, member_requests: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Find the sliding window with the most account registrations for each group."""
    signup_times = member_requests.groupBy("user_id").agg(
        account_created_agg().alias("time")
    )
    accounts = null_safe_join(members, signup_times.dropna(), ["user_id"]).withColumn(
        "weight", lit(1)
    )
    return (
        compute_window_totals(accounts, GROUP, window_seconds)
        .groupBy(*GROUP)
        .agg(
            F.sum("weight").alias("n_dated"),
            min_by("time", struct(-col("in_window"), "time")).alias("burst_start"),
            F.max("in_window").alias("burst_users"),
        )
        .withColumn("burst_share", col("burst_users") / col("n_dated"))
    )


def compute_request_gaps(requests: DataFrame) -> DataFrame:
    """Return ``(user_id, gap)`` for each pair of consecutive distinct request times of a user."""
    hour = floor(col("req_time") / HOUR).alias("hour")
    request_times = requests.select("user_id", "req_time").distinct().select("*", hour)
    hour_window = Window.partitionBy("user_id", "hour").orderBy("req_time")
    intra_hour_gaps = request_times.withColumn(
        "gap", col("req_time") - lag("req_time").over(hour_window)
    )

    hour_bounds = request_times.groupBy("user_id", "hour").agg(
        F.min("req_time").alias("first"), F.max("req_time").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("hour")
    cross_hour_gaps = hour_bounds.withColumn(
        "gap", col("first") - lag("last").over(user_window)
    )
    return (
        union_by_name(intra_hour_gaps, cross_hour_gaps)
        .select("user_id", "gap")
        .filter(col("gap").isNotNull())
    )


def compute_timing_regularity(
    requests: DataFrame,
    min_timestamps: int = 10,
    tolerance: float = 1.0,
    min_steady_share: float = 0.8,
) -> DataFrame:
    """Compute the share of each user's request gaps within ``tolerance`` seconds of their median.

    The exact median keeps one counter per distinct gap. A user's gaps sum to at most the time span
    of the log, which bounds their cardinality: about 60,000 for three weeks of millisecond
    timestamps, regardless of request volume.
    """
    gap_counts = materialize(
        compute_request_gaps(requests).groupBy("user_id", "gap").count()
    )
    gap_stats = gap_counts.groupBy("user_id").agg(
        (F.sum("count") + 1).alias("n_times"),
        percentile("gap", 0.5, col("count")).alias("median_gap"),
    )
    is_near_median = F.abs(col("gap") - col("median_gap")) <= tolerance
    return (
        null_safe_join(
            gap_counts, gap_stats.filter(col("n_times") >= min_timestamps), ["user_id"]
        )
        .groupBy("user_id", "n_times")
        .agg(
            (F.sum(col("gap") * col("count")) / F.sum("count")).alias("mean_gap"),
            F.max("median_gap").alias("median_gap"),
            (sum_if(is_near_median, "count") / F.sum("count")).alias("steady_share"),
        )
        .withColumn("regular", col("steady_share") >= min_steady_share)
    )


def find_shared_ip_users(
    requests: DataFrame, listed_users: DataFrame, max_gap: int = 10 * MINUTE
) -> DataFrame:
    """Find unlisted users who used the same IP as a listed user within ``max_gap`` seconds."""
    ip_requests = requests.filter(col("ip").isNotNull()).select(
        "user_id", "ip", "req_time"
    )
    ip_requests = materialize(flag_users(ip_requests, listed_users, "listed"))
    ip_times = ip_requests.groupBy("ip", "req_time").agg(some("listed").alias("listed"))
    nearby_times = _compute_gap_to_listed(ip_times, max_gap).filter(
        col("gap") <= max_gap
    )
    return (
        null_safe_join(
            ip_requests.filter(~col("listed")), nearby_times, ["ip", "req_time"], "left"
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("n_requests"),
            count("gap").alias("n_close"),
            count_distinct(when(col("gap").isNotNull(), col("ip"))).alias("n_ips"),
            F.min("gap").alias("min_gap"),
        )
        .filter(col("n_close") > 0)
    )


def _compute_gap_to_listed(ip_times: DataFrame, max_gap: int) -> DataFrame:
    """Compute the seconds from each timestamp to the nearest listed-user request on the same IP.

    Gaps are exact up to ``max_gap``. To handle bucket boundaries, each time bucket is padded with
    the last listed timestamp of the previous bucket and the first of the next.
    """
    ip_times = ip_times.withColumn("stretch", floor(col("req_time") / max_gap))
    boundary_rows = (
        ip_times.filter("listed")
        .groupBy("ip", "stretch", "listed")
        .agg(F.min("req_time").alias("first"), F.max("req_time").alias("last"))
        .selectExpr(
            "ip",
            "listed",
            "true AS borrowed",
            "stack(2, try_add(stretch, -1), first, try_add(stretch, 1), last)"
            " AS (stretch, req_time)",
        )
    )
    bucket_window = Window.partitionBy("ip", "stretch")
    req_time = col("req_time")
    listed_time = when(col("listed"), req_time)
    prev_gap = req_time - F.max(listed_time).over(bucket_window.orderBy(req_time))
    next_gap = (
        F.min(listed_time).over(bucket_window.orderBy(req_time.desc())) - req_time
    )
    gaps = union_by_name(ip_times, boundary_rows).withColumn(
        "gap", least(prev_gap, next_gap)
    )
    return gaps.filter(col("borrowed").isNull()).select("ip", "req_time", "gap")
