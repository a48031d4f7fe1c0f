"""Tests that time bucketing does not change results, even for timestamps on bucket boundaries."""

import random
import statistics
from itertools import pairwise

import pytest

from clicksieve.operators import timing
from tests.builders import make_df, log, make_request, users
from tests.compare import tuples


def generate_boundary_times(rng: random.Random, n: int) -> list[float]:
    return [
        300 * rng.randint(-20, 20) + rng.choice([-0.25, 0.0, 0.25]) for _ in range(n)
    ]


def test_window_totals(spark):
    rng = random.Random(0)
    events = [
        (key, t, rng.randint(1, 3))
        for key in "ab"
        for t in generate_boundary_times(rng, 80)
    ]
    expected = {
        (
            key,
            start,
            sum(n for k, time, n in events if k == key and start <= time < start + 600),
        )
        for key, start, _ in events
    }
    events_df = make_df(spark, "key string, time double, weight bigint", events)
    totals_df = timing.compute_window_totals(events_df, ["key"], 600)
    assert tuples(totals_df, "key", "time", "in_window") == sorted(expected)


def test_shared_ip_users(spark):
    rng = random.Random(1)
    watchlist_visits = [
        (rng.choice("AB"), time) for time in generate_boundary_times(rng, 12)
    ]
    candidate_visits = {
        f"u{user}": [
            (rng.choice("ABC"), time) for time in generate_boundary_times(rng, 3)
        ]
        * 2
        for user in range(60)
    }
    expected = []
    for user, visits in sorted(candidate_visits.items()):
        visit_gaps = [
            (
                ip,
                [
                    abs(time - t)
                    for watchlist_ip, t in watchlist_visits
                    if watchlist_ip == ip
                ],
            )
            for ip, time in visits
        ]
        matches = [
            (ip, min(gaps)) for ip, gaps in visit_gaps if gaps and min(gaps) <= 600
        ]
        if matches:
            expected.append(
                (
                    user,
                    6,
                    len(matches),
                    len(dict(matches)),
                    min(gap for _, gap in matches),
                )
            )

    visits_by_user = candidate_visits | {
        "listed": watchlist_visits,
        "without address": [(None, watchlist_visits[0][1])],
    }
    rows = [
        make_request(user, ip=ip, time=t)
        for user, visits in visits_by_user.items()
        for ip, t in visits
    ]
    assert (
        tuples(timing.find_shared_ip_users(log(spark, rows), users(spark, ["listed"])))
        == expected
    )


def test_timing_regularity(spark):
    times_by_user = {
        "clockwork": [1799.5 * step for step in range(-5, 5)],
        "erratic": generate_boundary_times(random.Random(2), 60),
        "too few": [60.0 * step for step in range(9)] * 2,
    }
    requests_df = log(
        spark,
        (
            make_request(user, time=time)
            for user in times_by_user
            for time in times_by_user[user]
        ),
    )
    expected = []
    for user in ("clockwork", "erratic"):
        gaps = [
            later - earlier
            for earlier, later in pairwise(sorted(set(times_by_user[user])))
        ]
        median = statistics.median(gaps)
        regular_gap_ratio = sum(abs(gap - median) <= 1 for gap in gaps) / len(gaps)
        mean = pytest.approx(statistics.mean(gaps))
        expected.append(
            (user, len(gaps) + 1, mean, median, regular_gap_ratio, user == "clockwork")
        )
    assert tuples(timing.compute_timing_regularity(requests_df)) == expected
