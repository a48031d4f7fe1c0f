from dataclasses import replace

import pytest

from clicksieve.operators import GROUP, divergence, tuning
from clicksieve.operators.detection import detect_groups, count_memberships
from tests.builders import SMALL_SETTINGS, make_df, log, make_request
from tests.compare import tuples

# Each query maps to its (history clicks, current clicks) bins and hand-computed expected score.
HISTOGRAMS = {
    "steady": ([(5, 5), (5, 5)], -0.095310),
    "new query with one bin": ([(0, 4)], 1.386294),
    "new query with even history": ([(0, 3), (0, 1)], 1.690393),
    "new url": ([(10, 2), (0, 8)], 5.252379),
    "vanished url": ([(5, 0), (5, 10)], 0.597837),
    "absolute growth only": ([(2, 20), (2, 20)], 2.079442),
    "relative growth only": ([(90, 0), (10, 10), (0, 5)], 1.294724),
    "shrinking volume hides a shift": ([(90, 5), (10, 9)], -0.779865),
    "dormant": ([(5, 0)], None),
}


@pytest.fixture(scope="module")
def histogram(spark):
    schema = "query_text string, url string, hist_clicks bigint, cur_clicks bigint, n_users bigint"
    rows = (
        (query, f"url{i}" if i else None, hist_clicks, cur_clicks, cur_clicks)
        for query, (bins, _) in HISTOGRAMS.items()
        for i, (hist_clicks, cur_clicks) in enumerate(bins)
    )
    return make_df(spark, schema, rows)


def test_divergence_matches_hand_computed_scores(histogram):
    shares_df = divergence.compute_smoothed_shares(
        histogram, divergence.query_totals(histogram), 0.001
    )
    scores = dict(
        tuples(divergence.compute_query_divergence(shares_df), "query_text", "kld")
    )
    expected = {query: kld for query, (_, kld) in HISTOGRAMS.items() if kld is not None}
    assert scores == pytest.approx(expected, abs=1e-6)


def test_suspicious_pairs_require_min_kld_min_users_and_growth(histogram):
    pairs_df = divergence.find_suspicious_pairs(
        histogram, replace(SMALL_SETTINGS, min_users=4, min_kld=1.0)
    )
    assert tuples(pairs_df, *GROUP) == [
        ("absolute growth only", None),
        ("absolute growth only", "url1"),
        ("new url", "url1"),
        ("relative growth only", "url1"),
        ("relative growth only", "url2"),
    ]


def test_members_are_current_period_users_from_either_folder(spark):
    rows = [
        make_request("at the cutoff", url=None, time=1000.0),
        make_request("misfiled", url=None, folder="history"),
        *[make_request("repeated", url=None)] * 3,
        make_request("too early", url=None, time=999.999),
        make_request("empty url", url=""),
    ]
    detection = detect_groups(log(spark, rows), SMALL_SETTINGS)
    assert tuples(detection.pairs, *GROUP, "n_users", "abs_change") == [
        ("q", None, 3, 4)
    ]
    members = tuples(detection.members, "user_id", "n_clicks")
    assert members == [("at the cutoff", 1), ("misfiled", 1), ("repeated", 3)]
    assert tuples(count_memberships(detection.members)) == [(1, 3, 3)]


def test_query_normalization_merges_spelling_variants(spark):
    spellings = ["café deal", "CAFE\u0301  deal", "café\tDeal "]
    requests_df = log(
        spark,
        (
            make_request(user, query)
            for user, query in zip("abc", spellings, strict=True)
        ),
    )
    pairs_df = tuning.find_normalised_query_pairs(requests_df, SMALL_SETTINGS)
    assert tuples(pairs_df, "folded_query", "n_users", "n_spellings") == [
        ("café deal", 3, 3)
    ]


def test_backtest_uses_one_week_lookback(spark):
    days = [-9, -2, 6]
    rows = [
        make_request(user, time=1000.0 + 86400 * day) for user in "abc" for day in days
    ]
    pairs_df = tuning.backtest(log(spark, rows), SMALL_SETTINGS)
    assert tuples(pairs_df, "cutoff", "hist_clicks") == [
        (1000 - 9 * 86400, 0),
        (1000 + 6 * 86400, 0),
    ]
