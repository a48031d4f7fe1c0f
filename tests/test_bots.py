from collections import Counter

import pytest

from clicksieve.operators import GROUP, bots, verdicts
from clicksieve.settings import MAX_TASK_ROWS
from tests.builders import SMALL_SETTINGS, at, cells, make_df, log, make_small_campaign
from tests.compare import tuples


def matrix(*columns: str) -> dict:
    """Build a query-user count matrix with one user per string and one submission per letter."""
    return {f"u{i}": Counter(column) for i, column in enumerate(columns)}


@pytest.fixture(scope="module")
def analysis(spark):
    matrices = {
        "full": matrix(*["abc"] * 7),
        "crew and bystander": matrix("ayz", "abc", "abc", "abc", "aabbbbc"),
        "star of 4": matrix("sa", "sb", "sc", "sd"),
        "star of 5": matrix("sa", "sb", "sc", "sd", "se"),
        "two queries": matrix("ab", "ab", "ab"),
        "two users": matrix("abc", "abc"),
        "one query each": matrix("a", "b", "c"),
    }
    return bots.analyse_groups(cells(spark, matrices), SMALL_SETTINGS)


def test_group_outcomes(analysis):
    assert tuples(analysis.groups, "query_text", "outcome", "variance", "k") == [
        ("crew and bystander", "correlated", pytest.approx(0.828295, abs=1e-6), 4),
        ("full", "correlated", pytest.approx(1.0), 7),
        ("one query each", "focused", None, None),
        ("star of 4", "correlated", pytest.approx(0.625), 3),
        ("star of 5", "unflagged", pytest.approx(0.6), None),
        ("two queries", "skipped", None, None),
        ("two users", "skipped", None, None),
    ]


def test_loadings_and_distances_ignore_submission_counts(analysis):
    group_filter = "query_text = 'crew and bystander'"
    loadings = dict(
        tuples(analysis.loadings.filter(group_filter), "cell_query", "loading")
    )
    expected = {
        "a": 0.613937,
        "b": 0.555043,
        "c": 0.555043,
        "y": 0.058894,
        "z": 0.058894,
    }
    assert loadings == pytest.approx(expected, abs=1e-6)
    distances = {
        row.distance
        for row in bots.score_members(analysis).filter(group_filter).collect()
    }
    assert sorted(distances) == pytest.approx([0.027748, 2.464579], abs=1e-6)


@pytest.mark.parametrize("task_rows", [2, 100], ids=["across tasks", "by window"])
def test_flags_nearest_users_and_breaks_ties_by_lowest_id(
    analysis, configure, task_rows
):
    configure(MAX_TASK_ROWS, task_rows)
    bots_by_group = {}
    for group, rule, user in tuples(
        bots.list_bots(analysis), "query_text", "rule", "user_id"
    ):
        bots_by_group.setdefault((group, rule), []).append(user)
    assert bots_by_group == {
        ("crew and bystander", "correlated"): ["u1", "u2", "u3", "u4"],
        ("full", "correlated"): [f"u{i}" for i in range(7)],
        ("one query each", "focused"): ["u0", "u1", "u2"],
        ("star of 4", "correlated"): ["u0", "u1", "u2"],
    }


def test_ranking_by_count_gap_selects_different_users(analysis):
    bots_df = bots.select_bots(analysis, "gap").filter(
        "query_text = 'crew and bystander'"
    )
    assert tuples(bots_df, "rank", "user_id") == [
        (1, "u0"),
        (2, "u1"),
        (3, "u2"),
        (4, "u3"),
    ]


def test_top_queries_rank_by_bot_submissions_and_include_group_totals(analysis):
    top_df = bots.get_top_bot_queries(analysis, bots.select_bots(analysis), 4)
    top_df = top_df.filter("query_text = 'crew and bystander'")
    assert tuples(
        top_df, "query_rank", "cell_query", "bot_submits", "group_submits"
    ) == [
        (1, "b", 7, 7),
        (2, "a", 5, 6),
        (3, "c", 4, 4),
        (4, "y", 0, 1),
    ]


def test_rules_are_evaluated_against_latest_conclusive_labels(spark):
    requests_df = log(spark, make_small_campaign())
    reviews = [
        ("f1", "human", at(1)),
        ("f1", "bot", at(2)),
        ("f1", "unsure", at(3)),
        ("s1", "human", at(1)),
        ("s1", "bot", at(1)),
        ("s2", "human", at(1)),
        ("m", "human", at(1)),
        ("h1", "bot", at(1)),
        ("never seen", "bot", at(1)),
    ]
    reviews = make_df(
        spark, "user_id string, verdict string, reviewed_at timestamp", reviews
    )
    detection = bots.detect_bots(requests_df, SMALL_SETTINGS)
    assert tuples(
        verdicts.evaluate_rules(
            detection, verdicts.get_latest_user_labels(reviews), requests_df
        )
    ) == [
        ("any_rule", 7, 2, 1, 2 / 3, 2 / 3),
        ("correlated", 4, 1, 1, 1 / 2, 1 / 3),
        ("focused", 3, 1, 0, 1.0, 1 / 3),
        ("suspect", 8, 2, 2, 1 / 2, 2 / 3),
    ]


def test_empty_log_has_no_bots(spark):
    assert bots.detect_bots(log(spark, []), SMALL_SETTINGS).bots.isEmpty()


def test_sampling_is_uniform_and_deterministic(spark):
    rows = [
        (f"q{group}", None, f"u{user}", 100)
        for group in range(200)
        for user in range(100)
    ]
    schema = "query_text string, url string, user_id string, n_users bigint"
    columns = (*GROUP, "draw", "user_id", "weight")
    sample = tuples(verdicts.sample_members(make_df(spark, schema, rows)), *columns)

    assert sample == tuples(
        verdicts.sample_members(make_df(spark, schema, rows[::-1])), *columns
    )
    assert (
        len({(query, user) for query, _, _, user, _ in sample})
        == len(sample)
        == 200 * 20
    )
    assert {(draw, weight) for _, _, draw, _, weight in sample} == {
        (n, 5) for n in range(1, 21)
    }
    # The expected count is 40 draws per user, with a standard deviation below 6.
    draws = Counter(user for _, _, _, user, _ in sample)
    assert len(draws) == 100 and min(draws.values()) >= 18 and max(draws.values()) <= 62
