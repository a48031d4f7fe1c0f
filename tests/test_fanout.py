"""Condensing the group member with the most distinct queries does not change results."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, lit

from clicksieve.operators import bots, fanout, matrices, overlap, patterns
from clicksieve.operators.detection import DetectionResult
from tests.builders import SMALL_SETTINGS, make_df, log, make_request
from tests.compare import assert_same_rows, tuples

BOT_USERS = [f"bot{i}" for i in range(30)]
SUBMITS_BY_USER = {
    "no cookie": {**{f"rare{i}": i + 1 for i in range(20)}, "a": 9, "x": 2},
    "crawler": {f"rare{i}": 1 for i in range(15, 22)},
    "person": {"x": 1, "y": 1},
    **{bot: {"a": 1, "b": 2, "c": 1} for bot in BOT_USERS},
}
GROUPS = {
    "crew": [*BOT_USERS, "no cookie"],
    "two broad members": [*BOT_USERS, "person", "crawler", "no cookie"],
    "no broad member": [*BOT_USERS, "person"],
    "broad member alone": ["no cookie"],
    "nothing in common": ["crawler", "person"],
}


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the per-task row limit so that the cookieless user's fan-out exceeds it."""
    monkeypatch.setattr(fanout, "max_task_rows", lambda _: 50)


@pytest.fixture
def members(spark):
    rows = [(group, None, user) for group, users in GROUPS.items() for user in users]
    return make_df(spark, "query_text string, url string, user_id string", rows)


@pytest.fixture
def submitted(spark):
    rows = [
        (user, *cell)
        for user, query_counts in SUBMITS_BY_USER.items()
        for cell in query_counts.items()
    ]
    return make_df(spark, "user_id string, query_text string, submits bigint", rows)


def test_condensed_and_full_matrices_give_same_results(members, submitted):
    full_df = matrices.build_group_cells(members, submitted)
    condensed_df = matrices.build_condensed_cells(members, submitted)
    cookieless_df = condensed_df.filter("query_text = 'crew' AND user_id = 'no cookie'")
    assert tuples(cookieless_df, "cell_query", "span", "submits") == [
        (None, 21, 212),
        ("a", 1, 9),
    ]

    actual, expected = (
        bots.analyse_groups(cells_df, SMALL_SETTINGS)
        for cells_df in (condensed_df, full_df)
    )
    assert_same_rows(actual.groups, expected.groups)
    assert_same_rows(bots.rank_members(actual), bots.rank_members(expected))
    assert_same_rows(
        patterns.compute_top_singular_values(condensed_df, 2),
        patterns.compute_top_singular_values(full_df, 2),
    )


def test_skips_condensing_when_fanout_fits_in_one_task(members, submitted, monkeypatch):
    monkeypatch.setattr(fanout, "max_task_rows", lambda _: 3 * 22)
    full_df = matrices.build_group_cells(members, submitted)
    assert_same_rows(
        matrices.build_condensed_cells(members, submitted).select(*full_df.columns),
        full_df,
    )


def test_bot_detection_reports_all_queries_of_condensed_member(spark):
    requests = [
        make_request(user, query)
        for user in GROUPS["crew"]
        for query in SUBMITS_BY_USER[user]
    ]
    result = bots.detect_bots(log(spark, requests), SMALL_SETTINGS)
    actual = result.analysis
    expected = bots.analyse_groups(result.analysis.cells, SMALL_SETTINGS)
    assert_same_rows(actual.loadings, expected.loadings)
    top_queries_df = bots.get_top_bot_queries(actual, result.bots, 100).filter(
        "query_text = 'a'"
    )
    assert {query for (query,) in tuples(top_queries_df, "cell_query")} == {
        *SUBMITS_BY_USER["no cookie"],
        "b",
        "c",
    }


def count_users_per_query(users):
    return Counter(query for user in users for query in SUBMITS_BY_USER[user])


def test_matches_groups_by_highest_jaccard_similarity(members, submitted):
    def find_best_match(users):
        sizes = count_users_per_query(SUBMITS_BY_USER)
        shared = count_users_per_query(users)
        return min(
            shared, key=lambda q: (-shared[q] / (len(users) + sizes[q] - shared[q]), q)
        )

    sized_members_df = members.withColumn(
        "n_users", count("*").over(Window.partitionBy("query_text"))
    )
    listed_df = submitted.withColumn("url", lit(None).cast("string"))
    matches_df = overlap.match_groups(
        DetectionResult(sized_members_df.drop("user_id").distinct(), sized_members_df),
        listed_df,
    )
    expected = [
        (group, find_best_match(users)) for group, users in sorted(GROUPS.items())
    ]
    assert tuples(matches_df, "query_text", "match_query") == expected
