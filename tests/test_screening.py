from collections import defaultdict

import numpy as np

from clicksieve.operators.screening import screen_users
from clicksieve.queries import bots, bots_sql, detection_sql, shared_sql
from tests.builders import make_df
from tests.compare import assert_same_rows, run_sql, tuples
from tests.costs import measuring


def test_screening_matches_dense_svd_reference(spark, data_dir):
    queries_by_user = defaultdict(set)
    members = defaultdict(set)
    submissions_sql = (
        "SELECT user_id, query_text FROM current_requests WHERE folder = 'current'"
    )
    for row in run_sql(f"WITH {shared_sql.REQUESTS_CTE} {submissions_sql}", data_dir):
        queries_by_user[row["user_id"]].add(row["query_text"])
    for row in run_sql(detection_sql.SUSPICIOUS_MEMBERS, data_dir):
        members[row["query_text"], row["url"]].add(row["user_id"])
    bot_rows = run_sql(bots_sql.DETECT_BOTS_END_TO_END, data_dir)
    known_bots = {row["user_id"] for row in bot_rows}
    expected = []

    for group in {
        (row["query_text"], row["url"])
        for row in bot_rows
        if row["rule"] == "correlated"
    }:
        columns = [
            queries_by_user[user] for user in members[group] if user in queries_by_user
        ]
        queries = list(set().union(*columns))
        matrix = np.array(
            [[query in column for column in columns] for query in queries], float
        )
        leading_vector = np.linalg.svd(matrix, full_matrices=False)[0][:, 0]
        pattern = dict(zip(queries, leading_vector, strict=True))
        for user, user_queries in queries_by_user.items():
            fit = float(
                sum(pattern.get(query, 0) for query in user_queries) ** 2
                / len(user_queries)
            )
            if round(fit, 9) > 0.6:
                flags = user in members[group], user in known_bots
                expected.append((*group, user, len(user_queries), fit, *flags))

    fields = ("query_text", "url", "user_id", "n_queries", "fit", "is_member", "is_bot")
    actual_df = bots.screen_users_by_saved_patterns(spark, data_dir)
    assert expected
    assert_same_rows(
        actual_df, [dict(zip(fields, row, strict=True)) for row in expected]
    )


def test_pattern_key_is_not_shuffled_per_candidate(spark, tmp_path):
    long_key = np.random.default_rng(0).bytes(50_000).hex()
    schema = "query_text string, url string, cell_query string, loading double"
    patterns_df = make_df(
        spark, schema, [(long_key, None, query, 0.5) for query in "abcd"]
    )
    rows = [(f"bot {n}", query) for n in range(100) for query in "abcd"]
    rows += [("near", query) for query in "abcdz"] + [
        ("far", query) for query in "axyz"
    ]
    submissions_df = make_df(spark, "user_id string, query_text string", rows)
    with measuring(spark, tmp_path) as metrics:
        fits = tuples(
            screen_users(patterns_df, submissions_df), "n_queries", "fit", "query_text"
        )
    assert fits == [(4, 1.0, long_key)] * 100 + [(5, 0.8, long_key)]
    assert metrics.shuffled() < 20 * len(long_key)
