"""Test named queries and their output files against hand-computed results on small tables.

The groups are (a, x) with five users, (b, x) and (c, x) with four, and (promo, p) with three. The
bots are f1 to f3 and s1 to s4. The invalid request and the truncated lines are synthetic test data.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pytest

from clicksieve.queries import (
    archive,
    bots,
    campaigns,
    detection,
    learning,
    logs,
    watchlist,
)
from clicksieve.sources.tables import SCHEMAS
from tests.builders import (
    SMALL_SETTINGS,
    at,
    make_df,
    log,
    make_numbered_lines,
    make_request,
    make_small_campaign,
)
from tests.compare import tuples, read_output_lines

COMPETITOR_URL = "http://Rival.example/a"
TRUNCATED_LINE = '{"query": 1'


def matrix(query_id, url_id, user_ids, query_hashes):
    rows, cols = zip(
        *((r, c) for r in range(len(query_hashes)) for c in range(len(user_ids))),
        strict=True,
    )
    array_fields = {
        "uids": user_ids,
        "qhashes": query_hashes,
        "rows": rows,
        "cols": cols,
        "data": [1] * len(rows),
    }
    return json.dumps({"query": query_id, "url": url_id} | array_fields)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    requests = [
        *make_small_campaign(),
        make_request(
            "h1",
            "promo",
            COMPETITOR_URL,
            ua="browser",
            ip="10.1.2.3",
            arrived=at(1100 + 10_801),
        ),
        make_request("h2", "other", "HTTP://X:80/page"),
        make_request("m", "y", None, ip="10.1.2.4"),
        make_request(None),
    ]
    matrices = [
        matrix(1, 0, [7, 8], [1, 2]),
        matrix(1, 9, [7], [1]),
        matrix(2, 5, [4, 5, 7], [1, 2, 3]),
    ]
    watchlist_rows = [(user, "q", None, None) for user in ("f1", "f1", "h1")]
    tables = {
        "search_log": log(spark, requests),
        "watchlist": make_df(spark, SCHEMAS["watchlist"], watchlist_rows),
        "matrix_lines": make_numbered_lines(spark, [TRUNCATED_LINE, *matrices]),
        "dictionary_lines": make_numbered_lines(spark, [TRUNCATED_LINE, "1\t"]),
        "user_stat_lines": make_numbered_lines(spark, [TRUNCATED_LINE, "7\t{}"]),
    }
    path = tmp_path_factory.mktemp("tables")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


EXAMPLES = {
    # The scores are ln 5 for a, ln 4 for b and c, and ln 7 + 6/7 ln 12/7 = 2.41 for promo.
    partial(
        detection.sweep_thresholds,
        settings=SMALL_SETTINGS,
        min_klds=(1, 1.5, 2),
        min_users=(2, 4),
    ): [
        (1, 2, 4, 16, 8, 1),
        (1, 4, 1, 5, 5, 0),
        (1.5, 2, 2, 8, 8, 1),
        (1.5, 4, 1, 5, 5, 0),
        (2, 2, 1, 3, 3, 1),
        (2, 4, 0, 0, 0, 0),
    ],
    partial(campaigns.promoted_hosts, settings=SMALL_SETTINGS): [
        ("p", 1, 1, 3, 6, 6, 1.0),
        ("x", 3, 1, 5, 13, 14, 13 / 14),
    ],
    partial(campaigns.query_ranking_without_suspects, settings=SMALL_SETTINGS): [
        ("a", 5, 0, 2, None),
        ("b", 4, 0, 3, None),
        ("c", 4, 0, 4, None),
        ("other", 1, 1, 7, 2),
        ("promo", 7, 1, 1, 3),
        ("weather", 3, 3, 5, 1),
        ("y", 2, 0, 6, None),
        ("z", 1, 0, 8, None),
    ],
    partial(campaigns.network_concentration, settings=SMALL_SETTINGS): [
        ("10.1.2.0/24", 2, 2, 2, 1, 1, 0.5),
        ("A", 1, 10, 22, 7, 18, 0.7),
        ("B", 1, 1, 1, 1, 1, 1.0),
        ("C", 1, 1, 2, 1, 2, 1.0),
    ],
    partial(watchlist.agent_lift): [
        ("", 2, 9, (3 / 4) / (10 / 11)),
        ("browser", 1, 0, (2 / 4) / (1 / 11)),
    ],
    partial(watchlist.suspect_traffic_by_hour): [(0, 30, 11, 27, 5, 2, 5, 5 / 30)],
    partial(logs.audit_log_delivery, settings=SMALL_SETTINGS): [
        ("current", date(1970, 1, 1), 28, 1, 1, 0, 0, 10_801),
        ("history", date(1970, 1, 1), 3, 0, 0, 0, 0, 1900),
    ],
    partial(archive.audit_run_files): [
        (1, 0, 2, 2, 1, 1, True, False),
        (1, 9, 1, 1, 0, 0, True, True),
        (2, 5, 3, 3, 2, 2, False, False),
    ],
    # The history data has three clicks in three impressions, so attractiveness and examination are both (1 + 3) / (2 + 3).
    partial(learning.learn_click_model, settings=SMALL_SETTINGS): [
        ("a", "x", 0.5, 5, 5, 5 * 0.4),
        ("b", "x", 0.5, 4, 4, 4 * 0.4),
        ("c", "x", 0.5, 4, 4, 4 * 0.4),
        ("other", "HTTP://X:80/page", 0.5, 1, 1, 0.4),
        ("promo", COMPETITOR_URL, 0.5, 1, 1, 0.4),
        ("promo", "p", 0.5, 6, 6, 6 * 0.4),
        ("weather", "w", 0.8, 3, 3, 3 * 0.64),
    ],
    partial(bots.displaced_top_results, settings=SMALL_SETTINGS): [
        ("b", "x", 4, 0, None, 0),
        ("c", "x", 4, 0, None, 0),
        ("promo", "p", 6, 0, COMPETITOR_URL, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, folder):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(lambda q: tuples(q(spark, folder)), query)
            for query in EXAMPLES
        }


@pytest.fixture
def written(spark, tmp_path):
    return lambda name, *columns: tuples(
        spark.read.parquet(str(tmp_path / name)), *columns
    )


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.func.__name__)
def test_query_returns_expected_rows(results, query):
    assert results[query].result() == [pytest.approx(row) for row in EXAMPLES[query]]


def test_removes_bot_traffic_and_keeps_other_users(spark, folder, tmp_path, written):
    filtered_df = bots.remove_bot_traffic(spark, folder, SMALL_SETTINGS, str(tmp_path))
    assert tuples(filtered_df.groupBy("user_id").count()) == [
        ("h1", 3),
        ("h2", 3),
        ("h3", 2),
        ("m", 4),
    ]
    removed_user_ids = [user for (user,) in written("removed_requests", "user_id")]
    assert removed_user_ids == sorted(
        ["f1", "f2", "f3"] * 2 + ["s1", "s2", "s3", "s4"] * 3
    )


def test_loaders_quarantine_malformed_lines(spark, folder, tmp_path, written):
    archive.load_group_matrices(spark, folder, str(tmp_path))
    archive.load_query_dictionary(spark, folder, str(tmp_path))
    archive.load_user_stats(spark, folder, str(tmp_path))
    for name in ("cells", "dictionary", "user_stats"):
        assert written(f"{name}_rejects") == [(0, TRUNCATED_LINE)]


def test_analysis_writes_invalid_lines_skipped_groups_and_loadings(
    spark, folder, tmp_path, written
):
    archive.detect_correlated_bots(spark, folder, SMALL_SETTINGS, str(tmp_path))
    archive.leading_component_loadings(spark, folder, SMALL_SETTINGS, str(tmp_path))
    assert written("unsound_lines") == [(0, TRUNCATED_LINE)]
    assert read_output_lines(tmp_path / "skipped_groups") == ['{"query":1,"url":0}']
    loadings = written(
        "component_loadings", "query_id", "cell_query", "loading", "sigma"
    )
    assert loadings == [pytest.approx((2, query, 3**-0.5, 3)) for query in (1, 2, 3)]


def test_review_queue_includes_all_members_of_small_groups(
    spark, folder, tmp_path, written
):
    queue_df = bots.sample_members_for_review(
        spark, folder, SMALL_SETTINGS, str(tmp_path)
    )
    group_sizes = tuples(queue_df.groupBy("query_text").sum("weight"))
    assert group_sizes == [("a", 5), ("b", 4), ("c", 4), ("promo", 3)]
    assert written("review_queue") == tuples(queue_df)


def test_models_write_their_parameters(spark, folder, tmp_path, written):
    learning.learn_click_model(spark, folder, SMALL_SETTINGS, str(tmp_path))
    learning.cluster_suspects(spark, folder, SMALL_SETTINGS, str(tmp_path))
    assert written("examination") == [
        (1, 0.8),
        *((position, 0.5) for position in range(2, 11)),
    ]
    assert written("clusters", "n_users", "rss_rate") == [(1, 0.0), (1, 0.5)]
