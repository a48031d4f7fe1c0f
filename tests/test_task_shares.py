"""Tests that no task receives most of a large table, even with few shuffle partitions configured."""

import pytest

from clicksieve.plans.bots import remove_bot_traffic
from clicksieve.session import MERGE_SESSIONS_EARLY
from clicksieve.settings import MAX_TASK_BYTES, MAX_TASK_ROWS
from clicksieve.storage.scratch import materialize
from clicksieve.streaming.pairs import PairAlerts
from clicksieve.streaming.replay import replay_requests
from clicksieve.streaming.users import UserSessions
from tests.builders import SMALL_SETTINGS, log, make_request, make_small_campaign
from tests.compare import tuples
from tests.costs import measuring

N_ROWS = 3000


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MAX_TASK_ROWS, N_ROWS)
    configure(MAX_TASK_BYTES, 4000)


def make_materialized_log(spark, requests):
    return materialize(
        log(spark, requests).repartition(spark.sparkContext.defaultParallelism)
    )


def test_closed_session_query_counts_are_distributed_across_tasks(spark, tmp_path):
    requests_df = make_materialized_log(
        spark, (make_request(f"u{n // 2}", f"q{n}") for n in range(N_ROWS))
    )
    with measuring(spark, tmp_path) as metrics:
        sessions_df = replay_requests(
            UserSessions(spark, str(tmp_path)), requests_df, deliveries=1
        )
    assert tuples(sessions_df, "n_requests", "n_queries") == [(2, 2)] * (N_ROWS // 2)
    assert metrics.most_received() < N_ROWS / 2


def test_long_running_session_does_not_cause_task_skew(spark, configure, tmp_path):
    configure(MERGE_SESSIONS_EARLY, False)
    requests_df = make_materialized_log(
        spark, (make_request(time=1000 + n / 4) for n in range(N_ROWS))
    )
    with measuring(spark, tmp_path) as metrics:
        sessions_df = replay_requests(
            UserSessions(spark, str(tmp_path)), requests_df, deliveries=1
        )
    assert tuples(sessions_df) == [
        ("u", 1000, 1000 + (N_ROWS - 1) / 4, N_ROWS, 1, N_ROWS, N_ROWS)
    ]
    assert metrics.most_received() < N_ROWS / 10


def test_pair_upsert_and_scoring_are_distributed_across_tasks(spark, tmp_path):
    promo_requests = [make_request(user, "promo") for user in "abc"]
    requests_df = make_materialized_log(
        spark, promo_requests + [make_request(query=f"q{n}") for n in range(N_ROWS)]
    )
    with measuring(spark, tmp_path) as metrics:
        pairs_df = replay_requests(
            PairAlerts(spark, str(tmp_path), SMALL_SETTINGS), requests_df, deliveries=1
        )
    assert tuples(pairs_df, "query_text", "url", "n_users", "cur_clicks") == [
        ("promo", "x", 3, 3)
    ]
    assert metrics.most_received() < N_ROWS / 2


def test_bot_detection_and_removal_are_distributed_across_tasks(spark, tmp_path):
    bot_requests = [make_request(f"bot{n}", f"q{n // 10}") for n in range(N_ROWS)]
    requests_df = make_materialized_log(spark, make_small_campaign() + bot_requests)
    with measuring(spark, tmp_path) as metrics:
        clean_df = remove_bot_traffic(requests_df, str(tmp_path), SMALL_SETTINGS)
    assert dict(tuples(clean_df.groupBy("user_id").count())) == {
        "h1": 2,
        "h2": 2,
        "h3": 2,
        "m": 3,
    }
    assert (
        spark.read.parquet(str(tmp_path / "removed_requests")).count()
        == requests_df.count() - 9
    )
    assert metrics.most_received() < N_ROWS / 2
