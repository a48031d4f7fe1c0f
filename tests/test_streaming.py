"""Tests for streaming jobs, which restart from their checkpoints for each batch of input."""

import random
from functools import partial
from pathlib import Path

import pytest

from clicksieve.functions.requests import MAX_DELAY
from clicksieve.streaming import alerts, feed, ingest, pairs, replay, users
from tests.builders import (
    CUTOFF,
    SMALL_SETTINGS,
    to_log_line,
    at,
    entry,
    make_df,
    log,
    make_request,
)
from tests.compare import tuples


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows with a shared arrival time, run the job, and return its state row count."""
    landing_dir = str(tmp_path / "landing")

    def run_batch(job, arrival_time: float, *rows: dict) -> int:
        batch_df = log(spark, (row | {"arrived": at(arrival_time)} for row in rows))
        batch_df.coalesce(1).write.parquet(landing_dir, mode="append")
        query = job.catch_up(feed.read_table_stream(spark, landing_dir))[0]
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    return run_batch


def heartbeat() -> dict:
    return {"folder": feed.HEARTBEAT}


def delete_last_commit(root: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after writing a batch's output."""
    for commits_dir in Path(root).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_raw_files_are_ingested_exactly_once(spark, root, tmp_path):
    history_dir = tmp_path / "history"
    current_dir = tmp_path / "current"
    history_dir.mkdir()
    current_dir.mkdir()
    job = ingest.LogIngest(spark, root)
    line = to_log_line(make_request(results=[entry("x", 2)]))

    # The blank and truncated lines are synthetic malformed input.
    (history_dir / "a.json").write_text(f"{line}\n\n{line}\n")
    job.catch_up(feed.read_line_stream(spark, str(history_dir), str(current_dir)))
    delete_last_commit(root)
    (current_dir / "a.json").write_text(line[:20])
    job.catch_up(feed.read_line_stream(spark, str(history_dir), str(current_dir)))

    assert tuples(job.result()) == [
        ("current", "a.json", 0, 1, 0, None, None),
        ("history", "a.json", 2, 1, 4, 1100.0, 1100.0),
    ]


def test_deduplicates_within_watermark_and_evicts_expired_state(spark, root, deliver):
    job = ingest.RequestDeduplicator(spark, root)
    original = make_request(time=0.0)
    other_page = make_request(time=0.0, results=[entry("x"), None])
    deliver(
        job,
        MAX_DELAY,
        original,
        original,
        other_page,
        make_request(time=float(MAX_DELAY)),
    )
    deliver(
        job,
        MAX_DELAY,
        original | {"folder": "current"},
        make_request("just in time", time=0.0),
    )
    n_state_rows = deliver(
        job, 9 * MAX_DELAY, original, make_request(time=9.0 * MAX_DELAY)
    )

    assert tuples(job.result(), "req_time", "user_id") == [
        (0, "just in time"),
        (0, "u"),
        (0, "u"),
        (MAX_DELAY, "u"),
        (9 * MAX_DELAY, "u"),
    ]
    assert tuples(job.untimely(), "req_time") == [(0,)]
    assert n_state_rows == 1
    assert deliver(job, 20 * MAX_DELAY, heartbeat()) == 1 and job.result().count() == 5


def test_late_history_retracts_pair_alert_but_preserves_crowded_at(
    spark, root, deliver
):
    job = pairs.PairAlerts(spark, root, SMALL_SETTINGS)

    def make_clicks(user_ids: str, time: float = 1100.0) -> list[dict]:
        return [make_request(user, url=None, time=time) for user in user_ids]

    deliver(job, 2000, *make_clicks("aab"))
    deliver(job, 3000, *make_clicks("bc"))
    assert tuples(job.result(), "n_users", "cur_clicks", "crowded_at") == [
        (3, 5, at(3000))
    ]
    delete_last_commit(root)
    deliver(job, 4000, *make_clicks("hhhh", time=5.0))
    assert job.result().isEmpty()
    deliver(job, 5000, *make_clicks("d"))
    assert tuples(job.result(), "n_users", "cur_clicks", "crowded_at") == [
        (4, 6, at(3000))
    ]


def test_user_stats_are_idempotent_on_batch_replay(spark, root, deliver):
    job = users.RunningUserStats(spark, root, "10")
    deliver(
        job,
        2000,
        make_request("a", "x", time=1500.0),
        make_request("b", "x", ip=None, js_events=None),
    )
    delete_last_commit(root)
    deliver(
        job,
        3000,
        make_request("a", "x", rss="0"),
        make_request("a", "y", ip="B", page_limit="5"),
    )
    assert tuples(job.result()) == [
        ("a", 3, 3, 1, 1, 2, 2, 1, 1500.0, "x"),
        ("b", 1, 0, 0, 0, 1, 0, 1, 1100.0, "x"),
    ]


def test_batch_rewrites_only_affected_user_partitions(spark, root, deliver):
    job, seen_users = users.RunningUserStats(spark, root, "10"), ""
    for batch_index, active_users in enumerate(["ab", "bcefghijkl", "d", "a"]):
        deliver(
            job,
            2000 + batch_index,
            *(make_request(user, f"query {batch_index}") for user in active_users),
        )
        seen_users += active_users
        expected = [
            (user, seen_users.count(user), seen_users.count(user), 1, 1)
            for user in sorted(set(seen_users))
        ]
        count_cols = "n_requests", "n_queries", "n_ips", "n_uas"
        assert tuples(job.result(), "user_id", *count_cols) == expected
        latest_commit_dir = max(Path(root).glob("tables/[0-9]*"))
        assert len(list(latest_commit_dir.glob("users/bucket=*"))) <= len(active_users)


def test_user_stats_retain_at_most_two_versions_after_fifty_batches(
    spark, root, tmp_path
):
    job = users.RunningUserStats(spark, root, "10")
    landing_dir = str(tmp_path / "landing")
    requests_df = log(spark, (make_request(f"u{i % 3}", f"q{i}") for i in range(50)))
    requests_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(landing_dir)
    (query,) = job.catch_up(feed.read_table_stream(spark, landing_dir, batch_bytes=1))

    assert query.lastProgress.batchId == 49
    assert tuples(job.result(), "user_id", "n_queries") == [
        ("u0", 17),
        ("u1", 17),
        ("u2", 16),
    ]
    stored_df = spark.read.parquet(f"{root}/tables", recursiveFileLookup=True)
    assert stored_df.count() <= 2 * 3 and len(job.tables.changes()) <= 4


def test_long_running_session_keeps_queries_outside_state_store(spark, root, deliver):
    job = users.UserSessions(spark, root, gap=2 * MAX_DELAY)
    state_row_counts = []
    for step in range(1, 5):
        time = 2.0 * MAX_DELAY * step
        rows = (
            make_request(query=f"q{i}", time=time)
            for i in range(9 * step, 9 * step + 10)
        )
        state_row_counts.append(deliver(job, time, *rows))
        if step == 3:
            delete_last_commit(root)
    assert (
        job.result().isEmpty()
        and state_row_counts[1] == state_row_counts[2] == state_row_counts[3]
    )

    deliver(job, 99 * MAX_DELAY, heartbeat())
    assert tuples(job.result(), "n_requests", "n_queries") == [(40, 37)]
    assert job.tables.newest("open_queries", "user_id string").isEmpty()


def test_counts_on_time_requests_before_unix_epoch(spark, root, deliver):
    job = alerts.IpRateAlerts(spark, root, max_requests=1, width=77, slide=77)
    deliver(job, -1e9, make_request(time=-1e9), make_request(time=-1e9 - 0.5))
    deliver(job, 0, heartbeat())
    assert tuples(job.result(), "window_start", "n_requests") == [
        (-(10**9) // 77 * 77, 2)
    ]


def test_out_of_order_request_merges_two_sessions(spark, root, deliver):
    job = users.UserSessions(spark, root)
    initial_requests = [
        make_request(query="x", time=0.0),
        make_request(query="x", time=3600.0),
    ]
    deliver(job, 6000, *initial_requests, make_request(time=5400.001))
    deliver(job, 1800 + MAX_DELAY, heartbeat())
    assert job.result().isEmpty()

    deliver(
        job,
        1800 + MAX_DELAY,
        make_request(query="y", time=1800.0),
        make_request("late", time=1799.0),
    )
    n_state_rows = deliver(job, 5400 + MAX_DELAY + 1, heartbeat())
    assert tuples(job.result()) == [("u", 0.0, 3600.0, 3, 2, 3, 3)]
    assert deliver(job, 9 * MAX_DELAY, heartbeat()) == 1 < n_state_rows
    assert tuples(job.result(), "start_time") == [(0.0,), (5400.001,)]


@pytest.mark.parametrize(
    ("make_job", "touched"),
    # A batch updates the state rows of its six requests, or up to eight open sessions for each of five users.
    [
        (partial(pairs.PairAlerts, settings=SMALL_SETTINGS), 6),
        (users.UserSessions, 5 * 8),
    ],
    ids=["pair alerts", "sessions"],
)
def test_incremental_run_with_restart_matches_single_batch(
    spark, tmp_path, make_job, touched
):
    rng = random.Random(0)
    landing_dir = str(tmp_path / "landing")
    incremental_job, single_batch_job = (
        make_job(spark, str(tmp_path / name)) for name in ("stepwise", "at once")
    )
    progress = []
    for hour in range(1, 23):
        times = [3600.0 * hour - rng.randrange(3000) for _ in range(6)]
        rows = [
            make_request(f"u{rng.randrange(5)}", f"q{hour // 3}", time=time)
            for time in times
        ]
        arrival_time, rows = (
            (3600 * hour, rows) if hour < 22 else (10**6, [heartbeat()])
        )
        batch_df = log(spark, (row | {"arrived": at(arrival_time)} for row in rows))
        batch_df.coalesce(1).write.parquet(landing_dir, mode="append")
        if hour % 11 == 0:
            (query,) = incremental_job.catch_up(
                feed.read_table_stream(spark, landing_dir, batch_bytes=1)
            )
            progress += query.recentProgress
    single_batch_job.catch_up(feed.read_table_stream(spark, landing_dir))

    assert tuples(incremental_job.result()) == tuples(single_batch_job.result()) != []
    assert (
        len(progress) >= 22 and max(batch.numInputRows for batch in progress) <= 2 * 6
    )
    state_operators = [
        operator for batch in progress for operator in batch.stateOperators
    ]
    assert max(operator.numRowsUpdated for operator in state_operators) <= touched


def test_surge_alert_is_emitted_after_hourly_window_closes(spark, root, deliver):
    history_df = make_df(
        spark, "query_text string, hist_requests bigint", [("usual", 1000)]
    )
    job = alerts.QuerySurgeAlerts(spark, root, history_df, CUTOFF, min_requests=2)
    window_end_requests = [
        make_request(query=query, time=7199.5) for query in ("usual", "sudden")
    ]
    deliver(job, 7199.5 + MAX_DELAY, *window_end_requests * 2, heartbeat())
    assert job.result().isEmpty()

    deliver(job, 7199.5 + MAX_DELAY, *window_end_requests)
    assert deliver(job, 9 * MAX_DELAY, heartbeat()) == 1
    assert tuples(job.result()) == [("sudden", 3600, 3, 0, 1008.0)]


def test_ip_sliding_windows_count_distinct_values_across_batches(spark, root, deliver):
    job = alerts.IpRateAlerts(spark, root, max_requests=2)
    deliver(
        job,
        1000,
        make_request("a", "a", time=300.0),
        make_request("b", "a", time=599.9),
    )
    delete_last_commit(root)
    deliver(
        job,
        2000,
        make_request("a", "c", time=600.0),
        *[make_request(time=300.0, ip=None)] * 3,
    )
    deliver(job, 9 * MAX_DELAY, heartbeat())
    assert tuples(job.result()) == [("A", 300, 3, 2, 2)]


@pytest.mark.parametrize("deliveries", [1, 4])
def test_replayed_watchlist_hits_are_independent_of_batch_count(
    spark, root, deliveries
):
    groups = [("q", None, "a"), ("other", "x", "a")]
    groups = make_df(spark, "query_text string, url string, user_id string", groups)
    requests_df = log(
        spark,
        (make_request(user, arrived=at(hour)) for user in "ab" for hour in range(3)),
    )
    job = alerts.WatchlistHits(spark, root, groups)
    expected = [("other", "x", 0, 3, 1, 0), ("q", None, 0, 3, 1, 3)]
    assert tuples(replay.replay_requests(job, requests_df, deliveries)) == expected
    with pytest.raises(ValueError, match="has run before"):
        replay.replay_requests(job, requests_df)


def test_user_stats_use_hash_aggregation_without_sort(spark, root, tmp_path, capsys):
    job = users.RunningUserStats(spark, root, "10")
    landing_dir = str(tmp_path / "landing")
    for batch in ({"m": 1500.0, "b": 1500.0}, {"z": 1200.0, "c": 1500.0}):
        requests_df = log(
            spark,
            [make_request(query=query, time=time) for query, time in batch.items()],
        )
        requests_df.write.parquet(landing_dir, mode="append")
        job.catch_up(feed.read_table_stream(spark, landing_dir))[0].explain()
        assert tuples(job.result(), "last_time", "last_query") == [(1500.0, "m")]
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and "Sort" not in plans
