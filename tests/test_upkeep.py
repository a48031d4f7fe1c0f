import random

from clicksieve.functions.times import DAY
from clicksieve.plans import upkeep
from clicksieve.sources.tables import SCHEMAS
from tests.builders import CUTOFF, at, make_df, log, make_request
from tests.compare import tuples
from tests.costs import measuring


def test_late_rows_update_only_their_partition_and_count_distinct_users(
    spark, tmp_path
):
    initial_rows = [make_request("a", url=None), make_request("a", time=DAY + 1.0)]
    late_rows = [
        make_request("a", url=None, arrived=at(9000)),
        make_request("b", url=None),
        make_request("b"),
    ]
    histogram = upkeep.DailyHistogram(spark, str(tmp_path))
    batches = [("first", initial_rows), ("late", late_rows), ("late", late_rows)]
    assert [
        histogram.merge(batch_id, log(spark, rows)) for batch_id, rows in batches
    ] == [1, 1, 0]

    assert tuples(histogram.read()) == [
        (0, "q", None, 3, 2, at(9000)),
        (0, "q", "x", 1, 1, at(2000)),
        (DAY, "q", "x", 1, 1, at(2000)),
    ]
    assert [path.name for path in tmp_path.glob("*-late/bins/day=*")] == ["day=0"]


def test_watchlist_merge_is_idempotent(spark, tmp_path):
    watchlist_rows = [
        ("back", "q", None, at(1)),
        ("back", "q", None, at(2)),
        ("gone", "q", None, None),
        ("undated", "q", None, None),
        (None, "q", None, at(1)),
    ]
    members = [("q", None, user) for user in ("back", "fresh", "undated")]
    members = make_df(spark, "query_text string, url string, user_id string", members)
    watchlist_table = upkeep.WatchlistTable(spark, str(tmp_path))
    for is_first_run in (True, False):
        assert (
            watchlist_table.start(make_df(spark, SCHEMAS["watchlist"], watchlist_rows))
            == is_first_run
        )
        assert watchlist_table.merge("week1", members, 5) == is_first_run
        assert tuples(
            watchlist_table.read(), "user_id", "first_listed", "last_listed", "status"
        ) == [
            ("back", at(1), at(5), "renewed"),
            ("fresh", at(5), at(5), "new"),
            ("gone", None, None, "kept"),
            ("undated", at(5), at(5), "renewed"),
        ]


def test_compaction_rerun_overwrites_table(spark, tmp_path):
    log_df = log(spark, [make_request(), make_request(), make_request(time=-1.0)])
    for _ in range(2):
        compacted_df = upkeep.compact_log(log_df, str(tmp_path), CUTOFF)
        assert tuples(compacted_df, "day_start", "n_copies") == [(-DAY, 1), (0, 2)]


def test_compaction_shuffles_non_duplicate_requests_only_once(spark, tmp_path):
    rows = [
        make_request(ua=random.Random(seed).randbytes(2000).hex())
        for seed in range(500)
    ]
    rows.append(rows[0] | {"arrived": at(1500), "folder": "history"})
    with measuring(spark, tmp_path) as metrics:
        compacted_df = upkeep.compact_log(log(spark, rows), str(tmp_path), CUTOFF)
    assert tuples(compacted_df, "n_copies", "first_arrived") == [
        (1, at(2000))
    ] * 499 + [(2, at(1500))]
    assert metrics.shuffled() < 1.5 * sum(len(row["ua"]) for row in rows)
