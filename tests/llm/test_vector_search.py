import numpy as np
import pytest

from clicksieve.llm import vector_search
from clicksieve.llm.vector_search import (
    build_index,
    choose_pivot_count,
    quantize_embeddings,
    search,
)
from tests.builders import make_df
from tests.compare import tuples


def table(spark, rows):
    return make_df(spark, "vec_id long, vector array<long>", rows)


def brute_force_search(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_search_on_clustered_data_is_exact_and_prunes_most_annuli(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = (
        centroids[rng.integers(30, size=3000)] + rng.normal(0, 25, (3000, 8))
    ).astype(int)
    rows = list(enumerate(points.tolist()))
    index = build_index(table(spark, rows), sample_rows=600)
    actual = tuples(search(index, table(spark, rows[::50]), k=10))
    assert actual == list(brute_force_search(rows, rows[::50], 10))

    kth_scores = np.array([score for _, rank, _, score in actual if rank == 10])
    assert (index.annuli.score_bounds(points[::50]) >= kth_scores[:, None]).mean() < 0.2


def test_handles_ties_duplicates_and_variable_length_vectors(spark):
    rng = np.random.default_rng(1)
    scales = rng.choice([1, 1, 30], size=(400, 1))
    rows = list(enumerate((rng.integers(-2, 3, (400, 4)) * scales).tolist()))
    rows += [(400 + n, [50, 50, 0, 0]) for n in range(200)]
    rows += [
        (600, []),
        (601, [0, 0, 0, 0]),
        (602, [1, 1, 1, 1, 9]),
        (603, [3]),
        (603, [3]),
    ]
    rows += [(604, [2**30 + 1, 1, 0, 0]), (605, [2**30 + 1, 2, 0, 0])]
    queries = [*rows[:600:20], *rows[600:604], *rows[605:]]
    index = build_index(table(spark, rows), n_pivots=6, n_rings=3, tile_rows=16)
    actual = tuples(search(index, table(spark, queries * 2), k=7))
    assert actual == list(brute_force_search(rows, queries, 7))


def test_drops_invalid_vectors_and_handles_fewer_than_k_rows(spark):
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0]),
        (2, None),
        (3, [1.0, None]),
        (None, [1.0, 1.0]),
    ]
    rows += [(4, [float("nan"), 0.0]), (5, [float("-inf"), 0.0])]
    vectors_df = quantize_embeddings(
        make_df(spark, "vec_id long, embedding array<float>", rows)
    )
    assert tuples(vectors_df) == [(0, [512, -1]), (1, [1024, 1024])]
    assert tuples(search(build_index(vectors_df), vectors_df)) == [
        (0, 1, 1, 523264),
        (1, 1, 0, 523264),
    ]
    assert search(build_index(table(spark, [])), vectors_df).isEmpty()
    assert search(build_index(vectors_df), table(spark, [])).isEmpty()


def test_drops_extra_columns_and_raises_on_score_overflow(spark):
    rows = [(0, [3e20, 0.0], "other"), (1, [1.0, 1.0], "other")]
    vectors_df = quantize_embeddings(
        make_df(spark, "vec_id long, embedding array<float>, vector string", rows)
    )
    assert vectors_df.dtypes == [("vec_id", "bigint"), ("vector", "array<bigint>")]
    with pytest.raises(Exception, match="do not fit 64 bits"):
        search(build_index(vectors_df), vectors_df).collect()


def test_pivot_count_scales_with_row_count_within_bounds():
    assert [choose_pivot_count(10**power) for power in (0, 5, 6, 8, 12)] == [
        64,
        64,
        125,
        1250,
        2048,
    ]


def test_more_pivots_improve_pruning_across_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_BLOCK_QUERIES", 8)
    points = np.random.default_rng(2).normal(size=(4000, 3))
    points = (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(int)
    rows = list(enumerate(points.tolist()))
    coarse, fine = (build_index(table(spark, rows), n_pivots=n) for n in (8, 128))
    actual = tuples(search(fine, table(spark, rows[::40]), k=3))
    assert actual == list(brute_force_search(rows, rows[::40], 3))

    kth_scores = np.array([[score] for _, rank, _, score in actual if rank == 3])
    coarse_scan_ratio, fine_scan_ratio = (
        (i.annuli.score_bounds(points[::40]) >= kth_scores).mean()
        for i in (coarse, fine)
    )
    assert fine_scan_ratio < coarse_scan_ratio / 4


def test_replicated_queries_are_not_broadcast(spark, monkeypatch):
    broadcast_plans = []
    original_advance = vector_search.IterationCheckpointer.advance

    def record_broadcasts(checkpointer, state):
        nodes = [state._jdf.queryExecution().executedPlan().initialPlan()]
        for node in nodes:
            nodes += [node.children().apply(n) for n in range(node.children().size())]
        broadcast_plans.extend(
            n.toString() for n in nodes if n.nodeName() == "BroadcastExchange"
        )
        return original_advance(checkpointer, state)

    monkeypatch.setattr(
        vector_search.IterationCheckpointer, "advance", record_broadcasts
    )
    rows = list(
        enumerate(np.random.default_rng(3).integers(-99, 99, (2000, 32)).tolist())
    )
    actual = tuples(
        search(build_index(table(spark, rows), n_pivots=2), table(spark, rows[:3]))
    )
    assert actual == list(brute_force_search(rows, rows[:3], 10))
    assert not [plan for plan in broadcast_plans if "FlatMapGroupsInArrow" in plan]


def test_search_is_exact_across_query_batches_and_tile_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_TASK_COMPONENTS", 100)
    rows = list(enumerate(np.random.default_rng(4).integers(-2, 3, (4000, 4)).tolist()))
    index = build_index(table(spark, rows), n_pivots=4, tile_rows=4)
    assert index.shelf_tiles > 1
    actual = tuples(search(index, table(spark, rows[::50]), k=6))
    assert actual == list(brute_force_search(rows, rows[::50], 6))
