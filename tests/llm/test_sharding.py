"""Tests for sharding, using synthetic documents."""

import random
from collections import Counter
from itertools import accumulate, pairwise, product

import pytest
from pyspark.sql.functions import col

from clicksieve.llm import sharding
from tests.builders import make_df
from tests.compare import collect_rows, tuples
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id long, text string, source string, score double"
DIMENSIONS = ("source", "score")


def make_corpus(n: int) -> list[tuple]:
    """Build a skewed corpus where a third of the documents share the same text, source and score."""
    rng = random.Random(n)

    def random_fields() -> tuple:
        return (
            "é" * rng.randint(0, 90),
            f"site {rng.randrange(40)}",
            rng.paretovariate(1),
        )

    return [
        (i, *(random_fields() if i % 3 else ("copy", "hot", 2.0))) for i in range(n)
    ]


def assert_shards_follow_curve(rows: list[dict], n_shards: int, balance: str) -> None:
    """Assert that shards follow curve order and match a row-by-row reference assignment."""
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert all(
        prev["curve_index"] <= curr["curve_index"] for prev, curr in pairwise(rows)
    )
    weights = [row["size"] if balance == "bytes" else 1 for row in rows]
    total, shard_counts = sum(weights), Counter()
    for row, weight, running_total in zip(
        rows, weights, accumulate(weights), strict=True
    ):
        shard = (2 * running_total - weight) * n_shards // (2 * total)
        assert (row["shard"], row["slot"]) == (shard, shard_counts[shard])
        shard_counts[shard] += 1


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_and_preserves_locality(spark, n_axes, bits):
    axes = list("abcd"[:n_axes])
    cells = list(product(range(1 << bits), repeat=n_axes))
    schema = ", ".join(["cell array<long>", *(f"{axis} long" for axis in axes)])
    grid_df = make_df(spark, schema, [(cell, *cell) for cell in cells])
    indices, path = zip(
        *tuples(
            sharding.with_hilbert_index(grid_df, axes, bits), "curve_index", "cell"
        ),
        strict=True,
    )
    assert list(indices) == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(*step, strict=True)) == 1
        for step in pairwise(path)
    )
    for level in range(bits):
        cubes = [[coordinate >> level for coordinate in cell] for cell in path]
        n_cube_visits = 1 + sum(prev != curr for prev, curr in pairwise(cubes))
        assert n_cube_visits == len(cells) >> level * n_axes


@pytest.mark.parametrize("balance", ["bytes", "rows"])
def test_shards_are_balanced_and_contiguous_under_skew(spark, configure, balance):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sharded_df = sharding.assign_shards(
        make_df(spark, SCHEMA, make_corpus(1000)), DIMENSIONS, 7, balance
    )
    assert tuples(sharded_df, "doc_id", "text", *DIMENSIONS) == make_corpus(1000)
    assert_shards_follow_curve(collect_rows(sharded_df), 7, balance)
    sizes = [
        row[f"n_{balance}"]
        for row in collect_rows(sharding.describe_shards(sharded_df, DIMENSIONS))
    ]
    tolerance = 181 if balance == "bytes" else 0.99
    assert len(sizes) == 7 and all(
        abs(size - sum(sizes) / 7) <= tolerance for size in sizes
    )


def test_dimension_is_quantized_by_rank_with_nulls_first(spark):
    scores = [None, None, float("-inf"), 1.0, 1.0, 1.0, 1e300, float("nan")]
    docs_df = make_df(
        spark, SCHEMA, [(n, "", "s", score) for n, score in enumerate(scores)]
    )
    sharded_df = sharding.assign_shards(docs_df, ["score"], 2, bits=3)
    assert tuples(sharded_df, "doc_id", "curve_index") == list(
        enumerate([1, 1, 2, 4, 4, 4, 6, 7])
    )


def test_filter_on_any_dimension_prunes_partitions(spark, tmp_path, capsys):
    rows = [(n, "text", f"site {n % 32:02}", float(n // 32)) for n in range(1024)]
    docs_df = make_df(spark, SCHEMA, rows)
    sharded_df = sharding.assign_shards(docs_df, DIMENSIONS, 16, "rows")
    sharding.write_shards(sharded_df, DIMENSIONS, str(tmp_path))

    source = {"source": ("site 09", "site 12")}
    score = {"score": (25.0, 30.0)}
    for filters, n_shards in (
        (source, 4),
        (score, 4),
        (source | score, 1),
        ({"score": (-2, -1)}, 0),
    ):
        actual_df = sharding.read_shards(spark, str(tmp_path), filters)
        expected_df = docs_df
        for column, bounds in filters.items():
            expected_df = expected_df.filter(col(column).between(*bounds))
        assert tuples(actual_df, *docs_df.columns) == tuples(expected_df)
        assert actual_df.select("shard").distinct().count() == n_shards
    sharding.read_shards(spark, str(tmp_path), score).explain()
    assert "PartitionFilters: [shard" in capsys.readouterr().out


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark, capsys):
    rows = (
        [(None, None, None, None)] * 3
        + [(1, "", "a", 1.0)] * 2
        + [(2, "é" * 10**6, "b", 1.0)]
    )
    conflicting_cols = (
        "size",
        "shard",
        "run",
        "range",
        "place",
        "position",
        "value0",
        "row",
    )
    docs_df = with_conflicting_columns(make_df(spark, SCHEMA, rows), *conflicting_cols)
    sharded_df = sharding.assign_shards(docs_df, DIMENSIONS, 8)
    assert tuples(sharded_df, "doc_id", "size") == [(None, 1)] * 3 + [(1, 1)] * 2 + [
        (2, 2_000_001)
    ]
    assert set(tuples(sharded_df, *conflicting_cols[2:])) == {conflicting_cols[2:]}
    assert_shards_follow_curve(collect_rows(sharded_df), 8, "bytes")
    sharded_df.explain()
    assert (
        "Python" not in (plan := capsys.readouterr().out)
        and "SortMergeJoin" not in plan
    )


def test_empty_input_round_trips(spark, tmp_path):
    sharded_df = sharding.assign_shards(make_df(spark, SCHEMA, []), DIMENSIONS, 8)
    sharding.write_shards(sharded_df, DIMENSIONS, str(tmp_path))
    assert tuples(sharding.read_shards(spark, str(tmp_path), {})) == []


@pytest.mark.parametrize("change", [{"dimensions": []}, {"n_shards": 0}, {"bits": 32}])
def test_rejects_invalid_layouts(spark, change):
    layout = {"dimensions": DIMENSIONS, "n_shards": 8} | change
    with pytest.raises(ValueError):
        sharding.assign_shards(make_df(spark, SCHEMA, []), **layout)
