import random
from collections import Counter
from fractions import Fraction

import pytest

from clicksieve.llm import mixing
from tests.builders import make_df
from tests.compare import collect_rows, tuples
from tests.llm.corpus import with_conflicting_columns


def make_source_docs(spark, rows):
    """Build a documents DataFrame from ``(doc_id, source, word count)`` tuples."""
    doc_rows = [
        (doc_id, source, size and "w " * size or None) for doc_id, source, size in rows
    ]
    return make_df(spark, "doc_id long, source string, text string", doc_rows)


def make_weights(spark, **weights):
    return make_df(spark, "source string, weight double", weights.items())


def test_weights_cycle_over_sources_by_code_point_with_null_last(spark):
    df = make_source_docs(
        spark, [(0, source, 1) for source in [None, "😀", "￮", "a", "B", "", "a"]]
    )
    actual = dict(tuples(mixing.assign_cyclic_weights(df, (1, 2, 3))))
    assert actual == {"": 1, "B": 2, "a": 3, "￮": 1, "😀": 2, None: 3}


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    df = make_source_docs(
        spark, [(1, "a", 900), (2, "b", 90), (3, "c", 10), (4, "d", 0)]
    )
    plan_df = mixing.plan_mix(df, make_weights(spark, a=1, b=1, c=2, d=1))
    # Initial allocations of 200, 200, 400 and 200 cap c and d. Reallocating 485 each then caps b.
    assert dict(tuples(plan_df, "source", "target")) == {
        "a": 700,
        "b": 270,
        "c": 30,
        "d": 0,
    }
    assert tuples(plan_df.filter("source > 'a'"), "doc_id", "copies") == [
        (2, 3),
        (3, 3),
        (4, 0),
    ]


def compute_pivotal_probabilities(
    fractions: list[Fraction], sizes: list[int]
) -> Counter:
    """Return the exact outcome probabilities of sequential pivotal rounding in input order."""
    unrounded = [n for n, fraction in enumerate(fractions) if 0 < fraction < 1][:2]
    if not unrounded:
        return Counter({tuple(map(int, fractions)): Fraction(1)})
    steps = {
        n: Fraction(sign, sizes[n]) for n, sign in zip(unrounded, (1, -1), strict=False)
    }
    limits = [
        sorted((bound - fractions[n]) / step for bound in (0, 1))
        for n, step in steps.items()
    ]
    down = max(low for low, _ in limits)
    up = min(high for _, high in limits)
    outcomes = Counter()
    for delta, branch_prob in ((up, down / (down - up)), (down, up / (up - down))):
        updated = [
            fraction + delta * steps.get(n, 0) for n, fraction in enumerate(fractions)
        ]
        outcomes.update(
            {
                outcome: branch_prob * prob
                for outcome, prob in compute_pivotal_probabilities(
                    updated, sizes
                ).items()
            }
        )
    return outcomes


def test_rounding_distribution_matches_sequential_pivotal_method(spark):
    sizes, n_sources = [7, 5, 3, 2], 1500
    rows = [
        (n, f"s{source}", size)
        for source in range(n_sources)
        for n, size in enumerate(sizes)
    ]
    df = make_source_docs(spark, rows)
    plan_df = mixing.plan_mix(df, mixing.assign_cyclic_weights(df, (1,)), share=0.4)
    copies = [copies for *_, copies in tuples(plan_df, "source", "doc_id", "copies")]
    actual = Counter(
        tuple(copies[start : start + 4]) for start in range(0, len(copies), 4)
    )
    expected = compute_pivotal_probabilities([Fraction(2, 5)] * 4, sizes)
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[outcome] / n_sources - prob) < 0.04
        for outcome, prob in expected.items()
    )


def test_counts_all_words_in_very_long_text(spark):
    df = make_source_docs(spark, [(1, "a", 1_000_000), (2, "b", 10)])
    plan_df = mixing.plan_mix(df, make_weights(spark, a=1, b=1))
    assert tuples(plan_df, "size", "target") == [(10, 30), (1_000_000, 999_980)]


def test_deep_tree_meets_targets_without_bias_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (i, "hot" if i % 10 else "cold", rng.choice([2, 7, 40])) for i in range(9000)
    ]
    df = make_source_docs(spark, rows)
    weights_df = make_weights(spark, hot=3, cold=1)
    plan = collect_rows(mixing.plan_mix(df, weights_df, node_rows=64))

    for source in ("hot", "cold"):
        source_rows = [row for row in plan if row["source"] == source]
        target = source_rows[0]["target"]
        rate = source_rows[0]["target"] / source_rows[0]["source_size"]
        assert (
            abs(sum(row["copies"] * row["size"] for row in source_rows) - target) < 40
        )
        assert {row["copies"] for row in source_rows} == {int(rate), int(rate) + 1}
        for size in (2, 7, 40):
            copies = [row["copies"] for row in source_rows if row["size"] == size]
            assert sum(copies) / len(copies) == pytest.approx(rate, abs=0.05)

    copies = sorted((row["doc_id"], row["copies"]) for row in plan)
    for seed in (0, 1):
        rerun_df = mixing.plan_mix(
            df.repartition(3), weights_df, seed=seed, node_rows=64
        )
        assert (tuples(rerun_df, "doc_id", "copies") == copies) == (seed == 0)


def test_rounding_error_is_below_smallest_document_size(spark):
    rng = random.Random(1)
    df = make_source_docs(
        spark, [(i, "a", rng.choice([2, 7, 40])) for i in range(9000)]
    )
    plan = collect_rows(mixing.plan_mix(df, make_weights(spark, a=1), share=0.37))
    assert abs(sum(row["copies"] * row["size"] for row in plan) - plan[0]["target"]) < 2


def test_rounding_preserves_expected_copies_per_document(spark):
    sizes = (1, 5, 30)
    sources = [f"s{n}" for n in range(1500)]
    df = make_source_docs(
        spark, [(size, source, size) for source in sources for size in sizes]
    )
    plan_df = mixing.plan_mix(
        df, make_weights(spark, **dict.fromkeys(sources, 1)), share=1.3
    )
    means = dict(tuples(plan_df.groupBy("size").avg("copies")))
    assert means == pytest.approx(dict.fromkeys(sizes, 1.3), abs=0.04)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*[(None, None, 5)] * 4, (1, "a", 40), (2, "a", 0), (3, "unlisted", 10)]
    df = with_conflicting_columns(
        make_source_docs(spark, rows), "copies", "copy", "size", "unit"
    )
    weights_df = make_df(
        spark, "source string, weight int", [(None, 3), ("a", 4), ("absent", 9)]
    )
    plan = tuples(mixing.plan_mix(df, weights_df), "doc_id", "copies")
    assert plan == [(None, 1), (None, 1), (None, 2), (None, 2), (1, 1), (2, 0), (3, 0)]
    mixed = tuples(mixing.mix_sources(df, weights_df), "doc_id", "copies")
    assert Counter(mixed) == {(None, "copies"): 6, (1, "copies"): 1}
    assert mixing.mix_sources(make_source_docs(spark, []), weights_df).isEmpty()
