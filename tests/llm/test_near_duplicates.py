import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from clicksieve.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from clicksieve.llm.partenum import PartEnum, ShingleSets
from clicksieve.llm.set_blocks import BlockComparer
from tests.compare import tuples
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_text,
    split_words,
    with_conflicting_columns,
)


def reference_near_duplicates(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[i : i + width]) for i in starts})
    components, n_links, ratio = (
        list(range(len(shingle_sets))),
        [0] * len(shingle_sets),
        Fraction(str(threshold)),
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and overlap >= ratio * (len(a) + len(b) - overlap):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            low, high = sorted((components[i], components[j]))
            if low != high:
                components = [low if label == high else label for label in components]
    return [
        (i, len(shingle_sets[i]), label, components.count(label), n_links[i])
        for i, label in enumerate(components)
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(3)] = generate_words(rng, rng.randrange(2))
    return words


def make_corpus_with_duplicates(rng):
    popular, boilerplate, revision = (generate_words(rng, n) for n in (120, 60, 100))
    texts = [apply_random_edits(rng, popular, rng.randrange(6)) for _ in range(200)]
    texts += [generate_words(rng, rng.randrange(20)) + boilerplate for _ in range(80)]
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(80)]
    for _ in range(90):
        original = generate_words(rng, int(rng.lognormvariate(3.3, 1.2)))
        texts += [
            original,
            apply_random_edits(rng, original, 1),
            original[: len(original) * 9 // 10],
        ]
    rng.shuffle(texts)
    return [*map(" ".join, texts), None, "", " ", "Aa É", "aA\nÉ", "aa é"]


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles", "count_links"),
    [
        (4, 0.85, 1 << 16, False),
        (5, 0.8, 500, False),
        (2, 0.5, 2000, True),
        (3, 1.0, 500, True),
    ],
)
def test_matches_all_pairs_reference(
    spark, width, threshold, block_shingles, count_links
):
    texts = make_corpus_with_duplicates(random.Random(width))
    df = documents(spark, enumerate(texts))
    actual = tuples(
        cluster_near_duplicates(df, width, threshold, count_links, block_shingles)
    )
    expected = reference_near_duplicates(texts, width, threshold)
    assert actual == [row if count_links else row[:-1] for row in expected]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.97])
def test_sets_at_jaccard_threshold_share_required_signatures(threshold):
    rng = np.random.default_rng(0)
    scheme = PartEnum(threshold)
    ratio = Fraction(str(threshold))
    for union_size in [*range(34, 400), 5000]:
        hashes = rng.integers(2**64, size=union_size, dtype=np.uint64)
        hamming_distance = int(union_size * (1 - ratio))
        n_only_b = rng.choice(
            [0, hamming_distance // 2, rng.integers(hamming_distance + 1)]
        )
        a = np.sort(hashes[n_only_b:])
        b = np.sort(hashes[: union_size - (hamming_distance - n_only_b)])
        shingle_sets = ShingleSets(
            np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)])
        )
        entries = scheme.entries(shingle_sets.sizes)
        signatures, entry_ids = scheme.signatures(shingle_sets, entries)
        assert any(
            len(np.intersect1d(signatures[entry_ids == i], signatures[entry_ids == j]))
            >= max(entries.needed[i], entries.needed[j], 1)
            for i, j in combinations(range(len(entries.sets)), 2)
        )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct block pairs in each ``BlockComparer.compare`` call."""
    compare, counts = BlockComparer.compare, []

    def compare_spy(self, blocks, pairs):
        counts.append(pairs.select("block", "other").distinct().count())
        return compare(self, blocks, pairs)

    monkeypatch.setattr(BlockComparer, "compare", compare_spy)
    return counts


def pages(n_pages: int, field_counts: list[int], seed: int = 0) -> list[str]:
    """Generate pages from a 200-word template, replacing random words in each page."""
    rng, texts = random.Random(seed), []
    for page in range(n_pages):
        fields = rng.sample(range(200), rng.choice(field_counts))
        texts.append(
            " ".join(
                f"{page}:{i}" if i in fields else f"w{seed}.{i}" for i in range(200)
            )
        )
    return texts


def test_splitting_templates_preserves_components(spark, compared):
    texts = (
        pages(900, [4])
        + pages(700, [1, 3, *[4, 5, 6] * 30], seed=1)
        + pages(1, [0], seed=1)
    )
    result_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), 4, 0.85, False, 2000
    )
    expected = [row[:-1] for row in reference_near_duplicates(texts, 4, 0.85)]
    assert tuples(result_df) == expected and len(compared) == 3


def test_templated_pages_avoid_all_pairs_comparison(spark, compared):
    pair_counts = []
    for n in (8000, 16_000):
        cluster_near_duplicates(documents(spark, enumerate(pages(n, [4]))), 4, 0.85)
        pair_counts.append(sum(compared[1:]))
        compared.clear()
    assert pair_counts[1] <= 2.5 * pair_counts[0] and pair_counts[1] < 49 * 49 / 5


def test_clusters_null_and_duplicate_ids_after_shuffle(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (None, text),
        (7, f"{text} more"),
        (7, "same id"),
        (None, other_text),
        (None, other_text),
    ]
    result_df = cluster_near_duplicates(documents(spark, rows).repartition(3))
    expected = [(None, None, 2), (None, None, 2), (None, 7, 2), (7, 7, 1), (7, 7, 2)]
    assert tuples(result_df, "doc_id", "component_id", "component_size") == expected


def test_large_cluster_needs_at_most_two_comparisons_per_block(spark, compared):
    rng = random.Random(0)
    original = generate_words(rng, 128)
    texts = [
        " ".join(apply_random_edits(rng, original, 1) + [str(n)]) for n in range(10_000)
    ]
    result_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), block_shingles=200 * 128
    )
    assert set(tuples(result_df, "component_id", "component_size")) == {(0, 10_000)}
    assert sum(compared) <= 2 * 51


def test_very_long_texts_are_compared_without_truncation(spark):
    prefix = generate_text(1, 150_000)
    texts = [
        prefix,
        f"{prefix} {generate_text(2, 30_000)}",
        f"{prefix} {generate_text(3, 45_000)}",
    ]
    result_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert tuples(result_df, "doc_id", "component_id") == [(0, 0), (1, 0), (2, 2)]


def test_dedup_handles_edge_case_rows_and_conflicting_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (None, text),
        (7, f"{text} more"),
        (7, f"{text} more"),
        (9, text),
        (7, "same id"),
    ]
    rows += [(None, other_text), (None, other_text), (1, None), (2, None), (3, "")]
    df = with_conflicting_columns(documents(spark, rows), "key", "set", "row")
    assert tuples(drop_near_duplicates(df), "doc_id", "text", "key") == [
        (doc_id, expected_text, "key")
        for doc_id, expected_text in [
            (None, other_text),
            (1, None),
            (2, None),
            (3, ""),
            *sorted([(7, "same id"), (7, f"{text} more")]),
        ]
    ]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
