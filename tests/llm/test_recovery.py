"""Results must be the same whether tasks read a stage's original or recomputed shuffle output."""

import random

from clicksieve.llm import prefix_trie, signature_buckets, substring_dedup
from clicksieve.llm.near_duplicates import cluster_near_duplicates
from tests.builders import make_df
from tests.compare import tuples
from tests.llm.corpus import documents, generate_text
from tests.losses import with_nondeterministic_order


def make_near_duplicate_groups(spark, n_groups, n_copies, n_words):
    """Build groups of documents that differ only in their last word."""
    ids = range(n_groups * n_copies)
    rows = [(n, f"{generate_text(n // n_copies, n_words)} last{n}") for n in ids]
    return with_nondeterministic_order(documents(spark, rows), "doc_id")


def test_substring_dedup_recovers_from_shuffle_loss(spark, machine_lost_in):
    with machine_lost_in(substring_dedup, "_count_bucket"):
        cleaned_df = substring_dedup.remove_repeated_passages(
            make_near_duplicate_groups(spark, 50, 12, 40)
        )
        actual = tuples(cleaned_df, "doc_id", "text")
    assert actual == [(n, f"last{n}") for n in range(600)]


def test_near_duplicate_clustering_recovers_from_shuffle_loss(spark, machine_lost_in):
    with machine_lost_in(signature_buckets, "_sift_bucket"):
        clusters_df = cluster_near_duplicates(
            make_near_duplicate_groups(spark, 50, 12, 12), count_links=True
        )
        actual = tuples(clusters_df, "doc_id", "component_id", "n_links")
    assert actual == [(n, n - n % 12, 11) for n in range(600)]


def test_build_trie_recovers_from_shuffle_loss(spark, machine_lost_in):
    # Synthetic conversation turns.
    rng = random.Random(0)
    rows = [
        (n, turn, "user", rng.choice("abc"))
        for n in range(400)
        for turn in range(n % 6)
    ]
    turns_df = make_df(spark, "conv_id long, turn int, role string, text string", rows)
    with machine_lost_in(prefix_trie, "shard_nodes"):
        actual = tuples(
            prefix_trie.build_trie(with_nondeterministic_order(turns_df, "turn")).nodes
        )
    assert actual == tuples(prefix_trie.build_trie(turns_df).nodes)
