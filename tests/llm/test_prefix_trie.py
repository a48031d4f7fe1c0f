"""Test the prefix trie against a brute-force reference. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size

from clicksieve.llm import prefix_trie
from clicksieve.llm.prefix_trie import build_trie, with_end_digests
from tests.builders import make_df
from tests.compare import tuples
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Compute the expected ``with_end_digests`` rows by enumerating all prefixes."""
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, members):
        children[node[:-1]].append(node)
    rows, leaf_counts, saved_chars = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        conv_ids, child_nodes = members[node], children[node]
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        saved_chars[node] = sum(map(saved_chars.get, child_nodes)) + (
            len(conv_ids) - 1
        ) * len(node[-1][1] if node else "")
        terminal_ids = ",".join(
            str(member)
            for member in conv_ids
            if len(conversations[member]) == len(node)
        )
        parent_id = members[node[:-1]][0] if node else None
        stats = len(conv_ids), len(child_nodes), leaf_counts[node], saved_chars[node]
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                *stats,
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(rows)


def make_trie(spark, conversations, **options):
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = make_df(spark, "conv_id long", zip(conversations))
    return build_trie(make_df(spark, TURNS_SCHEMA, rows), ids_df, **options)


def generate_conversations(
    seed: int, n: int, longest: int
) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    turns = [("user", "hi"), ("bot", "hi"), ("user", "héllo \U0001f600"), ("", "")]
    ids = rng.sample(range(-n, 9 * n), n)
    return {c: rng.choices(turns, [6, 2, 1, 1], k=rng.randint(0, longest)) for c in ids}


def test_small_trie_matches_hand_computed_result(spark):
    hello = ("user", "hello")
    joke = ("bot", "a joke")
    bye = ("bot", "bye")
    trie = make_trie(
        spark, {4: [hello, joke], 3: [hello, bye], 2: [hello, joke], 9: [hello], 7: []}
    )
    assert tuples(trie.nodes) == [
        (2, 0, None, 5, 1, 2, 21),
        (2, 1, 2, 4, 2, 2, 21),
        (2, 2, 2, 2, 0, 1, 6),
        (3, 2, 2, 1, 0, 1, 0),
    ]
    ends_df = trie.ends.select(explode("members"), "conv_id", "depth")
    assert tuples(ends_df) == [(2, 2, 2), (3, 3, 2), (4, 2, 2), (7, 2, 0), (9, 2, 1)]


@pytest.mark.parametrize(
    "partitions, shard_turns, path_turns",
    [(1, 9999, 99), (8, 60, 99), (8, 999, 2), (3, 99, 1)],
)
def test_trie_is_independent_of_partitioning(
    spark, configure, partitions, shard_turns, path_turns
):
    configure("spark.sql.shuffle.partitions", partitions)
    conversations = generate_conversations(shard_turns, 300, longest=7)
    trie = make_trie(
        spark, conversations, shard_turns=shard_turns, path_turns=path_turns
    )
    assert tuples(with_end_digests(trie)) == reference_trie(conversations)


def test_duplicate_long_conversations_are_distributed_across_bounded_shards(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    shared_turns = [("user", str(i)) for i in range(99)]
    conversations = generate_conversations(1, 900, longest=2) | {
        10_000 + n: shared_turns[: 99 - n % 2] for n in range(24)
    }
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]

    paths_df = prefix_trie._build_paths(
        make_df(spark, TURNS_SCHEMA, rows), None, path_turns=1000
    )
    shard_sizes_df = (
        prefix_trie._assign_range_shards(paths_df, 400)
        .groupBy("shard")
        .agg(F.sum(size("sizes")))
    )
    assert max(n_turns for _, n_turns in tuples(shard_sizes_df)) <= 400 + 100
    result_df = with_end_digests(make_trie(spark, conversations, shard_turns=400))
    assert tuples(result_df) == reference_trie(conversations)


@pytest.mark.parametrize("path_turns", [1000, 50_000])
def test_handles_very_long_conversations(spark, configure, path_turns):
    configure("spark.sql.shuffle.partitions", 2)
    columns = "id % 3 AS conv_id", "id div 3 AS turn", "'user' AS role"
    turns_df = spark.range(60_000).selectExpr(
        *columns, "if(id = 45002, 'other', 'ab') AS text"
    )
    nodes_df = build_trie(turns_df, path_turns=path_turns).nodes
    assert nodes_df.count() == 1 + 20_000 + 5000
    assert tuples(nodes_df.filter("depth IN (0, 15000, 15001)")) == [
        (0, 0, None, 3, 1, 2, 2 * (2 * 15_000 + 5000)),
        (0, 15_000, 0, 3, 2, 2, 2 * (2 + 5000)),
        (0, 15_001, 0, 2, 1, 1, 2 * 5000),
        (2, 15_001, 0, 1, 1, 1, 0),
    ]


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "é" * 2_000_000
    rows = [
        *[(1, 5, "a", long_text), (1, None, None, None)],
        *[(2, 0, "", ""), (2, 1, "a", long_text), (2, 1, "a", long_text)],
        *[(3, 0, "", None), (3, 1, "a", long_text[:-1] + "e")],
        *[(4, 0, "a:b", "c"), (5, 0, "a", "b:c"), (None, 0, "a", "nobody's")],
    ]
    turns_df = with_conflicting_columns(
        make_df(spark, TURNS_SCHEMA, rows), "path", "step", "shard", "depth", "sizes"
    )
    assert tuples(with_end_digests(build_trie(turns_df))) == reference_trie(
        {
            1: [("", ""), ("a", long_text)],
            2: [("", ""), ("a", long_text), ("a", long_text)],
            3: [("", ""), ("a", long_text[:-1] + "e")],
            4: [("a:b", "c")],
            5: [("a", "b:c")],
        }
    )


def test_turn_ties_are_broken_consistently_across_conversations(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "b", "y"), (2, 7, "b", "y"), (2, 7, "a", "x")]
    nodes_df = build_trie(make_df(spark, TURNS_SCHEMA, rows)).nodes
    assert tuples(nodes_df, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


def test_trie_without_turns_is_empty_or_root_only(spark):
    assert tuples(with_end_digests(make_trie(spark, {}))) == []
    empty_conversations = {8: [], 10: []}
    assert tuples(
        with_end_digests(make_trie(spark, empty_conversations))
    ) == reference_trie(empty_conversations)
