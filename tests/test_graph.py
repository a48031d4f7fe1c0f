import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from clicksieve.operators import accounts, communities, graph
from tests.builders import make_df, log, make_request, users
from tests.compare import collect_rows, tuples


@pytest.mark.parametrize(
    "edges_at_once", [2, 10_000], ids=["in many tasks", "in one task"]
)
def test_connected_components_of_chain_star_and_pair(
    spark, configure, monkeypatch, edges_at_once
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(graph, "_EDGES_AT_ONCE", edges_at_once)
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(201, 300)),
    ]
    edges += [(400, 401), (401, 400), (500, 500)]
    components = defaultdict(list)
    for node, label in tuples(
        graph.find_connected_components(make_df(spark, "a long, b long", edges))
    ):
        components[label].append(node)
    assert sorted(components.values()) == [
        list(range(150)),
        list(range(200, 300)),
        [400, 401],
    ]


def test_bipartite_core_matches_sequential_edge_peeling(spark):
    rng = random.Random(1)
    edges = {(rng.randrange(70), int(rng.expovariate(0.12))) for _ in range(330)}
    core = set(edges)
    while True:
        left_degrees, right_degrees = (
            Counter(side) for side in zip(*core, strict=True)
        )
        edge_to_prune = next(
            (
                edge
                for edge in core
                if left_degrees[edge[0]] < 3 or right_degrees[edge[1]] < 8
            ),
            None,
        )
        if edge_to_prune is None:
            break
        core.remove(edge_to_prune)

    actual_df = graph.find_bipartite_core(
        make_df(spark, "l int, r int", edges), {"l": 3, "r": 8}
    )
    assert 30 < len(core) < len(edges) and tuples(actual_df) == sorted(core)


def test_shared_devices_link_users_transitively(spark):
    requests = [
        make_request("b", ip="1", ua=None),
        make_request("c", ip="1", ua=""),
        make_request("c", ip="2", ua="x"),
        make_request("a", ip="2", ua="x"),
        make_request("a", ip="own", ua="x"),
        make_request("other agent", ip="2", ua="y"),
        make_request("no address", ip=None),
        make_request("no address either", ip=None),
    ]
    clusters_df = accounts.cluster_users_by_device(
        log(spark, requests), users(spark, ["b", "other agent"])
    )
    assert tuples(clusters_df) == [(user, "a", 3, 3, 1) for user in "abc"]


def test_suspicion_propagates_one_ip_hop_per_step(spark):
    edges = [
        ("listed", "1"),
        ("near", "1"),
        ("near", "2"),
        ("far", "2"),
        ("apart", "3"),
    ]
    requests_df = log(spark, (make_request(user, ip=ip) for user, ip in edges * 2))
    scores_df = accounts.propagate_suspicion(
        requests_df, users(spark, ["listed"]), steps=1
    )
    expected = {"listed": 0.15 + 0.85 / 2, "near": 0.85 / 4, "far": 0, "apart": 0}
    assert dict(tuples(scores_df, "user_id", "score")) == pytest.approx(expected)


def test_label_propagation_converges_or_raises(spark):
    # Order queries by initial label so that the largest label must propagate along the whole chain.
    queries = (
        spark.range(24)
        .selectExpr("string(id) AS name")
        .orderBy(xxhash64("name"))
        .collect()
    )
    requests = [
        make_request(f"u{n:02}", queries[n + offset].name)
        for n in range(23)
        for offset in (0, 1)
    ]
    communities_df = communities.detect_user_communities(log(spark, requests))
    # The queries at both ends have a single user, and so belong to no community.
    assert set(tuples(communities_df, "community_id", "n_users", "cohesion")) == {
        ("u00", 23, 44 / 46)
    }
    with pytest.raises(RuntimeError, match="did not settle"):
        communities.detect_user_communities(log(spark, requests), max_steps=2)


def test_detects_sparse_botnets_masked_by_popular_query(spark):
    rng = random.Random(2)
    user_queries = [("hermit", "a query of their own")]
    for person in range(400):
        ranks = [int(rng.paretovariate(0.6)) for _ in range(3)]
        user_queries += [(f"person {person}", f"popular {rank}") for rank in ranks]
    for botnet in "AB":
        for bot in range(40):
            scripted_queries = [
                f"script {botnet} {i}" for i in rng.sample(range(20), 6)
            ]
            user_queries += [
                (f"{botnet} {bot}", query) for query in [*scripted_queries, "popular 1"]
            ]

    actual = collect_rows(
        communities.detect_user_communities(
            log(spark, (make_request(*pair) for pair in user_queries))
        )
    )
    assert sorted(row["user_id"] for row in actual) == sorted(
        {user for user, _ in user_queries}
    )
    botnet_sizes = Counter(
        (r["community_id"], r["user_id"][0]) for r in actual if r["crew_like"]
    )
    assert botnet_sizes == {("A 0", "A"): 40, ("B 0", "B"): 40}
