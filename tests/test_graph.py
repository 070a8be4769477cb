"""Compare the graph algorithms with brute-force results on adversarial graphs."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from relaylens.graph import numbering
from relaylens.graph.components import (
    connected_components,
    strongly_connected_components,
)
from relaylens.graph.paths import find_roots, find_nearest_sources
from relaylens.session import configured
from relaylens.social.friendships import friend_communities
from relaylens.social.influence import follow_pagerank
from relaylens.social.similarity import SimilarityCriteria, find_similar_lists
from relaylens.social.suggestions import suggest_follows
from relaylens.storage.scratch import materialize
from tests.helpers import to_multiset


def stored(spark, edges, schema="src BIGINT, dst BIGINT"):
    return materialize(spark.createDataFrame(list(edges), schema))


def follow_graph(spark, edges):
    return stored(
        spark,
        ((f"{a:03d}", f"{b:03d}") for a, b in edges),
        "follower STRING, followee STRING",
    )


def random_edges(nodes, count, seed=1):
    rng = random.Random(seed)
    return {tuple(rng.sample(nodes, 2)) for _ in range(count)}


def circle(nodes):
    return set(pairwise([*nodes, nodes[0]]))


def reachable(edges, start):
    visited, frontier = {start}, {start}
    while frontier:
        frontier = {b for a, b in edges if a in frontier} - visited
        visited |= frontier
    return visited


def test_connected_components_converge_on_long_chain(spark):
    chain = random.Random(2).sample(range(-300, 300), 600)
    edges = {
        *pairwise(chain),
        (1000, 1001),
        *((1010, leaf) for leaf in range(1002, 1010)),
    }
    expected = (
        dict.fromkeys(chain, -300)
        | {1000: 1000, 1001: 1000}
        | dict.fromkeys(range(1002, 1011), 1002)
    )
    assert dict(connected_components(stored(spark, edges)).collect()) == expected


def test_strongly_connected_components_of_chained_cycles(spark):
    cycles = [
        random.Random(4).sample(range(100, 140), 40),
        [-5, 60],
        [70, 71, 72],
        [80, 81],
        [-9, 90],
    ]
    edges = set().union(
        *map(circle, cycles),
        pairwise(nodes[0] for nodes in cycles),
        random_edges(range(40), 55),
    )
    reach = {node: reachable(edges, node) for edge in edges for node in edge}
    expected = {
        node: min(other for other in reach[node] if node in reach[other])
        for node in reach
    }
    labels = strongly_connected_components(stored(spark, edges)).collect()
    assert len(labels) == len(dict(labels))
    assert {node: dict(labels).get(node, node) for node in expected} == expected


def test_nearest_source_breaks_distance_ties_by_smallest_id(spark):
    edges = {(1, 3), (3, 4), (2, 4), (2, 3), (4, 5), (5, 1), (6, 5)}
    result_df = find_nearest_sources(
        stored(spark, edges), spark.range(1, 3).toDF("node")
    )
    assert set(to_multiset(result_df)) == {
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 1),
        (4, 1, 2),
        (5, 2, 2),
    }


def test_nearest_source_search_has_no_depth_limit(spark):
    result_df = find_nearest_sources(
        stored(spark, circle(range(20))), spark.range(1).toDF("node")
    )
    assert to_multiset(result_df) == to_multiset((node, node, 0) for node in range(20))


def test_find_roots_handles_deep_chains_missing_parents_and_cycles(spark):
    deep_chain = [(0, None), *((node, node - 1) for node in range(1, 130))]
    orphans = [(200, 999), (201, 200)]
    cyclic = [
        (300, 300),
        (301, 302),
        (302, 301),
        *((node, node - 1) for node in range(303, 500)),
    ]
    result_df = find_roots(
        spark.createDataFrame(deep_chain + orphans + cyclic, "node INT, parent INT")
    )
    assert to_multiset(result_df) == to_multiset(
        [(node, parent, 0, node, True) for node, parent in deep_chain]
        + [(200, 999, 999, 1, False), (201, 200, 999, 2, False)]
        + [(node, parent, None, None, False) for node, parent in cyclic]
    )


def test_pagerank_is_within_tolerance_for_every_node(spark):
    star = {(leaf, 0) for leaf in range(100, 300)}
    tail = set(pairwise([0, *range(60, 75)]))
    edges = (
        random_edges(range(50), 120)
        | star
        | tail
        | circle([74, 75])
        | circle(range(80, 87))
        | {(1, 80)}
    )
    nodes = sorted({node for edge in edges for node in edge})
    adj = np.zeros((len(nodes), len(nodes)))
    for follower, followee in edges:
        adj[nodes.index(followee), nodes.index(follower)] = 1
    follower_counts = adj.sum(axis=1)
    adj[:, adj.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adj / adj.sum(axis=0),
        [0.15 / len(nodes)] * len(nodes),
    )
    actual = sorted(follow_pagerank(follow_graph(spark, edges)).collect())
    assert [row.influence for row in actual] == pytest.approx(exact, rel=0.001)
    assert [row.follower_count for row in actual] == follower_counts.tolist()


def test_communities_match_planted_cliques_regardless_of_partitioning(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    friends = {pair for clique in cliques for pair in combinations(clique, 2)} | circle(
        range(0, 40, 8)
    )
    edges_df = follow_graph(spark, friends | {(b, a) for a, b in friends} | {(1, 41)})
    actual = to_multiset(friend_communities(edges_df))
    assert {
        (int(key), int(community_id), size) for key, _, community_id, size in actual
    } == {(node, clique[0], 8) for clique in cliques for node in clique}
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert to_multiset(friend_communities(edges_df.repartition(5))) == actual


def test_node_indexing_retries_with_new_seed_on_hash_collision(spark, monkeypatch):
    original_hash = numbering._hashed
    monkeypatch.setattr(
        numbering, "_hashed", lambda key, seed: original_hash(key, seed) * lit(seed)
    )
    graph = numbering.index_nodes_by_hash(
        follow_graph(spark, circle(range(5))), "follower", "followee"
    )
    assert graph.edges.select("src").distinct().count() == 5


@pytest.mark.parametrize(
    "nodes, hub_count, hub_degree",
    [(70, 3, 0), (70, 3, 6), (70, 3, 200), (400, 100, 12)],
)
def test_suggestions_are_exact_regardless_of_hub_threshold(
    spark, nodes, hub_count, hub_degree
):
    spokes = {
        (hub, other)
        for hub in range(hub_count)
        for other in range(hub_count + hub, nodes - 10, hub % 13 + 1)
    }
    edges = (
        random_edges(range(nodes), nodes * 25 // 7)
        | spokes
        | {(other, hub) for hub, other in spokes}
    )
    follows = {node: {b for a, b in edges if a == node} for node in range(nodes)}
    expected = []
    for account, followees in follows.items():
        counts = {
            key: sum(key in follows[via] for via in followees)
            for key in follows.keys() - followees - {account}
        }
        top_keys = sorted(
            (key for key in counts if counts[key]), key=lambda key: (-counts[key], key)
        )[:10]
        expected += [
            (f"{account:03d}", f"{key:03d}", counts[key], rank)
            for rank, key in enumerate(top_keys, 1)
        ]
    assert to_multiset(
        suggest_follows(follow_graph(spark, edges), hub_degree=hub_degree)
    ) == to_multiset(expected)


def similar_pairs(spark, criteria):
    """Return the actual and brute-force similar pairs for random variants of a few follow lists."""
    rng = random.Random(5)
    templates = [rng.sample(range(400), size) for size in (9, 10, 12, 15, 20, 45, 300)]
    follows = {
        f"{account:03d}": {
            str(key) for key in rng.choice(templates) if rng.random() < 0.93
        }
        | {str(rng.randrange(420)) for _ in range(rng.choice([0, 0, 1, 3]))}
        for account in range(250)
    }
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(follows.items(), 2)
        if min(len(left), len(right)) >= 10
        and len(left & right) / len(left | right) >= criteria.threshold
    ]
    follows_df = spark.createDataFrame(
        [(key, list(keys)) for key, keys in follows.items()], ["follower", "followees"]
    )
    return to_multiset(find_similar_lists(follows_df, criteria)), to_multiset(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_pairs_match_brute_force(spark, threshold):
    actual, expected = similar_pairs(spark, SimilarityCriteria(threshold))
    assert expected and actual == expected


def test_finds_similar_pairs_when_all_keys_are_high_frequency(spark):
    rng, follow_lists = random.Random(7), []
    for pair in range(4000):
        keys = [str(key) for key in rng.sample(range(50), 20)]
        follow_lists += [(f"{pair}a", keys[:18]), (f"{pair}b", keys[2:])]
    actual = to_multiset(
        find_similar_lists(
            spark.createDataFrame(follow_lists, ["follower", "followees"])
        )
    )
    assert actual >= to_multiset(
        (f"{pair}a", f"{pair}b", 16, 0.8) for pair in range(4000)
    )
