"""Test graph operators against reference implementations on a graph with a hub, chains, cliques and self-loops."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from sharechatter.operators import graphs
from sharechatter.plans.authors import mention_core
from sharechatter.scratch import stage
from sharechatter.sources.datasets import read_table
from tests.builders import BIG_ID, make_df
from tests.support import collect_sorted_rows

_random = Random(3)
EDGES = [
    *((_random.randrange(60), _random.randrange(60)) for _ in range(150)),
    *((follower, BIG_ID) for follower in range(40, 140)),
    *pairwise(range(200, 230)),
    *combinations(range(-7, 0), 2),
    (300, 300),
]


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        if source != target and None not in (source, target):
            adjacency[source].add(target)
            adjacency[target].add(source)
    return adjacency


def compute_core_numbers(edges):
    remaining = build_adjacency(edges)
    cores = {}
    k = 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        k = cores[node] = max(k, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    return cores


def make_edges_df(edges):
    return stage(
        graphs.symmetrize_edges(make_df("source bigint, target bigint", edges))
    ).rows


def test_core_numbers(spark):
    assert dict(
        collect_sorted_rows(graphs.core_numbers(make_edges_df(EDGES)), "node", "core")
    ) == compute_core_numbers(EDGES)


def test_core_numbers_converge_on_long_chains(spark):
    dangling_chain = pairwise([-1, *range(1_000, 2_500)])
    anchored_chain = pairwise([-2, *range(3_000, 3_100), -3])
    ladder = [
        (node, node + step)
        for node in range(4_000, 4_200)
        for step in ((1, 2) if node % 2 == 0 else (2,))
    ]
    edges = [*EDGES, *dangling_chain, *anchored_chain, *ladder]
    assert dict(
        collect_sorted_rows(graphs.core_numbers(make_edges_df(edges)), "node", "core")
    ) == compute_core_numbers(edges)


def test_later_iterations_process_only_frontier_edges_on_band_graph(spark, monkeypatch):
    band_edges = [(node, node + step) for node in range(40) for step in (1, 2)]
    edge_counts = []
    original_supported = graphs._supported
    monkeypatch.setattr(
        graphs,
        "_supported",
        lambda edges, state: edge_counts.append(edges.count)
        or original_supported(edges, state),
    )
    assert dict(
        collect_sorted_rows(
            graphs.core_numbers(make_edges_df(band_edges)), "node", "core"
        )
    ) == compute_core_numbers(band_edges)
    assert max(edge_counts) <= len(band_edges) // 2


def test_core_numbers_of_mention_graph(spark, data_dir):
    edges = collect_sorted_rows(
        read_table(spark, data_dir, "stored_posts"),
        "user_id",
        "parsed_user_mentions_id",
    )
    cores = compute_core_numbers(edges)
    expected = sorted(
        (node, len(neighbours), cores[node])
        for node, neighbours in build_adjacency(edges).items()
    )
    assert (
        collect_sorted_rows(
            mention_core(spark, data_dir), "user_id", "neighbours", "core_number"
        )
        == expected
    )


def test_connected_components(spark):
    edges = [*EDGES, *pairwise(range(1_000, 1_400))]
    adjacency, expected = build_adjacency(edges), {}
    for start_node in sorted(adjacency):
        frontier = [start_node]
        while frontier:
            if (node := frontier.pop()) not in expected:
                expected[node] = start_node
                frontier += adjacency[node]
    actual = dict(
        collect_sorted_rows(graphs.connected_components(make_edges_df(edges)))
    )
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_page_rank(spark):
    weights = Counter(EDGES)
    out_degrees = Counter(source for source, _ in EDGES)
    nodes = {node for edge in EDGES for node in edge}
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        contributions = dict.fromkeys(
            nodes, sum(ranks[node] for node in nodes - set(out_degrees)) / len(nodes)
        )
        for (source, target), weight in weights.items():
            contributions[target] += ranks[source] * weight / out_degrees[source]
        ranks = {node: 0.3 / len(nodes) + 0.7 * contributions[node] for node in nodes}
    edges_df = make_df(
        "source bigint, target bigint, weight int",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert dict(
        collect_sorted_rows(graphs.page_rank(edges_df, 6, 0.7), "node", "rank")
    ) == pytest.approx(ranks, rel=1e-9)


def test_values_propagate_one_hop_per_step(spark):
    seeds_df = make_df("node bigint, value double", [(0, 1.0), (3, 0.0)])
    propagated_df = graphs.propagate_values(
        make_edges_df(pairwise(range(8))), seeds_df, steps=2
    )
    assert collect_sorted_rows(propagated_df) == [
        (1, 0.5, 1),
        (2, 0.5, 1),
        (4, 0.0, 1),
        (5, 0.0, 2),
    ]


def test_find_tree_roots_handles_deep_chains_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 1_026)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4)]
    roots_df = graphs.find_tree_roots(
        make_df("node bigint, parent bigint", chain + cycles)
    )
    assert collect_sorted_rows(roots_df) == [
        (node, None, None) for node in range(-5, 0)
    ] + [(node, 0, node) for node, _ in chain]
