"""Test the graph algorithms against brute force on chains, cycles, hubs and random graphs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from bibliolake.analytics.citation_network import citation_communities
from bibliolake.definitions import load_definition
from bibliolake.graph import communities
from bibliolake.graph.communities import modularity_communities
from bibliolake.graph.components import connected_components
from bibliolake.graph.labels import label_groups_by_min_node
from bibliolake.graph.pagerank import pagerank
from bibliolake.graph.paths import find_nearest_origins, transitive_closure
from bibliolake.runtime.frames import create_literal_df
from bibliolake.runtime.scratch import stage_measured
from tests.support.compare import assert_rows_equal, collect_sorted_rows, run_duckdb_sql
from tests.support.scale import measure_shuffle


def make_edges_df(spark, edges):
    return create_literal_df(spark, edges, "source int, target int")


def random_edges(n_nodes: int, n_edges: int) -> list[tuple[int, int]]:
    rng = random.Random(n_edges)
    return [(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)]


def bfs_distances(start: int, edges) -> dict[int, int]:
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {target for source, target in edges if source in frontier} - set(
            distances
        )
        depth += 1
    return distances


def test_connected_components_of_long_chain_hub_and_sparse_graph(spark):
    edges = [*pairwise(range(1000, 3000)), *((5000, n) for n in range(4000, 4500))]
    edges += [*random_edges(300, 170), (7000, 7000)]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        smaller, larger = sorted((components[source], components[target]), key=len)
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert_rows_equal(connected_components(make_edges_df(spark, edges)), expected)


def test_transitive_closure_finds_shortest_paths_of_any_length(spark):
    edges = [*pairwise(range(100, 140)), (139, 120), (105, 111), *random_edges(25, 35)]
    expected = [
        (source, target, hops)
        for source in dict(edges)
        for target, hops in bfs_distances(source, edges).items()
        if hops
    ]
    assert_rows_equal(transitive_closure(make_edges_df(spark, edges)), expected)


@pytest.mark.usefixtures("as_if_large")
def test_finds_nearest_origin_and_breaks_ties_by_smallest_id(spark):
    edges = [*random_edges(60, 110), *pairwise(range(100, 112)), (111, 100)]
    origins = [3, 9, 41, 100, 999]
    nearest = {}
    for origin in origins:
        for node, hops in bfs_distances(origin, edges).items():
            nearest[node] = min(nearest.get(node, (hops, origin)), (hops, origin))
    result_df = find_nearest_origins(
        make_edges_df(spark, edges), create_literal_df(spark, zip(origins), "node int")
    )
    assert_rows_equal(result_df, [(node, *best) for node, best in nearest.items()])


@pytest.mark.parametrize("acyclic", [False, True])
def test_pagerank_matches_power_iteration(spark, acyclic):
    nodes = range(40)
    edges = {(a, b) for a, b in random_edges(30, 50) if a > b or a < b and not acyclic}
    out_degrees = Counter(source for source, _ in edges)
    scores = [1 / len(nodes)] * len(nodes)
    for _ in range(9):
        dangling_share = sum(
            scores[node] for node in nodes if not out_degrees[node]
        ) / len(nodes)
        inflows = [
            sum(scores[a] / out_degrees[a] for a, b in edges if b == node)
            for node in nodes
        ]
        scores = [
            0.15 / len(nodes) + 0.85 * (inflow + dangling_share) for inflow in inflows
        ]
    nodes_df = create_literal_df(spark, zip(nodes), "node int")
    assert_rows_equal(
        pagerank(nodes_df, make_edges_df(spark, edges), 9, 0.85), enumerate(scores)
    )


@pytest.mark.usefixtures("as_if_large")
def test_detects_loosely_connected_cliques_as_communities(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(left[-1], right[0]) for left, right in pairwise(cliques)]
    edges += [(1, 0), (100, 101), (200, 200)]
    expected = [
        (node, group[0], len(group))
        for group in [*cliques, (100, 101)]
        for node in group
    ]
    assert_rows_equal(
        label_groups_by_min_node(modularity_communities(make_edges_df(spark, edges))),
        expected,
    )


def test_detects_large_cliques_despite_small_initial_modularity_gain(spark):
    cliques = [range(start, start + 220) for start in range(0, 1100, 220)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    expected = [(node, clique[0], 220) for clique in cliques for node in clique]
    assert_rows_equal(
        label_groups_by_min_node(modularity_communities(make_edges_df(spark, edges))),
        expected,
    )


def test_recovers_planted_partition_with_mean_degree_300(spark):
    rng = random.Random(0)
    pairs = combinations(range(1200), 2)
    edges = [
        (a, b) for a, b in pairs if rng.random() < (0.8 if a % 4 == b % 4 else 1 / 15)
    ]
    result_df = label_groups_by_min_node(
        modularity_communities(make_edges_df(spark, edges))
    )
    assert_rows_equal(result_df, [(node, node % 4, 300) for node in range(1200)])


def test_communities_are_independent_of_edge_order(spark):
    edges = random_edges(60, 100)
    expected = collect_sorted_rows(
        modularity_communities(make_edges_df(spark, edges), tolerance=1)
    )
    reversed_df = make_edges_df(
        spark, [edge[::-1] for edge in reversed(edges)]
    ).repartition(3)
    assert (
        collect_sorted_rows(modularity_communities(reversed_df, tolerance=1))
        == expected
    )


@pytest.mark.usefixtures("shuffled_joins")
def test_sweep_shuffles_edge_messages_only_once(spark, monkeypatch):
    def stage_and_record_shuffle(df, **aggregates):
        if "gained" in aggregates:
            shuffled_row_counts.append(measure_shuffle(df))
        return stage_measured(df, **aggregates)

    shuffled_row_counts, n_nodes = [], 200
    edges = [
        (node, (node + step) % n_nodes)
        for node in range(n_nodes)
        for step in range(1, 9)
    ]
    monkeypatch.setattr("bibliolake.graph.edges._EDGES_PER_PARTITION", 100)
    monkeypatch.setattr(communities, "stage_measured", stage_and_record_shuffle)
    modularity_communities(make_edges_df(spark, edges), tolerance=100)
    # The first sweep sends one message per edge; all other shuffled rows are per node.
    assert shuffled_row_counts[0] <= len(edges) + 7 * n_nodes


def test_splitting_hubs_across_tasks_preserves_communities(spark, monkeypatch):
    edges_df = make_edges_df(spark, random_edges(60, 200))
    expected = collect_sorted_rows(modularity_communities(edges_df, tolerance=2))
    monkeypatch.setattr(communities, "_DEGREE_PER_TASK", 2)
    assert (
        collect_sorted_rows(modularity_communities(edges_df, tolerance=2)) == expected
    )


def test_graph_with_only_self_loops_returns_no_rows(spark):
    for algorithm in (connected_components, modularity_communities, transitive_closure):
        assert algorithm(make_edges_df(spark, [(1, 1)])).isEmpty()


def test_citation_communities_have_high_modularity(spark, small_archive):
    edges = {
        frozenset(pair)
        for pair in run_duckdb_sql(small_archive, load_definition("citations"))[1]
    }
    rows = collect_sorted_rows(citation_communities(spark, small_archive))
    labels = {work_id: community_id for work_id, community_id, _ in rows}
    sizes = Counter(labels.values())
    assert sorted(row[0] for row in rows) == sorted(set().union(*edges))
    assert all(
        labels[label] == label <= work_id and sizes[label] == n
        for work_id, label, n in rows
    )

    volumes = Counter(labels[work_id] for edge in edges for work_id in edge)
    internal_fraction = sum(
        labels[source] == labels[target] for source, target in edges
    ) / len(edges)
    assert (
        internal_fraction
        - sum((volume / 2 / len(edges)) ** 2 for volume in volumes.values())
        >= 0.55
    )
