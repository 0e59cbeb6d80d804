"""Test graph operators against pure-Python traversals on random graphs with long chains."""

import random
from collections import defaultdict

import pytest

from tablelift.operators.cycles import find_cycles
from tablelift.operators.hierarchy import mark_ancestors, find_nearest_marked_ancestors
from tablelift.operators.reachability import (
    find_newly_connected_pairs,
    find_longest_paths,
    find_shortest_paths,
    transitive_closure,
)
from tests.support import to_multiset, make_df

NODES_SCHEMA = "id bigint, parent_id bigint, marked boolean"
EDGES_SCHEMA = "source bigint, target bigint"


def make_random_forest():
    rng = random.Random(1)
    nodes = {
        n: (rng.choice([None, *range(-5, 300)]), rng.random() < 0.05)
        for n in range(300)
    }
    for start_id, parent_id in ((1000, None), (2000, -1), (3000, 3299), (4000, 4299)):
        nodes.update(
            {
                n: (n - 1, n in (1010, 2200, 4100))
                for n in range(start_id, start_id + 300)
            }
        )
        nodes[start_id] = (parent_id, False)
    return nodes


def trace_ancestors(nodes, node):
    visited = {}
    while node in nodes and node not in visited:
        visited[node] = len(visited)
        node = nodes[node][0]
    return visited, node


def make_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def reference_distances(edges):
    """Return the shortest path length, at least one hop, from each node to each reachable node."""
    adjacency, distances = defaultdict(set), {}
    for source, target in edges:
        adjacency[source].add(target)
    for source in list(adjacency):
        frontier, hops = {source}, 0
        while frontier:
            hops += 1
            frontier = {
                b
                for a in frontier
                for b in adjacency[a]
                if (source, b) not in distances
            }
            distances.update({(source, target): hops for target in frontier})
    return distances


def reference_cycles(edges):
    distances = reference_distances(edges)
    components = defaultdict(set)
    for a, b in distances:
        if (b, a) in distances:
            components[a].add(b)
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_ancestor_search_ends_at_marked_node_root_missing_parent_or_cycle(spark):
    nodes, expected = make_random_forest(), []
    for node in nodes:
        path, next_node = trace_ancestors(nodes, node)
        marked_ancestors = [ancestor for ancestor in path if nodes[ancestor][1]]
        if marked_ancestors:
            expected.append(
                (node, "marked", marked_ancestors[0], path[marked_ancestors[0]])
            )
        elif next_node is None:
            expected.append((node, "root", list(path)[-1], len(path) - 1))
        else:
            expected.append(
                (node, "loop" if next_node in nodes else "missing_parent", None, None)
            )
    nodes_df = make_df(
        spark, NODES_SCHEMA, [(node, *attrs) for node, attrs in nodes.items()]
    )
    assert to_multiset(find_nearest_marked_ancestors(nodes_df)) == to_multiset(expected)


def test_marks_propagate_to_all_ancestors(spark):
    nodes = make_random_forest()
    marked_ids = {
        ancestor
        for node in nodes
        if nodes[node][1]
        for ancestor in trace_ancestors(nodes, node)[0]
    }
    nodes_df = make_df(
        spark, NODES_SCHEMA, [(node, *attrs) for node, attrs in nodes.items()]
    )
    assert to_multiset(mark_ancestors(nodes_df)) == to_multiset(
        (node, node in marked_ids) for node in nodes
    )


def test_transitive_closure_returns_minimum_hops(spark):
    edges = make_random_edges(2, 80, 110) + [(n, n + 1) for n in range(100, 170)] * 2
    expected = [
        (a, b, hops) for (a, b), hops in reference_distances(edges).items() if a != b
    ]
    assert to_multiset(
        transitive_closure(make_df(spark, EDGES_SCHEMA, edges))
    ) == to_multiset(expected)


def test_shortest_paths_are_exact_on_deep_graph_with_shortcuts(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(n, n + 3) for n in range(5, 90, 11)]
        + [(70, 30)]
    )
    expected = [
        (a, b, hops)
        for (a, b), hops in reference_distances(edges).items()
        if a in (0, 95)
    ]
    paths_df = find_shortest_paths(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "source bigint", [(0,), (95,)]),
    )
    assert to_multiset(paths_df) == to_multiset([(0, 0, 0), (95, 95, 0), *expected])


def test_transitive_closure_returns_none_when_work_limit_is_exceeded(spark):
    hub_edges = [edge for n in range(1, 100) for edge in ((-n, 0), (0, n))]
    assert (
        transitive_closure(make_df(spark, EDGES_SCHEMA, hub_edges), work_limit=9000)
        is None
    )


@pytest.mark.parametrize("paths_per_link", [0, 1000], ids=["by labels", "by closure"])
def test_both_strategies_find_same_cycles(spark, paths_per_link):
    edges = make_random_edges(5, 14, 20) + [
        (20, 21),
        (21, 20),
        (21, 22),
        (22, 23),
        (23, 22),
        (23, 23),
    ]
    cycles_df = find_cycles(
        make_df(spark, EDGES_SCHEMA, edges), paths_per_link=paths_per_link
    )
    assert to_multiset(cycles_df) == to_multiset(reference_cycles(edges))


def test_finds_large_cycle_without_materializing_all_pairs(spark):
    edges = [edge for n in range(1, 50_000) for edge in ((n, 0), (0, n))]
    cycles_df = find_cycles(make_df(spark, EDGES_SCHEMA, edges))
    assert to_multiset(
        cycles_df.groupBy("circle_id", "circle_size").count()
    ) == to_multiset([(0, 50_000, 50_000)])


@pytest.mark.parametrize("paths_per_link", [0, 1000], ids=["by searches", "by closure"])
def test_newly_connected_pairs_equal_closure_difference(spark, paths_per_link):
    upstream_edges = [(n + 1, n) for n in range(100, 110)] + [(105, 7), (3, 108)]
    edges = make_random_edges(4, 30, 36) + upstream_edges + [(100, 9)]
    new_targets = [1, 2, 100]
    before = reference_distances(edges)
    after = reference_distances(edges + [(100, target) for target in new_targets])
    expected = [
        (a, b, hops)
        for (a, b), hops in after.items()
        if a != b and (a, b) not in before
    ]
    assert expected
    new_pairs_df = find_newly_connected_pairs(
        make_df(spark, EDGES_SCHEMA, edges),
        100,
        new_targets,
        paths_per_link=paths_per_link,
    )
    assert to_multiset(new_pairs_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("more_links", "gainers"),
    [([], {1: 0}), ([(5, 1), (5, 3), (5, 1000), (6, 5), (7, 1)], {1: 0, 7: 1})],
    ids=["lone hub", "with ancestors"],
)
def test_high_degree_target_cost_is_linear_in_edges_and_output(
    spark, written_tables, more_links, gainers
):
    node_ids = range(1000, 51_000)
    edges = [edge for node in node_ids for edge in ((node, 2), (2, -node))] + more_links
    distances_from_hub = [(2, 1), (3, 1), *((-node, 2) for node in node_ids)]
    expected = [
        (a, b, hops_to_hub + hops)
        for a, hops_to_hub in gainers.items()
        for b, hops in distances_from_hub
    ]
    assert to_multiset(
        find_newly_connected_pairs(make_df(spark, EDGES_SCHEMA, edges), 1, [2, 3])
    ) == to_multiset(expected)
    assert sum(count for _, count in written_tables) < 3 * (len(edges) + len(expected))


def test_already_connected_pairs_are_excluded_with_many_sources_and_few_targets(spark):
    edges = [(node, 1) for node in range(10, 60)] + [(2, 3), (10, 3), (11, 10)]
    expected = [(1, 2, 1), (1, 3, 2), *((node, 2, 2) for node in range(10, 60))]
    expected += [(node, 3, 3) for node in range(12, 60)]
    assert to_multiset(
        find_newly_connected_pairs(
            make_df(spark, EDGES_SCHEMA, edges), 1, [2], paths_per_link=0
        )
    ) == to_multiset(expected)


def test_transitive_closure_writes_each_pair_once(spark, written_tables):
    closure_df = transitive_closure(
        make_df(spark, EDGES_SCHEMA, [(n, n + 1) for n in range(40)])
    )
    assert (
        sum(count for _, count in written_tables) == closure_df.count() == 40 * 41 // 2
    )


def test_longest_paths_ignore_shortcuts(spark):
    edges = [(n, n + step) for n in range(37) for step in (1, 2, 9) if n + step <= 37]
    assert to_multiset(
        find_longest_paths(make_df(spark, EDGES_SCHEMA, edges))
    ) == to_multiset((n, 37 - n) for n in range(37))
