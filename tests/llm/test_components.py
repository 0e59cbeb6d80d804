import random

import pytest

from tablelift.llm.components import connected_components
from tests.llm.corpora import reference_connected_components
from tests.support import to_multiset, make_df


@pytest.mark.parametrize("links_per_task", [100, 1_000_000])
def test_assigns_min_node_id_for_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1300), 300)
    edges = [*zip(path, path[1:]), *((2999, leaf) for leaf in range(2000, 2300))]
    edges += [(rng.randrange(-50, 300), rng.randrange(300)) for _ in range(200)] * 2
    rng.shuffle(edges)
    root_by_node = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = make_df(spark, "a long, b int", [*edges, (7000, 7000), (7001, None)])
    expected = [(node, root) for node, root in root_by_node.items() if node != root]
    assert to_multiset(connected_components(edges_df, links_per_task)) == to_multiset(
        expected
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(make_df(spark, "a long, b long", [])).isEmpty()
