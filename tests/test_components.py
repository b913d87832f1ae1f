from __future__ import annotations

import random
from itertools import pairwise

from postlens.operators.components import find_connected_components
from postlens.session import create_small_dataframe

EDGE_SCHEMA = "node bigint, parent bigint"


def test_path_and_star_graphs_resolve_to_minimum_node(spark):
    path_nodes = random.Random(3).sample(range(12), 12)
    leaves = range(100, 400)
    edges = [
        *pairwise(path_nodes),
        *((400, leaf) for leaf in leaves),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    actual = find_connected_components(
        create_small_dataframe(
            spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
        )
    ).collect()
    expected = [
        *((node, 0) for node in range(1, 12)),
        *((node, 100) for node in range(101, 401)),
        (601, 600),
    ]
    assert sorted(map(tuple, actual)) == expected


def test_empty_graph_returns_no_components(spark):
    assert (
        find_connected_components(
            create_small_dataframe(spark, [], EDGE_SCHEMA)
        ).collect()
        == []
    )
