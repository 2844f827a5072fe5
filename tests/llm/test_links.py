"""Test connected components against a brute-force reference that merges one edge at a time."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millwright.llm.links import EDGE_SCHEMA, to_star_edges, find_connected_components
from millwright.sources.tables import create_small_dataframe
from tests.support import collect_sorted_tuples


def brute_force_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    roots = {node: node for edge in edges for node in edge}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return sorted((node, root) for node, root in roots.items() if node != root)


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15))))
def test_star_edges_preserve_connected_components(edges):
    star_edges = to_star_edges(*np.array(edges, np.int64).reshape(len(edges), 2).T)
    assert list(zip(*star_edges.to_pydict().values())) == brute_force_components(edges)


@pytest.mark.parametrize("part_links", [10, 1_000])
def test_components_are_independent_of_partition_size(spark, part_links):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [
        (2**63 - 1, -(2**63))
    ]
    assert collect_sorted_tuples(
        find_connected_components(
            create_small_dataframe(spark, edges, EDGE_SCHEMA), part_links
        )
    ) == brute_force_components(edges)
