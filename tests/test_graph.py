"""Tests for connected components against a pure-Python set-merging reference."""

from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest

from playtally.operators import graph
from tests.support import assert_rows_equal


def create_edges_df(spark, edges):
    return spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


@pytest.mark.parametrize("rows_per_salt", [50, graph.ROWS_PER_SALT])
def test_components_match_reference_with_chain_hubs_and_duplicate_edges(
    spark, rows_per_salt
):
    rng = Random(5)
    edges = list(pairwise(rng.sample(range(40), 40)))
    edges += [(hub, node) for hub in (100, 101) for node in range(102, 160)] * 2
    edges += [rng.sample(range(200, 400), 2) for _ in range(110)]
    actual = graph.connected_components(create_edges_df(spark, edges), rows_per_salt)
    assert_rows_equal(actual, reference_connected_components(edges))


def test_no_edges(spark):
    assert_rows_equal(graph.connected_components(create_edges_df(spark, [])), [])


def test_stars_sharing_a_node_converge_in_two_iterations(spark):
    edges = [
        (centre, leaf)
        for centre in range(10)
        for leaf in (50, 100 + centre, 200 + centre)
    ]
    with patch.object(graph, "_large_star", wraps=graph._large_star) as large_star_spy:
        assert_rows_equal(
            graph.connected_components(create_edges_df(spark, edges)),
            reference_connected_components(edges),
        )
    assert large_star_spy.call_count == 2


@pytest.mark.parametrize("links", [[], [(3, 1), (9, 3), (5, 0)]])
def test_new_edges_merge_existing_components(spark, links):
    edges = [(2, 1), (4, 3), (6, 5), (8, 7)]
    merged = graph.merge_components(
        create_edges_df(spark, edges), create_edges_df(spark, links)
    )
    assert_rows_equal(merged, reference_connected_components(edges + links))
