"""Tests comparing graph algorithms with reference implementations on long chains, long cycles and a hub."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallylake.operators import graphs
from tallylake.operators.graphs import (
    connected_components,
    hop_counts,
    components_by_shared_tags,
    page_rank,
    strongly_connected_components,
)
from tallylake.runtime.actions import create_local_df
from tests.support import assert_rows


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    rng = random.Random(5)
    chain = list(pairwise(range(200)))
    cycle = list(pairwise([*range(200, 300), 200]))
    chained_cycles = [
        *pairwise(range(300, 330)),
        *((node + 2, node) for node in range(300, 330, 3)),
    ]
    hub = [(400, node) for node in range(401, 700)] + [
        (node, 400) for node in range(401, 450)
    ]
    random_edges = [
        (rng.randrange(700, 800), rng.randrange(700, 800)) for _ in range(150)
    ]
    node_ids = [0, *rng.sample(range(1, 800), 799)]
    all_edges = {
        *chain,
        *cycle,
        *chained_cycles,
        *hub,
        *random_edges,
        (199, 250),
        (20, 60),
        (299, 300),
    }
    return [
        (node_ids[source], node_ids[target])
        for source, target in sorted(all_edges)
        if source != target
    ]


def _make_edges_df(spark, edges):
    return create_local_df(spark, edges, "src bigint, dst bigint")


def _shortest_path_lengths(edges, start_nodes) -> dict[int, dict[int, int]]:
    """Return the hop count from each start node to every reachable node, using breadth-first search."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    path_lengths = {}
    for start in start_nodes:
        hops, queue = {start: 0}, [start]
        for node in queue:
            for target in adjacency[node] - hops.keys():
                hops[target] = hops[node] + 1
                queue.append(target)
        path_lengths[start] = hops
    return path_lengths


def _nodes(edges) -> set[int]:
    return {node for edge in edges for node in edge}


def _group_by_label(labels_df) -> set[frozenset]:
    members = defaultdict(list)
    for row in labels_df.collect():
        members[row.component].append(row.id)
    assert sum(map(len, members.values())) == len(set().union(*members.values()))
    return {
        frozenset(component) for component in members.values() if len(component) > 1
    }


def test_connected_components(spark, edges):
    reachable = _shortest_path_lengths(
        [*edges, *(edge[::-1] for edge in edges)], _nodes(edges)
    )
    assert _group_by_label(connected_components(_make_edges_df(spark, edges))) == set(
        map(frozenset, reachable.values())
    )


def _find_cyclic_components(edges) -> set[frozenset]:
    reachable = _shortest_path_lengths(edges, _nodes(edges))
    components = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    return {component for component in components if len(component) > 1}


def test_strongly_connected_components(spark, edges):
    assert _group_by_label(
        strongly_connected_components(_make_edges_df(spark, edges))
    ) == _find_cyclic_components(edges)


def test_strongly_connected_components_when_no_subgraph_fits_in_one_task(spark):
    node_ids = random.Random(2).sample(range(24), 24)
    chained_cycles = [
        *pairwise(node_ids),
        *((node_ids[node + 2], node_ids[node]) for node in range(0, 24, 3)),
    ]
    assert _group_by_label(
        strongly_connected_components(
            _make_edges_df(spark, chained_cycles), task_edges=0
        )
    ) == _find_cyclic_components(chained_cycles)


def test_hop_counts_has_no_depth_limit(spark, edges):
    expected = _shortest_path_lengths(edges, [0])[0]
    assert max(expected.values()) > 200
    assert_rows(
        hop_counts(_make_edges_df(spark, edges), spark.range(1)), expected.items()
    )


def test_hop_counts_converges_quickly_on_long_chain_with_side_branch(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=graphs.materialize)
    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    chain = [*pairwise(range(128)), (-1, 63)]
    assert_rows(
        hop_counts(_make_edges_df(spark, chain), spark.range(1)),
        [(node, node) for node in range(128)],
    )
    assert materialize_spy.call_count < 20


def test_hop_counts_converges_quickly_with_extra_incoming_edge_per_node(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=graphs.materialize)
    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    chain = [*pairwise(range(31)), *((-node, node) for node in range(1, 31))]
    assert_rows(
        hop_counts(_make_edges_df(spark, chain), spark.range(1)),
        [(node, node) for node in range(31)],
    )
    assert materialize_spy.call_count < 10


def test_shared_tags_link_ids_transitively(spark):
    tags = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
        (4, "c"),
        (4, "c"),
        *((node, "hot") for node in range(10, 500)),
    ]
    components = _group_by_label(
        components_by_shared_tags(create_local_df(spark, tags, "id bigint, tag string"))
    )
    assert components == {frozenset({1, 2, 3}), frozenset(range(10, 500))}


def test_page_rank_is_computed_per_network(spark):
    networks = {
        "a": [(0, 1, 3.0), (0, 2, 1.0), (1, 2, 5.0), (3, 0, 1.0)],
        "b": [(7, 8, 1.0), (8, 7, 9.0)],
    }
    expected = {}
    for network_edges in networks.values():
        nodes = _nodes(edge[:2] for edge in network_edges)
        out_weight = {
            node: sum(weight for source, _, weight in network_edges if source == node)
            for node in nodes
        }
        rank = dict.fromkeys(nodes, 1 / len(nodes))
        for _ in range(7):
            contributions = dict.fromkeys(
                nodes,
                sum(rank[node] for node in nodes if not out_weight[node]) / len(nodes),
            )
            for source, target, weight in network_edges:
                contributions[target] += rank[source] * weight / out_weight[source]
            rank = {
                node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
            }
        expected |= rank
    rows = [
        (name, *edge)
        for name, network_edges in networks.items()
        for edge in network_edges
    ]
    edges_df = create_local_df(
        spark, rows, "network string, src bigint, dst bigint, weight double"
    )
    assert_rows(page_rank(edges_df, steps=7), expected.items())


def test_algorithms_handle_graph_without_edges(spark):
    empty_df = _make_edges_df(spark, [])
    assert connected_components(empty_df).isEmpty()
    assert strongly_connected_components(empty_df).isEmpty()
    assert page_rank(
        empty_df.withColumns({"network": F.lit(1), "weight": F.lit(1.0)}), steps=2
    ).isEmpty()
    assert_rows(hop_counts(empty_df, spark.range(1)), [(0, 0)])
