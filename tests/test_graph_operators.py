"""Tests for chain, tree, and connected component operators against naive Python implementations."""

import random

import pytest

from belfry.operators.chains import find_cycles, resolve_chains, compute_subtree_sums
from belfry.operators.components import connected_components
from tests.support import collect_by_key, make_df, collect_rows


def make_edges_df(spark, successors: dict[int, int]):
    return make_df(spark, "node long, successor long", list(successors.items()))


def follow_successors(node: int, successors: dict[int, int]) -> list[int]:
    """Return the path from `node` to a terminal node or the first repeated node, inclusive."""
    path = [node]
    while path[-1] in successors and path[-1] not in path[:-1]:
        path.append(successors[path[-1]])
    return path


def make_successor_graph() -> dict[int, int]:
    """Build a graph with random edges, a long chain, a long cycle with a tail, and a self-loop."""
    rng = random.Random(1)
    random_edges = {node: rng.randrange(120) for node in range(100)}
    chain = {node: node + 1 for node in range(200, 450)}
    cycle_with_tail = {node: node + 1 for node in range(500, 590)} | {590: 540}
    return random_edges | chain | cycle_with_tail | {600: 600}


@pytest.mark.parametrize("stride", [2, 6])
def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark, stride):
    successors = make_successor_graph()
    paths = {node: follow_successors(node, successors) for node in successors}
    expected_ends = {
        node: (path[-1], len(path) - 1)
        for node, path in paths.items()
        if path[-1] not in successors
    }
    chains = resolve_chains(make_edges_df(spark, successors), stride)
    assert collect_by_key(chains.ends, "node", "end", "hops") == expected_ends
    assert {node for (node,) in collect_rows(chains.endless)} == set(successors) - set(
        expected_ends
    )


@pytest.mark.parametrize("length", [0, 1, 2, 3, 8, 9, 10])
def test_chain_ending_at_stride_boundary_is_not_flagged_as_cycle(spark, length):
    successors = {node: node + 1 for node in range(length)} | {-1: -1}
    chains = resolve_chains(make_edges_df(spark, successors), stride=3)
    assert collect_by_key(chains.ends, "node", "hops") == {
        node: length - node for node in range(length)
    }


def test_cycles_are_labeled_by_minimum_node_id(spark):
    successors = make_successor_graph()
    expected = {}
    for node in successors:
        path = follow_successors(node, successors)
        if path[-1] in successors:
            cycle = path[path.index(path[-1]) :]
            expected[node] = (min(cycle), node in cycle)
    nonterminating_df = make_edges_df(
        spark, {node: successors[node] for node in expected}
    )
    assert (
        collect_by_key(find_cycles(nonterminating_df), "node", "loop", "on_loop")
        == expected
    )


def test_subtree_sums_on_deep_and_wide_trees(spark):
    rng = random.Random(2)
    parents = {
        node: rng.choice([node - 1] * 9 + [0]) for node in range(1, 120) if node != 90
    }
    weights = {node: rng.randrange(5) for node in range(120)}
    expected = dict.fromkeys(weights, 0)
    for node, weight in weights.items():
        for ancestor in follow_successors(node, parents):
            expected[ancestor] += weight
    rows = [(node, parents.get(node), weight) for node, weight in weights.items()]
    nodes_df = make_df(spark, "node long, parent long, weight long", rows)
    assert (
        collect_by_key(compute_subtree_sums(nodes_df, ["weight"]), "node", "weight")
        == expected
    )


def test_connected_components_handles_paths_stars_and_duplicate_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(1000, 1100), 100)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    edges += [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(900, 930)),
    ]
    components: list[set[int]] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [other for other in components if other not in overlapping]
        components.append(set(edge).union(*overlapping))
    expected = {
        node: min(nodes) for nodes in components for node in nodes - {min(nodes)}
    }

    degenerate_edges = [*edges[:5], (7777, 7777), (None, 1)]
    labels_df = connected_components(
        make_df(spark, "a long, b long", edges + degenerate_edges)
    )
    assert collect_by_key(labels_df, "node", "component") == expected
