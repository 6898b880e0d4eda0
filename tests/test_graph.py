"""Test graph components against a breadth-first search reference, including long chains."""

import random
from collections import defaultdict

import pytest

from tallybook.operators.graph import (
    connected_components,
    strongly_connected_components,
)
from tests.support import assert_same_rows, make_df

SCHEMA = "source BIGINT, target BIGINT"


def make_mixed_graph():
    rng = random.Random(5)
    sparse = [(rng.randrange(60), rng.randrange(60)) for _ in range(80)]
    cycle = [(1000 + i, 1000 + (i + 1) % 150) for i in range(150)]
    # Two-node cycles, each linked to the next by a single directed edge.
    pairs = [(2000 + i, 2001 + i) for i in range(19)]
    pairs += [(2001 + i, 2000 + i) for i in range(0, 20, 2)]
    star = [(3000 + i, -(2**63)) for i in range(100)] + [(-(2**63), 3000)]
    return [*sparse, *cycle, *pairs, *star, (1000, 2000), (2**63 - 1, 2**63 - 1)]


def reference_components(edges):
    """Map each node to the set of nodes in its strongly connected component."""
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    reachable = {}
    for node in {endpoint for edge in edges for endpoint in edge}:
        seen, frontier = {node}, {node}
        while (
            frontier := {target for source in frontier for target in successors[source]}
            - seen
        ):
            seen |= frontier
        reachable[node] = seen
    return {
        node: {other for other in seen if node in reachable[other]}
        for node, seen in reachable.items()
    }


@pytest.mark.parametrize("edges", [make_mixed_graph(), []], ids=["mixed", "empty"])
def test_connected_components(spark, edges):
    components = reference_components(
        [*edges, *((target, source) for source, target in edges)]
    )
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_same_rows(connected_components(make_df(spark, SCHEMA, edges)), expected)


@pytest.mark.parametrize("edges", [make_mixed_graph(), []], ids=["mixed", "empty"])
def test_strongly_connected_components(spark, edges):
    sccs = {
        node: scc for node, scc in reference_components(edges).items() if len(scc) > 1
    }
    expected = [(node, min(scc), len(scc)) for node, scc in sccs.items()]
    assert_same_rows(
        strongly_connected_components(make_df(spark, SCHEMA, edges)), expected
    )
