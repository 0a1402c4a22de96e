"""Tests that compare the graph operators with pure Python reference implementations."""

from random import Random

from tests.helpers import to_multiset, create_df, rows
from tillworks.operators.graph import find_ancestors, connected_components, find_roots


def generate_edge_case_graph():
    """Build a graph with a long chain, a hub, cycles, paths into a cycle and dangling edges."""
    rng = Random(4)
    parents = {node: node + 1 for node in range(70)} | {70: None}
    parents |= {node: 35 for node in range(100, 160)}
    parents |= {
        200: 200,
        201: 202,
        202: 203,
        203: 201,
        204: 201,
        205: 204,
        210: 999,
        211: 210,
    }
    return parents | {node: rng.randrange(300, 345) for node in range(300, 340)}


def trace_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_find_roots(spark):
    parents, expected = generate_edge_case_graph(), []
    for node in parents:
        *preceding, last = trace_path(parents, node)
        if parents[last] in parents:
            expected.append((node, "loop", None, None))
        else:
            expected.append(
                (
                    node,
                    "end" if parents[last] is None else "dangling",
                    last,
                    len(preceding),
                )
            )
    assert rows(
        find_roots(create_df(spark, "node INT, next INT", parents.items()))
    ) == to_multiset(*expected)


def test_find_ancestors(spark):
    parents = generate_edge_case_graph()
    expected = [
        (node, ancestor) for node in parents for ancestor in trace_path(parents, node)
    ]
    assert rows(
        find_ancestors(create_df(spark, "node INT, next INT", parents.items()))
    ) == to_multiset(*expected)


def test_connected_components(spark):
    rng = Random(5)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(299, leaf) for leaf in range(200, 299)],
        (500, 500),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(45)] * 2

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert rows(
        connected_components(create_df(spark, "a INT, b INT", edges))
    ) == to_multiset(*expected)
