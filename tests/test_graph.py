"""Compare the graph algorithms with brute-force results on a graph with a hub, a long chain and linked cycles."""

import random
from functools import cache

import pytest
from pyspark.sql.functions import array_join, format_string

from insightmill.operators import graph
from tests.support import assert_rows, make_df


def _build_edges() -> list[tuple[str, str]]:
    rng = random.Random(3)
    chain = [(f"c{n:02}", f"c{n - 1:02}") for n in range(1, 30)]
    hub = [(f"h{n}", "c00") for n in range(40)]
    cycle_sizes = enumerate((1, 2, 3, 9))
    cycles = [
        (f"r{cycle}_{n}", f"r{cycle}_{(n + 1) % size}")
        for cycle, size in cycle_sizes
        for n in range(size)
    ]
    bridges = [
        ("r0_0", "r1_0"),
        ("r1_1", "between"),
        ("between", "r2_0"),
        ("r3_4", "r2_1"),
        ("into", "r3_0"),
    ]
    random_edges = [
        (f"t{rng.randrange(25)}", f"t{rng.randrange(25)}") for _ in range(30)
    ]
    return [
        *chain,
        *hub,
        *cycles,
        *bridges,
        *random_edges,
        ("c20", "c03"),
        ("c20", "c03"),
    ]


EDGES = _build_edges()
NODES = sorted({"alone", *(node for edge in EDGES for node in edge)})


def shortest_distances(start: str, edges) -> dict[str, int]:
    distances, frontier = {start: 0}, {start}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.fixture
def edges(spark):
    return make_df(spark, "src string, dst string", EDGES)


def test_find_nearest_seeds(spark, edges):
    seeds = ["c29", "h3", "h1", "into", "unknown"]
    distances = {seed: shortest_distances(seed, EDGES) for seed in seeds}
    reachable = {node for hops in distances.values() for node in hops}
    expected = [
        (
            node,
            *min(
                (hops[node], seed) for seed, hops in distances.items() if node in hops
            ),
        )
        for node in reachable
    ]
    assert_rows(
        graph.find_nearest_seeds(
            make_df(spark, "node string", [(seed,) for seed in seeds * 2]), edges
        ),
        expected,
    )


def test_evaluate_topologically(spark):
    dependencies = {
        node: [dst for src, dst in EDGES if src == node] for node in NODES
    } | {"lost": ["unknown", "c01"]}

    @cache
    def evaluate(node: str, path: frozenset = frozenset()) -> str | None:
        if node in path or node not in dependencies:
            return None
        inputs = [
            evaluate(dep, path | {node}) for dep in sorted(set(dependencies[node]))
        ]
        return None if None in inputs else f"{node}({','.join(inputs)})"

    nodes = make_df(
        spark,
        "node string, own string, needs array<string>",
        [(n, n, deps) for n, deps in dependencies.items()],
    )
    result = graph.evaluate_topologically(
        nodes,
        lambda node_value, inputs: format_string(
            "%s(%s)", node_value, array_join(inputs, ",")
        ),
    )
    assert_rows(
        result,
        [
            (node, node, len(set(deps)), evaluate(node))
            for node, deps in dependencies.items()
        ],
    )


def test_find_cycles(edges):
    reachable = {node: shortest_distances(node, EDGES) for node in NODES}
    components = {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in NODES
    }
    cyclic_nodes = [
        node
        for node, component in components.items()
        if len(component) > 1 or (node, node) in EDGES
    ]
    expected = [
        (node, min(components[node]), len(components[node])) for node in cyclic_nodes
    ]
    assert_rows(graph.find_cycles(edges), expected)


def test_finds_chained_cycles_over_multiple_passes(spark):
    pairs = spark.range(12).selectExpr("2 * id AS first", "2 * id + 1 AS second")
    edges = pairs.selectExpr(
        "stack(3, first, second, second, first, second, second + 1) AS (src, dst)"
    )
    assert_rows(
        graph.find_cycles(edges), [(node, node - node % 2, 2) for node in range(24)]
    )


def test_connected_components(spark, edges):
    undirected = EDGES + [(dst, src) for src, dst in EDGES]
    components = {node: shortest_distances(node, undirected) for node in NODES}
    result = graph.connected_components(
        make_df(spark, "node string", [(node,) for node in NODES]), edges
    )
    assert_rows(
        result,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_long_chain_is_single_component(spark):
    nodes = spark.range(3000).toDF("node")
    result = graph.connected_components(
        nodes, nodes.where("node > 0").selectExpr("node AS src", "node - 1 AS dst")
    )
    assert_rows(result, [(node, 0, 3000) for node in range(3000)])
