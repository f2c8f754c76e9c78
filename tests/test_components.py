import random
from collections import defaultdict

from cohortcast.operators.components import connected_components


def brute_force_components(edges) -> set[frozenset]:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        small, large = sorted((component_by_node[a], component_by_node[b]), key=len)
        if small is not large:
            large |= small
            component_by_node |= dict.fromkeys(small, large)
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in component_by_node.values()}.values()
    }


def found(spark, edges, **options) -> set[frozenset]:
    labels = connected_components(
        spark.createDataFrame(edges, "a string, b string"), **options
    ).collect()
    assert len(labels) == len({node for edge in edges for node in edge})
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return {frozenset(nodes) for nodes in nodes_by_component.values()}


def test_matches_brute_force_on_path_star_and_random_graphs_spanning_partitions(spark):
    rng = random.Random(4)
    path_edges = [(f"c{n:05}", f"c{n + 1:05}") for n in range(3000)]
    star_edges = [("hub", f"h{n}") if n % 2 else (f"h{n}", "hub") for n in range(2000)]
    random_edges = [
        (f"t{rng.randrange(1500)}", f"t{rng.randrange(1500)}") for _ in range(900)
    ]
    edges = [
        *path_edges,
        *star_edges,
        *random_edges,
        *random_edges[:50],
        ("self", "self"),
        ("", "é"),
    ]
    assert found(spark, edges, links_per_task=500) == brute_force_components(edges)


def test_empty_graph_has_no_components(spark):
    assert found(spark, []) == set()
