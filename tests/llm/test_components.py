"""Connected components against a plain union of sets."""

import random

from vitalpanel.llm.components import connected_components


def components_of(edges):
    whole = {}
    for a, b in edges:
        joined = whole.get(a, {a}) | whole.get(b, {b})
        whole.update(dict.fromkeys(joined, joined))
    return {node: min(nodes) for node, nodes in whole.items()}


def found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({row.node for row in rows})
    return {row.node: row.component for row in rows}


def test_components_equal_plain_union(spark):
    draw = random.Random(5)
    path = [(i, i + 1) for i in range(1000, 1040)]
    edges = [(draw.randrange(200), draw.randrange(200)) for _ in range(150)] + path + path[:3]
    edges = [(a, b) for a, b in edges if a != b]
    assert found(spark, edges) == components_of(edges)


def test_no_edges_and_stars(spark):
    assert found(spark, []) == {} == found(spark, [(4, 4)])
    assert found(spark, [(1, 2), (3, 1)]) == {1: 1, 2: 1, 3: 1}
