"""Connected components against a plain union of edges."""

import random

import pytest

from callwire.llm.components import connected_components


def plain(edges):
    group = {n: n for e in edges for n in e if e[0] != e[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


RANDOM = random.Random(3)


@pytest.mark.parametrize("edges", [
    [(9, 1), (1, 7), (3, 1), (20, 11)],  # stars already
    [(i, i + 1) for i in range(40)],  # a chain
    [(5, 1), (5, 2), (6, 2), (6, 3), (3, 3), (5, 1)],  # nodes with two smaller neighbours, a loop, a repeated edge
    [(RANDOM.randrange(90), RANDOM.randrange(90)) for _ in range(60)],
    [],
])
def test_components_equal_plain_union(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == plain(edges) and len(found) == len(plain(edges))
