import random

import pytest

from meterwise.operators.components import connected_components


def smallest_reachable(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 1), (None, 2)],
        [(i, i + 1) for i in range(300)],
        [(0, i) for i in range(1, 200)] + [(500, 501), (501, 500), (500, 501)],
        [(random.Random(i).randrange(80), random.Random(-i).randrange(80)) for i in range(60)],
    ],
    ids=["empty", "loops and nulls", "chain", "star", "random"],
)
def test_every_node_gets_the_smallest_it_reaches(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == smallest_reachable(links)
