"""Connected components against a plain walk over random links."""

from __future__ import annotations

import random

from signalgrade.operators.components import connected_components


def walk(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return out


def test_components_of_random_chains_and_hubs(spark):
    rng = random.Random(4)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(130)]
    chain = rng.sample(range(1000, 1100), 60)
    links += list(zip(chain, chain[1:])) + [(2000, n) for n in range(2001, 2080)]
    df = spark.createDataFrame(links + [(1, None), (None, None), links[0]], "a long, b long")
    want = walk([(a, b) for a, b in links if a != b])
    assert {r.node: r.component for r in connected_components(df).collect()} == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(5, 5)], "a long, b long")).count() == 0
