"""Connected components against a brute-force union-find on edges built here."""

from __future__ import annotations

import random

from benefitlens.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_matches_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 60):03d}", f"n{rnd.randint(0, 60):03d}") for _ in range(70)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(25)]  # a long chain
    edges += [("solo", "solo")]
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == _union_find(edges)
