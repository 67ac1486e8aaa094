"""Top-k inner products against comparing everything with everything."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from benefitlens.llm import inner_products
from benefitlens.llm.inner_products import Matches, top_products


def _expected(vectors: dict[int, list[int]], queries: list[int], k: int) -> set[tuple]:
    found = set()
    for q in queries:
        others = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(others[:k], 1)}
    return found


def _rows(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("spread", [1, 200])
def test_equals_comparing_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(inner_products, "BLOCK_BYTES", 8 * 6 * 20)
    monkeypatch.setattr(inner_products, "QUERIES_PER_GROUP", 7)
    rng = np.random.default_rng(spread)
    # Lengths that differ widely, many ties, and a copied vector.
    data = (rng.normal(size=(300, 6)) * rng.pareto(1, 300)[:, None] * spread).astype(int)
    data[50:60] = data[3]
    vectors = {i: v.tolist() for i, v in enumerate(data)}
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, vector array<long>, query_id string")
    got = _rows(top_products(df.repartition(4), F.col("vec_id") % 10 == 0, 4))
    assert got == _expected(vectors, list(range(0, 300, 10)), 4)


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (1, [3, 4]), (1, [3, 4]), (2, None), (3, [1, None]), (4, []), (5, [2, 2, 9]), (None, [7, 7])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert _rows(top_products(df, F.col("vec_id") == 0, 5)) == {(0, 1, 1, 11), (0, 2, 5, 6), (0, 3, 4, 0)}
    assert _rows(top_products(df, F.col("vec_id") == 77, 5)) == set()
    assert _rows(top_products(df.where("false"), F.col("vec_id") == 0, 5)) == set()


def test_bounds_spare_most_products(monkeypatch):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(4000, 16)) * np.geomspace(900, 1, 16)).astype(int)
    x = x[np.argsort(-np.linalg.norm(x, axis=1))]
    turn = np.linalg.svd(x.astype(float), full_matrices=False)[2].T
    matches = Matches(np.arange(20), x[:20], 3, turn)
    matches.offer(np.arange(1000), x[:1000])
    multiplied = []
    monkeypatch.setattr(np, "einsum", lambda rule, a, b: multiplied.append(len(a)) or (a * b).sum(1))
    monkeypatch.setattr(inner_products, "_multiply", lambda *_: pytest.fail("all pairs were multiplied"))
    for first in range(1000, 4000, 1000):
        matches.offer(np.arange(first, first + 1000), x[first:first + 1000])
    assert sum(multiplied) < 20 * 3000 / 10


def test_products_beyond_floating_point_stay_exact(spark):
    big = 1 << 30
    rows = [(0, [big, 1]), (1, [big, 1]), (2, [big, 2]), (3, [big, 0])]
    got = _rows(top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") == 0, 3))
    assert got == {(0, 1, 2, big * big + 2), (0, 2, 1, big * big + 1), (0, 3, 3, big * big)}
