"""Near words against the distance of all pairs."""

from __future__ import annotations

import random

from benefitlens.operators.spelling import near_words


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_no_pair_within_the_distance_is_missed(spark):
    rng = random.Random(6)
    text = lambda least, most: "".join(rng.choice("abé🙂.") for _ in range(rng.randint(least, most)))
    words = sorted({text(0, 9) for _ in range(250)} | {"x" * 5000})
    known = sorted({text(1, 9) for _ in range(250)})
    got = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n int"),
                     spark.createDataFrame([(k, "e") for k in known], "known string, ein string"))
    assert got.columns == ["known", "word", "distance", "n", "ein"]
    found = sorted((r["word"], r["known"], r["distance"]) for r in got.collect())
    assert found == sorted((w, k, _distance(w, k)) for w in words for k in known if _distance(w, k) <= 2)
    assert len(found) > 500


def test_nothing_known(spark):
    words = spark.createDataFrame([("a",)], "word string")
    assert near_words(words, spark.createDataFrame([], "known string")).count() == 0


def test_the_index_of_known_words_is_not_broadcast(spark):
    """A small table of known words has an index hundreds of times its size."""
    words = spark.createDataFrame([("abcd",)], "word string")
    pairs = near_words(words, spark.createDataFrame([("abcde",)], "known string"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key#" in plan and "HashJoin [key#" not in plan
