"""Near-duplicate classes where many shingles are frequent, against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np

from benefitlens.llm import ngram_join


def _set(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_frequent_shingles_are_indexed_in_combinations(spark, monkeypatch):
    rng = random.Random(12)
    say = lambda n: [f"w{rng.randint(0, 400)}" for _ in range(n)]
    common = [say(60) for _ in range(3)]
    texts = []
    for _ in range(260):
        words = rng.choice(common)[:] + say(rng.choice([0, 8, 18, 30]))
        for _ in range(rng.choice([0, 1, 2, 3])):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    sets = [_set(t) for t in texts]
    smallest = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((smallest[i], smallest[j]))
                smallest = [low if s == high else s for s in smallest]

    counts = []
    collect = ngram_join._index
    monkeypatch.setattr(ngram_join, "_index", lambda table: counts.append(table) or collect(table))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), smallest[i]) for i, s in enumerate(sets)}
    frequent = 3 * counts[0].mean() + 20
    assert (counts[0] > frequent).sum() > 100
    assert 5 < len(set(smallest)) < 250


def test_signatures_never_differ_in_more_bits_than_the_sets():
    rng = np.random.default_rng(5)
    for size in (1, 30, 146, 3000):
        both, a, b = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (size, size // 4, size // 9))
        x, y = (ngram_join.signature(np.concatenate([both, own])) for own in (a, b))
        bits = sum(int(w).bit_count() for w in (x ^ y).view(np.uint64))
        assert bits <= len(a) + len(b) and (bits > 0 or size == 1)
