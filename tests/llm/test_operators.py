"""Every corpus operator against a plain version in Python, on small texts made up for the test.

The rows hold null and empty texts, a null id, repeated rows, a long text, and a
column whose name clashes with the operators' own.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from benefitlens.llm import (decontamination, html_text, katz, line_dedup, mixing, ngram_join, quality_rules, sharding,
                             substring_dedup, token_store)
from benefitlens.llm.common import tokenizer_path, word_count

SCHEMA = "doc_id long, text string, source string, mix string, shard string"
VOCABULARY = [a + b for a in ("the", "of", "ka", "lo", "mi", "É", "to") for b in ("", "ra", "ne,", "su", "di.")]


def texts() -> list[tuple]:
    pick = random.Random(7)
    say = lambda n: " ".join(pick.choice(VOCABULARY) for _ in range(n))
    shared, long = say(40), say(3000)
    rows = [(i, say(pick.randint(1, 80)), f"s{i % 3}") for i in range(30)]
    rows += [(30, shared + " " + say(30), "s0"), (31, say(9) + "\n" + shared, None), (32, long, "s1"),
             (33, long + " end", "s1"), (34, long[:-3].upper(), "s2"), (35, None, "s2"), (36, "", None), (37, " \t\n", "s0")]
    rows += [(38, rows[5][1], "s0"), rows[7], rows[7]]
    return [(*row, "x", "y") for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts() + [(None, "a text without an id", "s0", "x", "y")], SCHEMA).coalesce(3)


def words(text):
    return (text or "").encode().split()


def test_removed_passages_equal_brute_force(docs):
    rows = [(r[0], words(r[1])) for r in texts()]
    owner: dict = {}
    for i, w in sorted(rows, key=lambda r: r[0]):
        for k in range(len(w) - 12):
            owner.setdefault(tuple(w[k:k + 13]), i)
    expected = []
    for i, w in rows:
        gone = {k + j for k in range(len(w) - 12) if owner[tuple(w[k:k + 13])] < i for j in range(13)}
        expected.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    got = substring_dedup.remove_repeats(docs).where("doc_id IS NOT NULL")
    assert sorted(expected) == sorted(tuple(r) for r in got.drop("removed").collect())


def test_removed_passages_of_a_text_hashed_in_parts(spark):
    own = [f"{i:x}" for i in range(300_000)]
    early, late, seam = ([f"{name}{i}" for i in range(20)] for name in ("early", "late", "seam"))
    own[1000:1020], own[131_065:131_085], own[290_000:290_020] = early, seam, late
    rows = [(1, " ".join(early + ["between"] + late + ["and"] + seam)), (2, " ".join(own))]
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].n_removed == 0 and got[2].n_removed == 60
    assert [tuple(r) for r in got[2].removed] == [(1000, 1020), (131_065, 131_085), (290_000, 290_020)]
    assert got[2].kept_text.split() == own[:1000] + own[1020:131_065] + own[131_085:290_000] + own[290_020:]


def test_near_duplicate_classes_equal_brute_force(docs):
    sets = {}
    for r in texts():
        w = [x.lower() for x in words(r[1])]
        sets[r[0]] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(s), smallest[i]) for i, s in sets.items()}


def test_shingles_of_a_text_hashed_in_parts():
    own = [b"%x" % i for i in range(300_000)]
    assert len(ngram_join.shingles(own)) == len({tuple(own[i:i + 5]) for i in range(len(own) - 4)})


def test_benchmark_hits_and_removal(spark, docs):
    rows = texts()
    item = " ".join(rows[32][1].split()[100:115]).upper()
    short = "rare words"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    extra = spark.createDataFrame([(99, "keep this: Rare, words! and that", None, None, None)], SCHEMA)
    marked = decontamination.mark(docs.union(extra), benchmark)
    got = {r.doc_id: (r.overlap.n_hit, sorted(r.overlap["items"]), r.cleaned) for r in marked.withColumn(
        "cleaned", decontamination.without_spans(F.col("text"), F.col("overlap.spans"))).collect()}
    assert {i for i, g in got.items() if g[0]} == {32, 33, 34, 99}
    assert got[32][:2] == (15, ["1"]) and got[99] == (2, ["2"], "keep this! and that")
    assert got[5][2] == rows[5][1] and marked.count() == docs.count() + 1


def test_benchmark_item_inside_a_longer_one(spark):
    own = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(own[5:15])), (2, " ".join(own[8:11])), (3, " ".join(own[20:32])), (4, own[39])]
    docs = spark.createDataFrame([(1, " ".join(own))], "doc_id long, text string")
    marked = decontamination.mark(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = marked.withColumn("cleaned", decontamination.without_spans(F.col("text"), F.col("overlap.spans"))).first()
    assert [tuple(s) for s in got.overlap.spans] == [(5, 15), (20, 32), (39, 40)] and got.overlap.n_hit == 23
    assert got.cleaned.split() == own[:5] + own[15:20] + own[32:39]


def test_mix_reaches_targets_and_repeats(docs):
    def run():
        return mixing.mix(docs, word_count(F.col("text")), F.col("source"), F.struct("doc_id", "text"), F.col("place") % 3 + 1)
    first = sorted(map(str, run().select("doc_id", "mix").collect()))
    assert first == sorted(map(str, run().select("doc_id", "mix").collect())) and len(first) == docs.count()
    for r in run().groupBy("source").agg(F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"),
                                         F.max("mix.target").alias("target"), F.max("mix.copies").alias("most"),
                                         F.max("mix.size").alias("largest")).collect():
        assert r.most <= 3 and abs(r.taken - r.target) <= r.largest


def test_shards_keep_groups_and_number_rows(docs):
    dealt = sharding.shard_documents(docs, 4, F.coalesce(F.octet_length("text"), F.lit(0)) + 8, F.col("text"),
                                     "place", "slot").collect()
    assert len(dealt) == docs.count()
    by_text, slots = {}, {}
    for r in dealt:
        assert by_text.setdefault(r.text, r.place) == r.place
        slots.setdefault(r.place, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [[random.Random(3).randint(1, 10**6)] for _ in range(50)] + [[k] for k in range(1, 400)]
    totals = [0] * 4
    for (size,), (shard,) in zip(sizes, sharding.difference(sizes, 4)):
        totals[shard] += size
    assert max(totals) - min(totals) <= 10**6


def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    token_store.write_tokens(docs, f"{scratch}/ids", path, 1)
    got = sorted(token_store.read_tokens(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    encode = Tokenizer.from_file(path).encode
    expected = sorted((r.doc_id or -1, encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect())
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    ends = np.sort(np.random.default_rng(1).integers(0, 9000, 700))
    coded = token_store.EliasFano(700, 9000, *token_store.EliasFano.encode(ends, 9000))
    assert [coded.select(i) for i in range(700)] == ends.tolist() == coded.values().tolist()


def test_model_probabilities(docs):
    rows = {r.doc_id: r for r in katz.score(docs).collect()}
    assert len(rows) == len({r.doc_id for r in docs.collect()})
    assert rows[35].n_tokens == 1 and rows[32].n_tokens == 3001
    assert all(r.score < 0 and r.base_score < 0 for r in rows.values())
    assert sum(r.n_tokens for i, r in rows.items() if not r.held_out) == rows[35].train_tokens


def test_quality_measures(docs):
    got = {r.doc_id: r for r in quality_rules.with_measures(docs).select("doc_id", "text", "measures.*",
           quality_rules.passes(F.col("measures")).alias("kept")).collect()}
    for r in got.values():
        w = [x for x in re.split(r"[ \t-\r]+", r.text or "") if x]
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        again = {i + j for i, x in enumerate(windows) if windows.count(x) > 1 for j in range(8)} if len(w) < 200 else set()
        assert (r.n_words, r.word_chars) == (len(w), sum(map(len, w)))
        assert len(w) >= 200 or r.n_repeat_words == len(again)
    assert not got[35].kept and not got[36].kept and got[30].kept


def test_page_text():
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Menu</a></nav><div class='side-bar ad'>Buy.</div>"
            "<article><h1>Head&amp;line</h1><p>One  two,<br>three.<p>Four <b>five</b>.</article>"
            "<div id=comments><p>First! I like it, really.</p></div><footer>&copy; us</footer></body></html>")
    assert html_text.main_text(page) == "Head&line\n\nOne two, three.\n\nFour five."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<!-- cut") == ""


def test_page_text_keeps_all_parts_of_the_article():
    long = "A long part, with much text. " * 30
    body = f"<h1>Head</h1><p>An introduction.</p><section><h2>One</h2><p>{long}</p></section><section><h2>Two</h2><p>Short.</p></section>"
    whole = f"Head\n\nAn introduction.\n\nOne\n\n{long.strip()}\n\nTwo\n\nShort."
    menu = "<div><a href=/a>Home</a> <a href=/b>News, and more</a></div>"
    for tag in ("article", "main", "div"):
        assert html_text.main_text(f"<body>{menu}<{tag}>{body}</{tag}><footer>Us.</footer></body>") == whole
    assert html_text.main_text(f"<body><div>Buy this.</div><article><h1>Head</h1><div><p>{long}</p></div></article>") == (
        f"Head\n\n{long.strip()}")
    assert html_text.main_text(f"<div>Before it, this.<div><p>{long}</p></div></div>") == f"Before it, this.\n\n{long.strip()}"


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert substring_dedup.remove_repeats(none).count() == 0
    assert sharding.shard_documents(none, 3, F.lit(1), F.col("text"), "place").count() == 0
    assert katz.score(none).count() == 0
    assert ngram_join.near_duplicates(none).count() == 0
    assert mixing.mix(none, word_count(F.col("text")), F.col("source"), F.col("text"), F.lit(1)).count() == 0


def test_repeated_lines_equal_brute_force(spark):
    run = "\n".join(f"made-up line {i}" for i in range(40))
    rows = [(1, "first\n" + run), (2, "moved\nby two\n" + run + "\nlast"), (3, None), (4, "one\ntwo"), (None, run),
            (2, "another text of this id\n" * 3), (5, run + "\n" + run), (5, run + "\n" + run), (6, ""), (7, "\n\n\n")]
    rows += [(8, "own 1\nshared a\nshared b\nown 2"), (9, "own 3\nshared a\nshared b\nown 4\none\ntwo"), (10, "a\na\na"),
             (11, "shared a\nb"), (12, "c\n\n\nd"), (13, "e\n\n \n\nf\n\n\ng"), (14, "h\n\n\nshared a\n\nb\n"),
             (15, "shared a\n\nb\n\n\nd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    seen, expected = {}, set()
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1] != rows[1][1])):
        lines, gone = (text or "").split("\n"), set()
        worded = [k for k, x in enumerate(lines) if x.strip()]
        for at, upto in zip(worded, worded[1:]):
            place = seen.setdefault(tuple(lines[at:upto + 1]), (i, text, at, upto))
            if place[:2] != (i, text) or place[2] != at and place[3] != at:
                gone |= set(range(at, upto + 1))
        expected.add((i, len(lines) if text else 0, len(gone), "\n".join(x for k, x in enumerate(lines) if k not in gone)))
    got = [tuple(r) for r in line_dedup.remove_repeated_lines(docs).collect()]
    assert set(got) == expected and len(got) == len(rows)
    assert next(r for r in got if r[0] == 1)[2] == 0 and sum(r[2] for r in got) > 100
    assert {r[0]: r[3] for r in got if r[0] in (9, 10)} == {9: "own 3\nown 4", 10: "a\na\na"}
    assert {r[0]: r[3] for r in got if r[0] in (7, 12, 13, 15)} == {
        7: "\n\n\n", 12: "c\n\n\nd", 13: rows[-3][1], 15: "\n\nd"}
