"""A word bigram model with Katz backoff, trained and applied in one pass over the tokens.

A text's tokens are its words (A-Z folded to a-z) and one end. After word p the
model gives word w the probability

    d(r) * r / c(p)         if the pair was seen r > 0 times in training,
    alpha(p) * P(w)         otherwise,

where d is the Good-Turing discount of small counts, P the smoothed share of w
in all tokens, and alpha(p) what makes the probabilities after p add up to one.
A word unknown to training has the share of a word that is still to come.

Tokens are shuffled once, packed, by word; those of very frequent words, at most
``1 / HOT_SHARE`` of them, by word pair. A task then has every occurrence of its
pairs and writes four tables, partitioned by kind: sums of each document, the
pairs to back off from, what it knows of each first word, and counts of counts.
Discounts and backoff weights follow from these by joins.

Null and empty texts consist of an end. Rows with the same ``doc_id``, null
included, are scored as one document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.llm.common import materialize
from benefitlens.llm.wordhash import HashedWords, split_words

HOT_SHARE = 1 / 4096
SMOOTHING = 0.1
LARGEST_DISCOUNTED = 5
KEPT_OF_LARGE = 0.999                   # so that every first word has some weight left
END, START = np.uint64(1), np.uint64(2)
_NO_ID = np.iinfo(np.int64).min         # stands for null
_DOCS_AT_ONCE = 256
_DOCS_DEALT = 2048
_DOC, _UNSEEN, _FIRST, _COUNTS = range(4)
_VALUES = 5 + LARGEST_DISCOUNTED
_TABLES = "kind int, id long, first long, " + ", ".join(f"x{i} double" for i in range(_VALUES))


def is_held_out(doc_id: int | None) -> bool:
    """One document in ten is not learnt from."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 10 == 0


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of tokens: word, word before, document and whether to learn from it."""
    for batch in batches:
        ids = batch["doc_id"].to_pylist()
        for first in range(0, len(ids), _DOCS_AT_ONCE):
            texts = [split_words(t.as_py(), lower=True) for t in batch["text"][first:first + _DOCS_AT_ONCE]]
            own = ids[first:first + _DOCS_AT_ONCE]
            lengths = np.array([len(t) + 1 for t in texts])
            ends = np.cumsum(lengths) - 1
            words = np.full(ends[-1] + 1, END)
            inside = np.ones(len(words), bool)
            inside[ends] = False
            flat = [w for t in texts for w in t]
            words[inside] = (HashedWords(flat).windows(1) >> np.uint64(16)) | np.uint64(4) if flat else 0
            before = np.roll(words, 1)
            before[np.append(0, ends[:-1] + 1)] = START
            yield (words, before, np.repeat([_NO_ID if i is None else i for i in own], lengths),
                   np.repeat([not is_held_out(i) for i in own], lengths))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [words[learnt] for words, _, _, learnt in _tokens([batch])]
        words, counts = np.unique(np.concatenate(blocks), return_counts=True) if blocks else (np.zeros(0), np.zeros(0))
        yield pa.RecordBatch.from_pydict({"word": pa.array(words.astype(np.int64)), "n": pa.array(counts.astype(np.int64))})


def _six_bytes(numbers: np.ndarray) -> bytes:
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _from_six_bytes(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _deal(hot: np.ndarray, groups: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(first, _DOCS_DEALT) for b in batches for first in range(0, b.num_rows, _DOCS_DEALT)):
            words, before, docs, learnt = (np.concatenate(x) for x in zip(*_tokens([part])))
            group = (np.where(np.isin(words, hot), words * np.uint64(31) + before, words)
                     % np.uint64(groups)).astype(np.int32)
            order = np.lexsort((words, group))      # equal words side by side compress well
            cuts = np.append(np.flatnonzero(np.diff(group[order], prepend=-1)), len(group))
            known, place = np.unique(docs, return_inverse=True)
            parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_pydict({
                "group": pa.array([int(group[p[0]]) for p in parts], pa.int32()),
                "docs": pa.array([known[np.unique(place[p])].astype("<i8").tobytes() for p in parts], pa.binary()),
                "places": pa.array([np.unique(place[p], return_inverse=True)[1].astype("<u2").tobytes() for p in parts],
                                   pa.binary()),
                "learnt": pa.array([np.packbits(learnt[p]).tobytes() for p in parts], pa.binary()),
                "words": pa.array([_six_bytes(words[p]) for p in parts], pa.binary()),
                "before": pa.array([_six_bytes(before[p]) for p in parts], pa.binary())})
    return deal


def _rows(kind: int, ids: np.ndarray, first: np.ndarray | None = None, *values: np.ndarray) -> pa.Table:
    n = len(ids)
    columns = {"kind": pa.array(np.full(n, kind, np.int32)), "id": pa.array(ids.astype(np.int64)),
               "first": pa.array(np.zeros(n, np.int64) if first is None else first.astype(np.int64))}
    for i in range(_VALUES):
        columns[f"x{i}"] = pa.array(values[i].astype(float) if i < len(values) else np.zeros(n))
    return pa.table(columns)


def _learn_and_score(hot: np.ndarray, hot_counts: np.ndarray, total: int, distinct: int):
    def work(table: pa.Table) -> pa.Table:
        words, before, docs, learnt = [], [], [], []
        for row in table.to_pylist():
            words.append(_from_six_bytes(row["words"]))
            before.append(_from_six_bytes(row["before"]))
            docs.append(np.frombuffer(row["docs"], "<i8")[np.frombuffer(row["places"], "<u2")])
            learnt.append(np.unpackbits(np.frombuffer(row["learnt"], np.uint8), count=len(words[-1])).astype(bool))
        words, before, docs, learnt = map(np.concatenate, (words, before, docs, learnt))

        own, place = np.unique(words, return_inverse=True)
        counts = np.bincount(place, weights=learnt, minlength=len(own))
        at = np.minimum(np.searchsorted(hot, own), max(len(hot) - 1, 0))
        counts = np.where(hot[at] == own, hot_counts[at], counts) if len(hot) else counts
        share = (counts + SMOOTHING) / (total + SMOOTHING * (distinct + 1))
        c, log_share = counts[place], np.log10(share)[place]

        order = np.lexsort((before, words))
        w, p = words[order], before[order]
        starts = np.flatnonzero(np.append(True, (w[1:] != w[:-1]) | (p[1:] != p[:-1])))
        seen = np.add.reduceat(learnt[order].astype(np.int64), starts)
        r = np.empty(len(order), np.int64)
        r[order] = np.repeat(seen, np.diff(np.append(starts, len(order))))

        ids, doc = np.unique(docs, return_inverse=True)
        add = lambda values: np.bincount(doc, weights=values, minlength=len(ids))
        # Each known word is also the word before the next token; START is counted as ENDs are.
        log_seen = np.where(r > 0, np.log10(np.maximum(r, 1)), 0) - np.where(c > 0, np.log10(np.maximum(c, 1)), 0)
        small = [add(r == k) for k in range(1, LARGEST_DISCOUNTED + 1)]
        result = [_rows(_DOC, ids, None, np.bincount(doc, minlength=len(ids)), add(c > 0), add(log_share), add(log_seen),
                        add(r > LARGEST_DISCOUNTED), *small)]
        result.append(_rows(_UNSEEN, docs[r == 0], before[r == 0], log_share[r == 0]))

        pairs = seen > 0
        seen, p, shares = seen[pairs], p[starts][pairs], (share[place][order])[starts][pairs]
        firsts, f = np.unique(p, return_inverse=True)
        per = lambda values: np.bincount(f, weights=values, minlength=len(firsts))
        result.append(_rows(_FIRST, firsts, None, per(shares), *[per(seen == k) for k in range(1, LARGEST_DISCOUNTED + 1)],
                            per(np.where(seen > LARGEST_DISCOUNTED, seen, 0))))
        k, n = np.unique(seen[seen <= LARGEST_DISCOUNTED + 1], return_counts=True)
        result.append(_rows(_COUNTS, k, None, n))
        return pa.concat_tables(result)
    return work


def discounts(n: dict[int, float]) -> list[float]:
    """Good-Turing discounts of the counts 1 to ``LARGEST_DISCOUNTED``; n[r] pairs occur r times."""
    k = LARGEST_DISCOUNTED
    common = (k + 1) * n.get(k + 1, 0) / n[1] if n.get(1) else 1
    found = []
    for r in range(1, k + 1):
        ratio = (r + 1) * n.get(r + 1, 0) / (r * n[r]) if n.get(r) else 0
        d = (ratio - common) / (1 - common) if common < 1 else 0
        # Counts of counts of a small corpus may be too uneven for the formula.
        found.append(d if 0 < d < 1 else r / (r + 1))
    return found


def score(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every document."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = materialize(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word")
                          .agg(F.sum("n").alias("n")), "word counts")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counted.where(F.col("n") >= max(1, total * HOT_SHARE)).orderBy("word").collect()     # 4096 at most
    hot = np.array([row["word"] for row in frequent], np.uint64)
    groups = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = texts.mapInArrow(_deal(hot, groups), "group int, docs binary, places binary, learnt binary, words binary, "
                                                 "before binary")
    tables = materialize(dealt.groupBy("group").applyInArrow(_learn_and_score(
        hot, np.array([row["n"] for row in frequent], float), total, distinct), _TABLES), "katz tables")

    n = {row["id"]: row["n"] for row in
         tables.where(F.col("kind") == _COUNTS).groupBy("id").agg(F.sum("x0").alias("n")).collect()}
    d = discounts(n)
    firsts = tables.where(F.col("kind") == _FIRST).groupBy(F.col("id").alias("p")).agg(
        *[F.sum(f"x{i}").alias(f"x{i}") for i in range(7)])
    count = sum((k * F.col(f"x{k}") for k in range(1, 6)), F.col("x6"))
    mass = sum((k * d[k - 1] * F.col(f"x{k}") for k in range(1, 6)), KEPT_OF_LARGE * F.col("x6"))
    weights = firsts.select("p", (F.log10(1 - mass / count) - F.log10(F.greatest(1 - F.col("x0"), F.lit(1e-12)))
                                  + F.log10(count)).alias("log_weight"))
    # The sums of documents took every known first word's count off; backing off puts it back.
    backed = (tables.where(F.col("kind") == _UNSEEN).join(weights, F.col("first") == F.col("p"), "left")
              .select("id", (F.col("x0") + F.coalesce("log_weight", F.lit(0.0))).alias("score")))
    sums = tables.where(F.col("kind") == _DOC)
    kept = sum((F.col(f"x{4 + k}") * float(np.log10(d[k - 1])) for k in range(1, LARGEST_DISCOUNTED + 1)),
               F.col("x4") * float(np.log10(KEPT_OF_LARGE)))
    rows = sums.select("id", F.col("x0").alias("n_tokens"), F.col("x1").alias("n_known"), F.col("x2").alias("base_score"),
                       (F.col("x3") + kept).alias("score")).unionByName(backed, allowMissingColumns=True)
    names = ("n_tokens", "n_known", "base_score", "score")
    summed = rows.groupBy("id").agg(*[F.sum(c).alias(c) for c in names])
    doc_id = F.when(F.col("id") != int(_NO_ID), F.col("id"))
    return summed.select(
        doc_id.alias("doc_id"), (F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 10 == 0).alias("held_out"),
        F.col("n_tokens").cast("long").alias("n_tokens"), F.col("n_known").cast("long").alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")
