"""Exact near-duplicate classes: all pairs of texts whose word shingles overlap enough.

A text's set holds its distinct shingles of ``WIDTH`` words (a shorter text is
one shingle). Two texts link if their sets have a Jaccard similarity of at
least ``SIMILAR`` / 100, and linked texts form classes.

Candidates come from token-combination prefixes. All sets are sorted alike, rare
shingles first. A set that may miss e shingles of its partner indexes a prefix:
each rare shingle by itself, frequent ones as pairs within small groups, where
the prefix is extended by one shingle for each group. Taking e shingles away
then still leaves one index entry that both texts have, so no link is lost. How
frequent a shingle is comes from a table of ``COUNTERS`` counters over all
documents, which has a fixed size.

Texts with equal sets are one node. A group of near copies would give a
quadratic number of pairs, so each text is first compared with the text it shares
most entries with among the smallest ids, and then with the one it shares most with
in another class. Only pairs that are still in different classes are left to compare.
Pairs that share too few entries to be similar are never compared, nor are those whose
signatures differ too much: a signature holds the parity of the shingles that fall on each
of its bits, so two sets differ in at least as many shingles as their signatures in bits.
The others are compared on the whole texts.

Null and empty texts have no shingles and link with nothing. Rows with the same
``doc_id`` count as one document; null ids are left out of classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlens.llm.common import materialize
from benefitlens.llm.wordhash import HashedWords, mix, split_words, word_blocks
from benefitlens.operators.graph import connected_components

WIDTH = 5
SIMILAR = 75
COUNTERS = 1 << 18
SIGNATURE_BITS = 512
_CHUNK = 1 << 12
_SHIFT = np.uint64(64 - 18)


def shingles(words: list[bytes]) -> np.ndarray:
    """Sorted distinct shingle hashes of one text."""
    width, parts = min(WIDTH, len(words)), []
    for pieces, block in word_blocks([words], width - 1) if width else ():
        hashes = HashedWords(block).windows(width)
        parts += [hashes[at:at + n - width + 1] for _, _, at, n in pieces]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _text_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle sets of many texts; short texts are hashed together."""
    for first in range(0, len(texts), 200):
        some = [split_words(t.as_py(), lower=True) for t in texts[first:first + 200]]
        if sum(map(len, some)) > 1 << 18:
            yield from map(shingles, some)
            continue
        hashed = HashedWords([w for words in some for w in words])
        windows, at = hashed.windows(WIDTH), 0
        for words in some:
            yield (np.unique(windows[at:at + len(words) - WIDTH + 1]) if len(words) >= WIDTH else shingles(words))
            at += len(words)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for found in _text_sets(batch["text"]):
            np.add.at(counts, (found >> _SHIFT).astype(np.int64), 1)
    yield pa.RecordBatch.from_pydict({
        "chunk": pa.array(range(COUNTERS // _CHUNK), pa.int32()),
        "counts": pa.array([c.tobytes() for c in counts.reshape(-1, _CHUNK)], pa.binary())})


def _add(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table["counts"])
    return pa.table({"chunk": table["chunk"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def index_entries(found: np.ndarray, counts: np.ndarray, frequent: float) -> tuple[np.ndarray, int]:
    """A set's index entries, and how many shared shingles they may leave unseen."""
    n = len(found)
    need = n - -(-SIMILAR * n // 100) + 1
    often = counts[(found >> _SHIFT).astype(np.int64)]
    often = np.where(often > frequent, often, 0)
    order = np.lexsort((found, often))
    found, often = found[order], often[order] > 0
    band = n.bit_length()
    entries, unseen = [], 0
    # Partners of up to 100 / SIMILAR times the size may use the next band's groups.
    for own in {band, (100 * n // SIMILAR).bit_length()}:
        group = np.where(often, (found >> np.uint64(7)) % np.uint64(max(1, (1 << own) // 16)), 0).astype(np.int64)
        gain = np.ones(n, np.int64)
        at = np.flatnonzero(often)
        opening = at[np.unique(group[at], return_index=True)[1]]
        gain[opening] = 0
        length = min(n, int(np.searchsorted(np.cumsum(gain), need)) + 1)
        entries.append(found[:length][~often[:length]])
        unseen = max(unseen, n - length + int((opening < length).sum()))
        at = at[at < length]
        at = at[np.argsort(group[at], kind="stable")]
        for step in range(1, len(at)):
            same = group[at[step:]] == group[at[:-step]]
            if not same.any():
                break
            a, b = found[at[:-step][same]], found[at[step:][same]]
            entries.append(mix(np.minimum(a, b) * np.uint64(3) + np.maximum(a, b) + np.uint64(own)))
    return np.unique(np.concatenate(entries)), unseen


def signature(found: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of shingles falls on it; packed into longs."""
    odd = np.bincount((found % np.uint64(SIGNATURE_BITS)).astype(np.int64), minlength=SIGNATURE_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _index(counts: np.ndarray):
    frequent = 3 * counts.mean() + 20

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, unseen, signatures, entries = [], [], [], [], []
            for found in _text_sets(batch["text"]):
                own, missed = index_entries(found, counts, frequent) if len(found) else (found, 0)
                sizes.append(len(found))
                keys.append(np.array([found.sum(), mix(found).sum()], np.uint64).tobytes() if len(found) else None)
                unseen.append(missed)
                signatures.append(signature(found))
                entries.append(own.view(np.int64))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "key": pa.array(keys, pa.binary()),
                "unseen": pa.array(unseen, pa.int64()), "signature": pa.array(signatures, pa.list_(pa.int64())),
                "entries": pa.array(entries, pa.list_(pa.int64()))})
    return index


def _with_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of entries sorted by entry and node, those that several nodes have, with the smallest one as hub."""
    last, hub, alone = None, 0, False
    for batch in batches:
        entry, node = batch["entry"].to_numpy(), batch["node"].to_numpy()
        if not len(entry):
            continue
        opens = np.append(entry[0] != last, entry[1:] != entry[:-1])
        at = np.maximum.accumulate(np.where(opens, np.arange(len(entry)), -1))
        hubs = np.where(at < 0, hub, node[at])
        second = ~opens & np.append(alone if not opens[0] else False, opens[:-1])
        yield pa.RecordBatch.from_pydict({
            "entry": np.append(entry[~opens], entry[second]), "node": np.append(node[~opens], hubs[second]),
            "hub": np.append(hubs[~opens], hubs[second])})
        last, hub, alone = entry[-1], hubs[-1], bool(opens[-1])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(_text_sets(batch["text_a"]), _text_sets(batch["text_b"])):
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= SIMILAR * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verify(pairs: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar enough."""
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return materialize(pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
                       .mapInArrow(_linked, "a long, b long"), name, rows_per_batch=1000)


def _close(x: str, y: str) -> Column:
    """Whether sizes and signatures of two nodes allow them to be similar."""
    n_x, n_y = F.col(f"{x}.n"), F.col(f"{y}.n")
    differing = sum(F.bit_count(F.col(f"{x}.signature")[i].bitwiseXOR(F.col(f"{y}.signature")[i]))
                    for i in range(SIGNATURE_BITS // 64))
    # Similar sets differ in at most a seventh of their summed sizes.
    return (4 * F.least(n_x, n_y) >= 3 * F.greatest(n_x, n_y)) & (7 * differing <= n_x + n_y)


def _needed(x: str, y: str) -> Column:
    """How many entries two similar nodes share at least."""
    return 3 * (F.col(f"{x}.n") + F.col(f"{y}.n")) / 7 - F.greatest(f"{x}.unseen", f"{y}.unseen") - 1e-6


def _promising(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that share enough ``entries`` to be similar."""
    return (pairs.join(nodes.alias("x"), F.col("a") == F.col("x.node"))
            .join(nodes.alias("y"), (F.col("b") == F.col("y.node")) & _close("x", "y") & (F.col("entries") >= _needed("x", "y")))
            .select("a", "b", "entries"))


def _between_classes(shared: DataFrame, nodes: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """Pairs of nodes that the links leave in different classes and that share enough ``entries`` to be similar."""
    classes = connected_components(links, "a", "b").withColumnRenamed("node", "member")
    known = (nodes.join(classes, F.col("node") == F.col("member"), "left")
             .select("node", "n", "unseen", "signature", F.coalesce("component", "node").alias("component")))
    placed = shared.select("entry", "node").join(known, "node")
    mixed = (placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("entry"))
    placed = materialize(placed.join(mixed, "entry"), f"entries {name}")
    x, y = placed.alias("x"), placed.alias("y")
    return (x.join(y, (F.col("x.entry") == F.col("y.entry")) & (F.col("x.node") < F.col("y.node"))
                   & (F.col("x.component") != F.col("y.component")) & _close("x", "y"))
            .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
            .agg(F.count("*").alias("entries"), F.min(_needed("x", "y")).alias("needed"))
            .where("entries >= needed"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    table = texts.select("text").mapInArrow(_count, "chunk int, counts binary").groupBy("chunk").applyInArrow(
        _add, "chunk int, counts binary").orderBy("chunk").collect()        # COUNTERS numbers
    counts = np.concatenate([np.frombuffer(row["counts"], np.int64) for row in table]) if table else np.zeros(COUNTERS)
    sets = materialize(texts.mapInArrow(
        _index(counts), "doc_id long, n_shingles long, key binary, unseen long, signature array<long>, "
        "entries array<long>"), "shingle sets")

    named = sets.where("key IS NOT NULL AND doc_id IS NOT NULL").groupBy("key")
    nodes = materialize(named.agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("unseen").alias("unseen"),
                                  F.first("signature").alias("signature")), "distinct sets")
    entries = named.agg(F.min("doc_id").alias("node"), F.first("entries").alias("entries")).select(
        F.explode("entries").alias("entry"), "node")
    shared = materialize(entries.repartition("entry").sortWithinPartitions("entry", "node")
                         .mapInArrow(_with_company, "entry long, node long, hub long"), "shared entries")

    to_hub = shared.where("node > hub").groupBy(F.col("hub").alias("a"), F.col("node").alias("b")).agg(F.count("*").alias("entries"))
    nearest = to_hub.groupBy("b").agg(F.max(F.struct("entries", -F.col("a"), "a")).alias("top")).select("top.a", "b", "top.entries")
    links = _verify(_promising(nearest, nodes).select("a", "b"), texts, "first links").distinct()

    pairs = _between_classes(shared, nodes, links, "between classes").select("a", "b", "entries")
    ends = pairs.select("a", "b", "entries", F.explode(F.array("a", "b")).alias("node"))
    nearest = ends.groupBy("node").agg(F.max(F.struct("entries", "a", "b")).alias("top")).select("top.a", "top.b").distinct()
    links = links.union(_verify(nearest, texts, "links between classes").distinct())
    pairs = _between_classes(shared, nodes, links, "still between classes").select("a", "b")
    links = links.union(_verify(pairs, texts, "further links").distinct())
    classes = connected_components(links, "a", "b").withColumnRenamed("node", "member")
    reached = (nodes.join(classes, F.col("node") == F.col("member"), "left")
               .select(F.col("key").alias("set_key"), F.coalesce("component", "node").alias("smallest")))
    return (sets.join(reached, F.col("key") == F.col("set_key"), "left")
            .select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")))
