"""Removal of benchmark texts from training documents.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z folded to a-z. Every benchmark item is cut into windows of ``WIDTH``
words; an item of fewer words is one window. The windows' hashes are broadcast,
all windows of all documents are looked up, and hits are verified word by word.

The broadcast table has one row per distinct benchmark window, and its size is
counted first: beyond ``BROADCAST_BYTES`` Spark joins by shuffling instead.

Null and empty texts have no words, in documents and in items, and an item
without words is never found. Rows repeated in ``doc_id`` and text get the same
result each. Further columns of ``docs`` stay, whatever they are called.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlens.llm.common import free_name, let, lower_ascii, materialize

WIDTH = 10
BROADCAST_BYTES = 64 << 20
_OTHERS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BREAKS = f"[{_OTHERS}]+"
_WORD_ENDS = f"(?<=[^{_OTHERS}])(?=[{_OTHERS}])"


def normal_words(text: Column) -> Column:
    """The normalised words of a text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _BREAKS), "")


def normal_count(text: Column) -> Column:
    """How many normalised words a text has."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), _BREAKS), "")).cast("long")


def item_windows(benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """Distinct windows of the items: ``hash``, ``width``, ``window`` (words) and ``items``."""
    k = F.least(F.size("words"), F.lit(width))
    return (benchmark.select("item_id", normal_words(F.col("text")).alias("words"))
            .where(F.size("words") > 0).withColumn("width", k)
            .select("item_id", "width", F.explode(F.transform(
                F.sequence(F.lit(1), F.size("words") - F.col("width") + 1),
                lambda i: F.slice("words", i, F.col("width")))).alias("window"))
            .groupBy("width", "window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .withColumn("hash", F.xxhash64(F.transform("window", lambda w: F.xxhash64(w)))))


def _window_hashes(words: Column, width: int) -> Column:
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(
        F.size(h) >= width, F.transform(
            F.sequence(F.lit(0), F.size(h) - width),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))))


def _covered(hits: Column) -> Column:
    """Maximal intervals of words that the hit windows cover, as (start, end)."""
    places = F.array_sort(F.array_distinct(F.flatten(F.transform(
        hits, lambda x: F.sequence(x["at"], x["at"] + x["width"] - 1)))))
    starts = let(places, lambda p: F.struct(
        F.filter(p, lambda x, i: (i == 0) | (F.get(p, i - 1) < x - 1)).alias("first"),
        F.filter(p, lambda x, i: (i == F.size(p) - 1) | (F.get(p, i + 1) > x + 1)).alias("last")))
    return let(starts, lambda s: F.zip_with(s["first"], s["last"], lambda a, b: F.struct(
        a.alias("start"), (b + 1).alias("end"))))


def find_hits(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per contaminated text: ``doc_id``, ``text_hash``, ``hits`` (the hit
    windows' places) and ``items`` (ids of the items with windows in the text)."""
    windows = materialize(item_windows(benchmark, width), "benchmark windows")
    sizes = windows.groupBy("width").agg(F.sum(
        F.lit(100) + F.octet_length(F.array_join("window", "")) + 16 * F.size("window")
        + 40 * F.size("items")).alias("bytes")).collect()            # at most ``width`` rows
    if sum(row["bytes"] for row in sizes) <= BROADCAST_BYTES:
        windows = F.broadcast(windows)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normal_words(F.col("text")).alias("words"))
    found = None
    for k in sorted(row["width"] for row in sizes):
        placed = (texts.select("*", F.posexplode(_window_hashes(F.col("words"), k)).alias("at", "hash"))
                  .join(windows.where(F.col("width") == k), "hash")
                  # Inside exists(), so that it is no join key and runs on hits only.
                  .where(F.exists(F.array("window"), lambda w: w == F.slice("words", F.col("at") + 1, k)))
                  .select("doc_id", "text_hash", F.struct("at", F.lit(k).alias("width")).alias("hit"), "items"))
        found = placed if found is None else found.unionByName(placed)
    if found is None:
        found = texts.where("false").select("doc_id", "text_hash", F.struct(
            F.lit(0).alias("at"), F.lit(0).alias("width")).alias("hit"), F.array(F.lit("")).alias("items"))
    return found.groupBy("doc_id", "text_hash").agg(
        F.collect_set("hit").alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def mark(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, into: str = "overlap") -> DataFrame:
    """``docs`` with a struct: ``spans`` of hit words, ``n_hit`` words and ``items`` found."""
    hits = find_hits(docs, benchmark, width).select(
        F.col("doc_id").alias("hit_doc"), F.col("text_hash").alias("hit_text"), _covered(F.col("hits")).alias("spans"),
        "items")
    key = free_name(docs, "__text_hash__")
    own = docs.withColumn(key, F.xxhash64("text"))
    joined = own.alias("d").join(hits.alias("h"), F.col("d.doc_id").eqNullSafe(F.col("h.hit_doc"))
                                 & (F.col(f"d.{key}") == F.col("h.hit_text")), "left")
    n_hit = F.aggregate("h.spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return joined.select(*[F.col(f"d.`{c}`") for c in docs.columns], F.struct(
        F.col("h.spans").alias("spans"), F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        F.coalesce("h.items", F.array().cast("array<string>")).alias("items")).alias(into))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of the spans and the separators before them."""
    pieces = F.split(text, _WORD_ENDS)      # the n-th piece ends with the n-th word
    hit = F.flatten(F.transform(F.filter(spans, lambda s: s["end"] > s["start"]),
                                lambda s: F.sequence(s["start"], s["end"] - 1)))
    return F.when(F.size(spans) > 0, F.array_join(let(hit, lambda h: F.filter(
        pieces, lambda _, i: ~F.array_contains(h, i))), "")).otherwise(text)
