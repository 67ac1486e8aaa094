"""Removal of repeated runs of lines.

Every two successive lines with words, with the blank lines between them, are compared
with all others by their SHA-256 digest. A pair that stands earlier too, in a text with a
smaller ``doc_id`` or further up in the same text, is removed, and so is every longer run,
which is made of such pairs. Other blank lines stay, however often they are repeated.
A pair that overlaps its own first place stays: three equal lines hold no run twice.

Null and empty texts have no lines to lose. Rows that share ``doc_id`` and text count as
one document and keep the same lines. Null ids come after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlens.llm.common import let, materialize


def text_lines(text: Column) -> Column:
    """The lines of a text; joined by newlines they are the text again."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_pairs(text: Column) -> Column:
    """For each line with words that another one follows: both places and one digest of all from one to the other."""
    def pairs(lines: Column, worded: Column) -> Column:
        return F.transform(F.slice(worded, 2, F.size(worded)), lambda upto, i: let(F.get(worded, i), lambda at: F.struct(
            at.alias("at"), upto.alias("upto"),
            F.unhex(F.sha2(F.array_join(F.slice(lines, at + 1, upto - at + 1), "\n"), 256)).alias("pair"))))

    return let(text_lines(text), lambda lines: let(
        F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(r"[^ \t-\r]")),
        lambda worded: pairs(lines, worded)))


def line_count(text: Column) -> Column:
    """The number of lines; 0 for null and empty texts."""
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return F.when(F.length(text) > 0, breaks + 1).otherwise(0).cast("long")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_removed`` lines and the ``kept_text`` of every row."""
    key = F.xxhash64("text").alias("text_hash")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "at", "upto")
    pairs = docs.select("doc_id", key, F.inline(line_pairs(F.col("text"))))
    first = materialize(pairs.groupBy("pair").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                        .where("first < last").select("pair", "first"), "repeated lines")
    overlaps = (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
                & (F.col("at") == F.col("first.upto")))
    gone = (pairs.join(first, "pair").where((place > F.col("first")) & ~overlaps)
            .groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"))
            .agg(F.collect_set(F.struct("at", "upto")).alias("runs"))
            .select("of", "of_text", F.array_distinct(F.flatten(F.transform(
                "runs", lambda run: F.sequence(run["at"], run["upto"])))).alias("gone")))
    own = docs.select("doc_id", "text", key).join(
        gone, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left")
    kept = let(text_lines(F.col("text")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda i: F.get(lines, i)), "\n"))
    return own.select(
        "doc_id", line_count(F.col("text")).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"),
        F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept).alias("kept_text"))
