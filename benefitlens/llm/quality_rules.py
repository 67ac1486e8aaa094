"""Heuristic quality rules, compiled into one projection.

``measures`` lists what is measured in a text, ``RULES`` is the table of
allowed ranges. Both become plain column expressions: one scan, no shuffle
and no user functions. Repeated passages inside a text are found from the
hashes of its 8-word windows, which are sorted only when two of them agree, so
the work stays near linear in the length of the text.

Null and empty texts have no words: every count is 0, and they are rejected.
Repeated rows are judged alike, and further columns are left as they are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlens.llm.common import let, words_of

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or",
    "that", "the", "this", "to", "was", "with",
    "au", "aux", "avec", "dans", "de", "des", "du", "elle", "est", "et", "il", "la", "le", "les",
    "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "con", "del", "el", "en", "es", "las", "lo", "los", "no", "para", "por", "se", "su", "y",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "im", "ist", "mit", "nicht", "sich",
    "und", "von", "zu",
)


class Rule(NamedTuple):
    """A text passes if ``low <= measure <= high``; None leaves a side open."""
    name: str
    measure: str
    low: float | None
    high: float | None


# Measures without words to divide by are null, which fails every rule.
RULES = (
    Rule("length", "n_words", 20, None),
    Rule("mean word length", "word_chars_per_word", 2, 15),
    Rule("symbols", "symbols_per_word", None, 0.25),
    Rule("stop words", "stop_word_share", 0.02, None),
    Rule("repeated lines", "dup_line_share", None, 0.5),
    Rule("repeated words", "repeat_word_share", None, 0.3),
)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def _repeated_words(words: Column) -> Column:
    """Words that stand in a window whose word sequence occurs more than once."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(placed, lambda p: F.transform(
            F.filter(p, lambda x, i: (F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
                                      | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False)))),
            lambda x: x["i"]))
        return let(F.sort_array(starts), lambda s: _total(F.transform(
            s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW))))))

    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h),
                                      F.lit(0).cast("long")).otherwise(covered(h))))


def measures(text: Column) -> Column:
    """A struct of counts of one text."""
    filled = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(filled, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _total(F.transform(w, lambda x: F.length(x))).alias("word_chars"),
        (F.length(filled) - F.length(F.regexp_replace(filled, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x)).cast("long").alias("n_lines"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words")))


def with_measures(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """``docs`` with the struct of counts, and the ratios that the rules read."""
    counts = let(measures(F.col(text)), lambda m: F.struct(
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                                  "n_repeat_words", "n_stop_words")],
        F.try_divide(m["word_chars"], m["n_words"]).alias("word_chars_per_word"),
        F.try_divide(m["n_symbols"], m["n_words"]).alias("symbols_per_word"),
        F.try_divide(m["n_stop_words"], m["n_words"]).alias("stop_word_share"),
        F.try_divide(m["n_dup_lines"], m["n_lines"]).alias("dup_line_share"),
        F.try_divide(m["n_repeat_words"], m["n_words"]).alias("repeat_word_share")))
    return docs.withColumn(into, counts)


def passes(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The rule table as one boolean expression."""
    verdict = F.lit(True)
    for rule in rules:
        value = measured[rule.measure]
        if rule.low is not None:
            verdict = verdict & F.coalesce(value >= rule.low, F.lit(False))
        if rule.high is not None:
            verdict = verdict & F.coalesce(value <= rule.high, F.lit(False))
    return verdict
