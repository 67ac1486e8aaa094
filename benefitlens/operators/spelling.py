"""Words within two typing mistakes of known words, found without comparing all pairs.

If one to two insertions, deletions or replacements turn one word into another, then
both give the same text after up to two deletions each. So words are indexed by all
texts that up to two deletions leave, and only words that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FARTHEST = 2


def _without_one(word: Column) -> Column:
    """All texts that deleting one character leaves; none for an empty text."""
    places = F.filter(F.sequence(F.lit(0), F.length(word)), lambda i: i > 0)
    return F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def deletion_keys(word: Column) -> Column:
    """Hashes of the word and of everything that up to two deletions leave."""
    once = F.array_distinct(_without_one(word))
    twice = F.flatten(F.transform(once, _without_one))
    return F.array_distinct(F.transform(F.concat(F.array(word), once, twice), lambda text: F.xxhash64(text)))


def near_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs ``word, known, distance`` of ``words.word`` and ``known.known`` whose
    distance is at most ``FARTHEST``; columns of both sides are kept.

    Words are taken by character; a swap of neighbours counts as two mistakes. Words
    longer than all known ones by more than the distance are left out before indexing.
    """
    longest = known.agg(F.max(F.length("known"))).first()[0] or 0
    # A word has hundreds of keys: few words are little data but much work, so a fixed number of tasks shares them.
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (known.select("known").repartition(tasks)
               .select("known", F.explode(deletion_keys(F.col("known"))).alias("key")))
    asked = (words.where(F.length("word") <= longest + FARTHEST).select("word").repartition(tasks)
             .select("word", F.explode(deletion_keys(F.col("word"))).alias("key")))
    # For the same reason the index of known words is never sent whole to every task.
    pairs = (asked.join(entries.hint("merge"), "key").select("word", "known").distinct()
             .withColumn("distance", F.levenshtein("word", "known", FARTHEST)).where("distance >= 0"))
    return pairs.join(words, "word").join(known, "known")
