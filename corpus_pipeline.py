"""The corpus pipeline: documents filtered, thinned, cleaned, mixed and dealt into shards.

Each stage takes all documents that the stage before it kept and is written as
Parquet below the shared checkpoint folder before the next one starts, so a
lost executor never replays more than one stage.

Every stage takes documents with further columns of any names and keeps them; only the
last one adds its own, called ``shard_`` and ``slot_`` where the plain names are taken.
A null text is an empty one, which the quality rules drop. Repeated rows are near
duplicates with one id, so they stay or go together. Tables may be empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.llm import decontamination, mixing, ngram_join, quality_rules, sharding
from benefitlens.llm.common import free_name, materialize, read_table, word_count

SHARDS = 24


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    measures = free_name(docs, "measures")
    measured = quality_rules.with_measures(docs, into=measures)
    return measured.where(quality_rules.passes(F.col(measures))).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    # Materialized: the classes are joined back to the documents that they were found in.
    classes = materialize(ngram_join.near_duplicates(docs), "near-duplicate classes")
    dropped = classes.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    overlap = free_name(docs, "overlap")
    marked = decontamination.mark(docs, read_table(spark, sf_dir, "benchmark"), into=overlap)
    return marked.where(F.col(overlap)["n_hit"] == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents, some of them several times, up to its target."""
    mixed = mixing.mix(docs, word_count(F.col("text")), F.col("source"), F.struct("doc_id", "text"),
                       F.col("place") % 3 + 1, into=free_name(docs, "mix"))
    copies = F.array_repeat(F.lit(0), F.col(free_name(docs, "mix"))["copies"].cast("int"))
    return mixed.withColumn(free_name(mixed, "copy"), F.explode(copies)).select(*docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and its place there."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 8
    return sharding.shard_documents(docs, SHARDS, size, F.coalesce("text", F.lit("")),
                                    free_name(docs, "shard"), free_name(docs, "slot"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
