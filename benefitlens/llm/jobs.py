"""Jobs over a folder of tables: each applies one corpus operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.llm import decontamination, html_text, inner_products, katz, line_dedup, mixing, ngram_join, quality_rules, sharding, substring_dedup, token_alignment, token_store
from benefitlens.llm.common import read_table, tokenizer_path, word_count
from benefitlens.session import fresh_folder

SHARDS = 24
END_ID = 1


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures, the fixed base test and the verdict of the rules."""
    docs = quality_rules.with_measures(read_table(spark, tables_dir, "documents"))
    m = F.col("measures")
    base_failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return docs.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"), base_failed.alias("base_failed"),
        (~base_failed & quality_rules.passes(m)).alias("kept"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids, and report each from the files."""
    path = fresh_folder(spark, "token-ids")
    token_store.write_tokens(read_table(spark, tables_dir, "documents"), path,
                             tokenizer_path("word_bpe_49k.json"), END_ID)
    return token_store.read_tokens(spark, path).drop("ids")


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard: equal texts together, bytes near equal."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.xxhash64(text).alias("text_hash"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_documents(docs, SHARDS, F.col("size"), F.col("text_hash")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 13-word sequences that earlier documents hold."""
    kept = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document; sources weigh 1, 2, 3 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs, word_count(F.col("text")), F.col("source"), F.struct("doc_id", "text"),
                      F.col("place") % 3 + 1).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages found in every document."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", decontamination.normal_count(F.col("text")).alias("n_words"))
    found = decontamination.mark(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("overlap.items"), ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return ngram_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a backoff model of nine tenths of the documents."""
    return katz.score(read_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one holds."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others.

    Components are taken in steps of 1/256; vectors with null or non-finite ones are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = read_table(spark, tables_dir, "embeddings").where(F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return inner_products.top_products(vectors, F.col("vec_id") % 50 == 0, 5)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    scored = token_alignment.score_alignments(read_table(spark, tables_dir, "documents"),
                                              tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                         "groups_sha256")
