"""Lookup, directory and enrichment jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.functions.ein import normalize_ein
from benefitlens.functions.text import clean_email, load_domain, roster_domain, roster_email, strip_whitespace
from benefitlens.operators.enrich import enrich_by_domain
from benefitlens.operators.graph import connected_components
from benefitlens.operators.spelling import near_words
from benefitlens.sources import lookup as lk
from benefitlens.sources.tables import TableFolder


def domain_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current EIN per normalised domain of the raw lookup."""
    return lk.load_domain_lookup(TableFolder(spark, tables_dir).table("domain_lookup"))


def company_directory_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company dimension derived from the lookup."""
    return lk.company_directory(domain_lookup_table(spark, tables_dir))


def lookup_conflicts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains listed more than once in the raw lookup."""
    return lk.lookup_conflicts(TableFolder(spark, tables_dir).table("domain_lookup"))


def enrichment_defaults_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default enrichment record as a one-row table."""
    defaults = lk.load_enrichment_defaults(TableFolder(spark, tables_dir).table("enrich_defaults"))
    return defaults.frame(spark)


def enrich_by_domain_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company attributes per employee by clean email domain, else the defaults."""
    t = TableFolder(spark, tables_dir)
    defaults = lk.load_enrichment_defaults(t.table("enrich_defaults"))
    rows = t.feed("employees").select(
        "person_id", load_domain(clean_email("email")).alias("company_domain"))
    enriched = enrich_by_domain(rows, t.table("domain_attributes"), defaults)
    return enriched.distinct()


def enrichment_coverage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows, rows with a domain, rows matched to attributes, rows defaulted."""
    t = TableFolder(spark, tables_dir)
    attributes = t.table("domain_attributes").select(F.col("domain").alias("attr_domain"))
    employees = t.feed("employees").select(load_domain(clean_email("email")).alias("company_domain"))
    matched = employees.join(attributes, employees["company_domain"] == attributes["attr_domain"], "left")
    emp = matched.agg(F.lit("employees").alias("source"),
                      F.count(F.lit(1)).alias("rows"),
                      F.count("company_domain").alias("with_domain"),
                      F.count("attr_domain").alias("matched"))
    parts = [emp]
    for source in ("plans", "claims"):
        parts.append(t.feed(source).agg(F.lit(source).alias("source"),
                                        F.count(F.lit(1)).alias("rows"),
                                        F.lit(0).cast("long").alias("with_domain"),
                                        F.lit(0).cast("long").alias("matched")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("defaulted", F.col("rows") - F.col("matched"))


def _node_id(kind_prefix: str, value) -> F.Column:
    return F.concat(F.lit(kind_prefix), value)


# Node ids carry their kind so a domain and an EIN with equal text stay apart.
# EIN ids sort before domain ids, so a component's smallest id is its smallest EIN.
_EIN_PREFIX = "0"
_DOMAIN_PREFIX = "1"


def company_identity_clusters_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains and EINs of the same company, following lookup and company links.

    Nodes are normalised domains and EINs; every lookup entry with an EIN and
    every companies row is an edge. A component is named by its smallest EIN; a
    domain without any EIN is alone and has no name.
    Component sizes are counted with a grouped aggregate and joined back, so
    one very large component is never gathered into one window partition.
    """
    t = TableFolder(spark, tables_dir)
    entries = t.table("domain_lookup").select(
        F.lower(strip_whitespace("domain")).alias("domain"),
        normalize_ein("company_ein").alias("ein"))
    listed = t.table("companies").select(F.lower("domain").alias("domain"),
                                         normalize_ein("company_ein").alias("ein"))
    links = entries.unionByName(listed).where(F.col("domain").isNotNull())
    edges = (links.where(F.col("ein").isNotNull())
             .select(_node_id(_DOMAIN_PREFIX, F.col("domain")).alias("src"),
                     _node_id(_EIN_PREFIX, F.col("ein")).alias("dst")))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    alone = links.groupBy("domain").agg(F.count("ein").alias("eins")).where("eins = 0").select(
        F.col("domain").alias("node"), F.lit("domain").alias("kind"), F.lit(None).cast("string").alias("cluster_id"),
        F.lit(1).cast("long").alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.expr("substring(node, 2)").alias("node"),
        F.when(F.col("node").startswith(_EIN_PREFIX), "ein").otherwise("domain").alias("kind"),
        F.expr("substring(component, 2)").alias("cluster_id"),
        F.col("cluster_size").cast("long").alias("cluster_size")).unionByName(alone)


def email_domain_suggestions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email domains that are not listed, with the listed one that was probably meant.

    The nearest listed domain within two typing mistakes is suggested; ``candidates``
    tells how many are equally near.
    """
    lookup = domain_lookup_table(spark, tables_dir)
    # People are counted per domain before the listed domains are taken out, so that
    # one domain with very many employees is one row there.
    used = (TableFolder(spark, tables_dir).feed("employees")
            .select("person_id", roster_domain(roster_email("email")).alias("word")).where("word IS NOT NULL").distinct()
            .groupBy("word").agg(F.count("person_id").alias("employees")))
    unknown = used.join(lookup.select(F.col("domain").alias("word")), "word", "left_anti")
    known = lookup.where("company_ein IS NOT NULL").select(F.col("domain").alias("known"), "company_ein")
    near = near_words(unknown, known).groupBy("word", "employees").agg(
        F.min(F.struct("distance", "known", "company_ein")).alias("best"), F.count_if(F.col("distance") == 1).alias("at_one"),
        F.count("*").alias("all"))
    return near.select(
        F.col("word").alias("domain"), "employees", F.col("best.known").alias("suggestion"), "best.company_ein",
        F.col("best.distance").cast("long").alias("distance"), F.when(F.col("at_one") > 0, F.col("at_one")).otherwise(F.col("all")).alias("candidates"))
