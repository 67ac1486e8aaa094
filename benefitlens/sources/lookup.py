"""Domain-to-EIN lookup, the company directory derived from it, and the
default enrichment record."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benefitlens.functions.ein import normalize_ein
from benefitlens.functions.text import domain_label_name, strip_whitespace


def _normalised_entries(raw_lookup: DataFrame) -> DataFrame:
    return raw_lookup.select(
        "pos",
        F.lower(strip_whitespace("domain")).alias("domain"),
        normalize_ein("company_ein").alias("company_ein"))


def load_domain_lookup(raw_lookup: DataFrame) -> DataFrame:
    """One current EIN per normalised domain.

    Domains are stripped of surrounding whitespace and lower-cased; among
    entries with the same domain the one with the largest ``pos`` wins, even
    when its EIN is null or blank. The EIN is normalised to NN-NNNNNNN.
    Columns: ``domain, company_ein``.
    """
    entries = _normalised_entries(raw_lookup)
    return (entries.groupBy("domain")
            .agg(F.max(F.struct("pos", "company_ein")).alias("winner"))
            .select("domain", F.col("winner.company_ein").alias("company_ein")))


def lookup_conflicts(raw_lookup: DataFrame) -> DataFrame:
    """Normalised domains listed more than once, with entry count, distinct
    EINs, the winning EIN and the first and last positions."""
    entries = _normalised_entries(raw_lookup)
    return (entries.groupBy("domain")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("company_ein").alias("distinct_eins"),
                 F.max(F.struct("pos", "company_ein")).alias("winner"),
                 F.min("pos").alias("first_pos"),
                 F.max("pos").alias("last_pos"))
            .where(F.col("entries") >= 2)
            .select("domain", "entries", "distinct_eins",
                    F.col("winner.company_ein").alias("winning_ein"),
                    F.col("first_pos").cast("long").alias("first_pos"),
                    F.col("last_pos").cast("long").alias("last_pos")))


def company_directory(domain_lookup: DataFrame) -> DataFrame:
    """Company dimension from a loaded lookup: each domain whose EIN is known,
    with a name that is the domain without its last label."""
    return (domain_lookup.where(F.col("company_ein").isNotNull())
            .select("domain", "company_ein",
                    domain_label_name("domain").alias("company_name")))


ENRICHMENT_FIELDS = ("industry", "revenue", "headcount")
DEFAULTS_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in ENRICHMENT_FIELDS])


@dataclass(frozen=True)
class EnrichmentDefaults:
    """The record given to rows whose domain is missing or has no attributes."""

    industry: str | None = "Unknown"
    revenue: str | None = None
    headcount: str | None = None

    def value(self, field: str) -> str | None:
        return getattr(self, field)

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [tuple(self.value(k) for k in ENRICHMENT_FIELDS)], DEFAULTS_SCHEMA)


def load_enrichment_defaults(defaults_table: DataFrame) -> EnrichmentDefaults:
    """Read the single default record; an empty table gives industry
    ``Unknown`` with null revenue and headcount, more than one row is an error.

    At most two rows are fetched to the driver, whatever the table size.
    """
    rows = defaults_table.select(*[F.col(k).cast("string") for k in ENRICHMENT_FIELDS]) \
        .limit(2).collect()
    if len(rows) > 1:
        raise ValueError("the enrichment defaults table must hold at most one row")
    if not rows:
        return EnrichmentDefaults()
    row = rows[0]
    return EnrichmentDefaults(*(row[k] for k in ENRICHMENT_FIELDS))
