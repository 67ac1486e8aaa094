"""Cleaning, validation and normalisation jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.functions.ein import normalize_ein, squeeze_ein
from benefitlens.functions.text import clean_email, load_domain, roster_domain, roster_email
from benefitlens.functions.time import lenient_timestamp
from benefitlens.operators.quality import (
    ERROR_SCHEMA, POSITION, ROWID_COL, SOURCE_COL, annotate, dedupe_with_counts,
    distinct_valid_rows, error_rows, store_annotated, told_columns,
)
from benefitlens.session import fresh_folder
from benefitlens.sources.csv import read_feed_csv, write_error_csv
from benefitlens.sources.lookup import EnrichmentDefaults, load_domain_lookup, load_enrichment_defaults
from benefitlens.sources.tables import SOURCES, TableFolder


def annotated_source(spark: SparkSession, tables_dir: str, source: str,
                     defaults: EnrichmentDefaults | None = None) -> DataFrame:
    """One whole source cleaned, resolved, enriched and checked (no watermark)."""
    t = TableFolder(spark, tables_dir)
    defaults = defaults or load_enrichment_defaults(t.table("enrich_defaults"))
    feed = t.feed(source, with_position=True)
    if source == "employees":
        lookup = load_domain_lookup(t.table("domain_lookup"))
        return annotate(source, feed, defaults, lookup, t.table("domain_attributes"))
    return annotate(source, feed, defaults)


def clean_validate_source(spark: SparkSession, tables_dir: str,
                          source: str) -> tuple[DataFrame, DataFrame]:
    """Valid distinct rows and error rows of one whole source."""
    annotated = annotated_source(spark, tables_dir, source)
    return distinct_valid_rows(annotated), error_rows(annotated)


def clean_validate_job(spark: SparkSession, tables_dir: str, source: str,
                       output_dir: str | None = None) -> DataFrame:
    """Clean one whole source once, into a fresh folder (or ``output_dir``).

    The error rows are delivered there as CSV parts in ``errors.csv``; the valid,
    distinct rows are returned.
    """
    folder = output_dir or fresh_folder(spark, f"clean_validate_{source}")
    defaults = load_enrichment_defaults(TableFolder(spark, tables_dir).table("enrich_defaults"))
    checked = store_annotated(annotated_source(spark, tables_dir, source, defaults), source, defaults, f"{folder}/checked")
    write_error_csv(error_rows(checked), f"{folder}/errors.csv")
    return distinct_valid_rows(checked, told_columns(source, checked.columns, defaults))


def clean_validate_employees_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, distinct, cleaned and enriched employees rows; errors go to CSV files."""
    return clean_validate_job(spark, tables_dir, "employees")


def clean_validate_plans_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, distinct, cleaned plans rows; errors go to CSV files."""
    return clean_validate_job(spark, tables_dir, "plans")


def clean_validate_claims_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, distinct, cleaned claims rows; errors go to CSV files."""
    return clean_validate_job(spark, tables_dir, "claims")


def failed_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed rule of every employees, plans and claims row."""
    out = None
    for source in SOURCES:
        part = error_rows(annotated_source(spark, tables_dir, source))
        out = part if out is None else out.unionByName(part)
    return out


def validation_errors_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every failed rule as CSV parts into ``errors.csv``, and return its rows."""
    path = f"{output_dir or fresh_folder(spark, 'validation_errors')}/errors.csv"
    write_error_csv(failed_rules(spark, tables_dir), path)
    return read_feed_csv(spark, path, ERROR_SCHEMA, multi_line=False)


def error_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of validation errors per source, field and reason."""
    return (failed_rules(spark, tables_dir)
            .groupBy("source", "field", "error_reason")
            .agg(F.count(F.lit(1)).alias("errors")))


def has_errors_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: whether any validation rule failed. Stops at the first error found."""
    errors = failed_rules(spark, tables_dir).limit(1)
    return errors.agg((F.count(F.lit(1)) > 0).alias("has_errors"))


def row_lineage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employees row tagged with its source and stored position."""
    feed = TableFolder(spark, tables_dir).feed("employees", with_position=True)
    return feed.select(F.col(POSITION).cast("string").alias(ROWID_COL),
                       F.lit("employees").alias(SOURCE_COL), "person_id")


def dedupe_employees_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct employees row with its first position and copies."""
    feed = TableFolder(spark, tables_dir).feed("employees", with_position=True)
    return dedupe_with_counts(feed, first_position=True)


def _distinct_values(df: DataFrame, column: str, alias: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(alias)).distinct()


def email_normalization_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw email with its clean address (null if malformed)."""
    raw = _distinct_values(TableFolder(spark, tables_dir).feed("employees"), "email", "raw_email")
    return raw.select("raw_email", clean_email("raw_email").alias("clean_email"))


def email_domain_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw email with its load domain and its roster domain."""
    raw = _distinct_values(TableFolder(spark, tables_dir).feed("employees"), "email", "raw_email")
    return raw.select("raw_email", load_domain(clean_email("raw_email")).alias("etl_domain"),
                      roster_domain(roster_email("raw_email")).alias("roster_domain"))


def ein_normalization_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw EIN text of the feeds and the lookup, normalised."""
    t = TableFolder(spark, tables_dir)
    raws = None
    for df in (t.feed("employees"), t.feed("plans"), t.feed("claims"), t.table("domain_lookup")):
        part = df.where(F.col("company_ein").isNotNull()).select(F.col("company_ein").alias("raw_ein"))
        raws = part if raws is None else raws.union(part)
    # One distinct over the union: partial aggregation runs before the single shuffle.
    return raws.distinct().select("raw_ein", normalize_ein("raw_ein").alias("ein"))


def ein_squeeze_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw employee EIN with the roster's light cleanup."""
    raw = _distinct_values(TableFolder(spark, tables_dir).feed("employees"), "company_ein", "raw_ein")
    return raw.select("raw_ein", squeeze_ein("raw_ein").alias("squeezed"))


def lenient_start_date_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw employee start date text parsed to a UTC timestamp."""
    raw = _distinct_values(TableFolder(spark, tables_dir).feed("employees"), "start_date",
                           "raw_start_date")
    return raw.select("raw_start_date", lenient_timestamp("raw_start_date").alias("start_ts"))
