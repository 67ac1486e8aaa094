"""Roster and company-resolution jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.functions.ein import normalize_ein, squeeze_ein
from benefitlens.functions.text import clean_email, load_domain, roster_domain, roster_email
from benefitlens.functions.time import lenient_timestamp, utc_date
from benefitlens.operators import reconcile
from benefitlens.operators.joins import left_join_spreading_nulls
from benefitlens.plans.quality import clean_validate_source
from benefitlens.sources.lookup import load_domain_lookup
from benefitlens.sources.tables import TableFolder


def roster_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected against observed headcount per expected company, graded."""
    t = TableFolder(spark, tables_dir)
    return reconcile.roster_reconciliation(t.feed("employees"), t.table("companies"),
                                           t.table("expected_roster"))


def roster_explicit_first_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster report with the row's own EIN taking precedence over the domain."""
    t = TableFolder(spark, tables_dir)
    return reconcile.roster_reconciliation(t.feed("employees"), t.table("companies"),
                                           t.table("expected_roster"),
                                           prefer=reconcile.EXPLICIT_FIRST)


def roster_approx_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster report with approximate distinct email counts."""
    t = TableFolder(spark, tables_dir)
    return reconcile.roster_reconciliation(t.feed("employees"), t.table("companies"),
                                           t.table("expected_roster"), approximate=True)


def roster_from_clean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster report counted over the load's valid, cleaned employees."""
    t = TableFolder(spark, tables_dir)
    valid, _ = clean_validate_source(spark, tables_dir, "employees")
    observed = reconcile.observed_headcount(valid, email_col="email")
    return reconcile.reconcile(observed, t.table("expected_roster"), t.table("companies"))


def distinct_headcount_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct normalised emails per resolved company EIN."""
    t = TableFolder(spark, tables_dir)
    resolved = reconcile.resolve_company(reconcile.roster_rows(t.feed("employees")),
                                         t.table("companies"))
    return reconcile.observed_headcount(resolved)


def roster_unexpected_companies_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed companies that have no expected headcount."""
    t = TableFolder(spark, tables_dir)
    observed = distinct_headcount_table(spark, tables_dir)
    return reconcile.unexpected_companies(observed, t.table("expected_roster"), t.table("companies"))


def employee_ein_domain_first_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's EIN resolved the roster's way (domain's company first)."""
    t = TableFolder(spark, tables_dir)
    employees = t.feed("employees")
    norm = roster_email("email")
    rows = employees.select("person_id",
                            F.when(F.col("email").isNotNull(), roster_domain(norm)).alias("domain"),
                            squeeze_ein("company_ein").alias("row_ein"),
                            F.lit(None).cast("string").alias("email_norm"))
    resolved = reconcile.resolve_company(rows, t.table("companies"))
    return resolved.select("person_id", "company_ein").distinct()


def employee_ein_explicit_first_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's EIN resolved the load's way (own normalised EIN first,
    then the lookup EIN of the clean email's domain)."""
    t = TableFolder(spark, tables_dir)
    lookup = load_domain_lookup(t.table("domain_lookup")).select(
        F.col("domain").alias("lookup_domain"), F.col("company_ein").alias("lookup_ein"))
    rows = t.feed("employees").select(
        "person_id", load_domain(clean_email("email")).alias("domain"),
        normalize_ein("company_ein").alias("own_ein"))
    # Only rows without an EIN of their own look up the domain.
    keyed = rows.withColumn("_lookup_domain", F.when(F.col("own_ein").isNull(), F.col("domain")))
    joined = left_join_spreading_nulls(keyed, lookup, "_lookup_domain", "lookup_domain")
    return joined.select("person_id",
                         F.coalesce("own_ein", "lookup_ein").alias("company_ein")).distinct()


def ein_domain_conflicts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose stated EIN differs from the EIN of their email domain."""
    t = TableFolder(spark, tables_dir)
    lookup = (load_domain_lookup(t.table("domain_lookup"))
              .where(F.col("company_ein").isNotNull())
              .select(F.col("domain").alias("lookup_domain"),
                      F.col("company_ein").alias("domain_ein")))
    rows = (t.feed("employees")
            .select("person_id", load_domain(clean_email("email")).alias("domain"),
                    normalize_ein("company_ein").alias("stated_ein"))
            .where(F.col("stated_ein").isNotNull() & F.col("domain").isNotNull()))
    joined = rows.join(lookup, rows["domain"] == lookup["lookup_domain"], "inner")
    return (joined.where(F.col("stated_ein") != F.col("domain_ein"))
            .select("person_id", "domain", "stated_ein", "domain_ein").distinct())


def roster_trend_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster growth: new and running distinct employees per company and
    month of start date, companies resolved the roster's way (domain first)."""
    t = TableFolder(spark, tables_dir)
    month = F.trunc(utc_date(lenient_timestamp("start_date")), "month").alias("start_month")
    rows = reconcile.roster_rows(t.feed("employees"), extra=[month])
    return reconcile.roster_trend(reconcile.resolve_company(rows, t.table("companies")))
