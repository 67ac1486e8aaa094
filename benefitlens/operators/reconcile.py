"""Roster reconciliation: resolve each employee to a company, count distinct
emails per company and compare with the expected headcount.

The roster rules are deliberately light: emails are trimmed and lower-cased
but not validated, and the row's own EIN is squeezed but not reformatted.
Two precedence rules are offered: the email domain's company first (the
roster's default) or the row's own EIN first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.functions.ein import squeeze_ein
from benefitlens.functions.grading import DEFAULT_BANDS, severity
from benefitlens.functions.text import roster_domain, roster_email
from benefitlens.operators.joins import left_join_spreading_nulls

DOMAIN_FIRST = "domain"
EXPLICIT_FIRST = "explicit"


def roster_rows(employees: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Employees with an email: ``person_id, email_norm, domain, row_ein``
    and any ``extra`` columns."""
    norm = roster_email("email")
    return (employees.where(F.col("email").isNotNull())
            .select("person_id",
                    norm.alias("email_norm"),
                    roster_domain(norm).alias("domain"),
                    squeeze_ein("company_ein").alias("row_ein"),
                    *extra))


def resolve_company(rows: DataFrame, companies: DataFrame, prefer: str = DOMAIN_FIRST) -> DataFrame:
    """Attach ``company_ein`` to roster rows.

    ``domain``: each companies row whose domain equals the email domain
    gives one resolved row; without one the row's own EIN is used.
    ``explicit``: the row's EIN when present, otherwise each companies row of
    the email domain. The companies side is a dimension keyed by domain; the
    optimizer broadcasts it when small and splits skewed domains otherwise,
    and rows that look nothing up are spread rather than sent to one task.
    """
    dims = companies.select(F.col("domain").alias("c_domain"),
                            F.col("company_ein").alias("c_ein"))
    if prefer == DOMAIN_FIRST:
        joined = left_join_spreading_nulls(rows, dims, "domain", "c_domain")
        resolved = F.coalesce("c_ein", "row_ein")
    elif prefer == EXPLICIT_FIRST:
        # Only rows without an EIN of their own look up the domain.
        keyed = rows.withColumn("_lookup_domain", F.when(F.col("row_ein").isNull(), F.col("domain")))
        joined = left_join_spreading_nulls(keyed, dims, "_lookup_domain", "c_domain")
        resolved = F.coalesce("row_ein", "c_ein")
    else:
        raise ValueError(f"unknown precedence {prefer!r}")
    return joined.select(*rows.columns, resolved.alias("company_ein"))


def observed_headcount(resolved: DataFrame, email_col: str = "email_norm",
                       approximate: bool = False) -> DataFrame:
    """Distinct emails per non-null resolved EIN: ``company_ein, observed``.

    The exact count is planned as a two-level aggregation (distinct pairs,
    then counts), so one very large company does not land in a single task
    with all its rows. ``approximate`` uses theta sketches instead, which are
    exact up to 65,536 emails and within about 0.4% (one sigma) beyond.
    """
    rows = resolved.where(F.col("company_ein").isNotNull())
    count = (F.theta_sketch_estimate(F.theta_sketch_agg(email_col, 16)) if approximate
             else F.count_distinct(email_col))
    return (rows.groupBy("company_ein")
            .agg(count.cast("long").alias("observed")))


def reconcile(observed: DataFrame, expected: DataFrame, companies: DataFrame,
              bands: tuple[float, float, float] = DEFAULT_BANDS) -> DataFrame:
    """Grade expected against observed headcount for every expected company.

    One row per ``expected`` row whose EIN is in ``companies``; companies
    that are only observed are left out. ``pct_diff`` is null when expected
    is 0 or nothing was observed; ``observed`` is then shown as 0. Ordered by
    company name.
    """
    names = companies.select("company_ein", "company_name")
    compared = (expected.select("company_ein", F.col("expected").cast("long").alias("expected"))
                .join(observed, "company_ein", "left"))
    pct = F.when((F.col("expected") != 0) & F.col("observed").isNotNull(),
                 (F.col("observed") - F.col("expected")).cast("double")
                 / F.col("expected").cast("double"))
    graded = compared.withColumn("pct_diff", pct)
    return (graded.join(names, "company_ein", "inner")
            .orderBy(F.col("company_name").asc_nulls_last(), F.col("company_ein").asc_nulls_last())
            .select("company_name", "expected",
                    F.coalesce("observed", F.lit(0)).cast("long").alias("observed"),
                    "pct_diff", severity("pct_diff", bands).alias("severity")))


def roster_reconciliation(employees: DataFrame, companies: DataFrame, expected: DataFrame,
                          prefer: str = DOMAIN_FIRST, approximate: bool = False,
                          bands: tuple[float, float, float] = DEFAULT_BANDS) -> DataFrame:
    """The roster report over the raw employees feed."""
    resolved = resolve_company(roster_rows(employees), companies, prefer)
    return reconcile(observed_headcount(resolved, approximate=approximate),
                     expected, companies, bands)


def unexpected_companies(observed: DataFrame, expected: DataFrame, companies: DataFrame) -> DataFrame:
    """Observed companies without an expected headcount, with their name if listed."""
    names = companies.select("company_ein", "company_name")
    return (observed.join(expected.select("company_ein"), "company_ein", "left_anti")
            .join(names, "company_ein", "left")
            .select("company_ein", "company_name", "observed"))


def roster_trend(resolved: DataFrame, month_col: str = "start_month") -> DataFrame:
    """New and running distinct employees per resolved company and month.

    Each distinct email of a company counts once, in the month of its
    earliest start date at that company; rows without a resolved EIN or a
    readable start date are left out. ``headcount`` is the running number of
    distinct emails up to and including the month. The first aggregation is
    partial on the map side (one row per company and email), and the running
    total runs over one row per company month, so a window partition is
    bounded by the calendar, not by the size of the company.
    """
    firsts = (resolved.where(F.col("company_ein").isNotNull() & F.col(month_col).isNotNull())
              .groupBy("company_ein", "email_norm")
              .agg(F.min(month_col).alias("month")))
    monthly = firsts.groupBy("company_ein", "month").agg(F.count(F.lit(1)).alias("new_employees"))
    so_far = Window.partitionBy("company_ein").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    return monthly.select("company_ein", "month", "new_employees",
                          F.sum("new_employees").over(so_far).alias("headcount"))
