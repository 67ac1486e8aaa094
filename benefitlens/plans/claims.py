"""Claim-cost jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.functions.time import midnight_utc, utc_date
from benefitlens.operators import timeseries
from benefitlens.operators.benchmark import compare_costs
from benefitlens.operators.claim_matching import match_claims
from benefitlens.operators.forecasting import forecast_costs
from benefitlens.operators.incremental import mark_literal
from benefitlens.operators.outliers import large_claims
from benefitlens.operators.quality import dedupe_with_counts, distinct_valid_rows
from benefitlens.operators.reserving import estimate_incurred
from benefitlens.plans.quality import annotated_source
from benefitlens.plans.roster import distinct_headcount_table
from benefitlens.sources.state import marks_from_table
from benefitlens.sources.tables import TableFolder


def _claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).feed("claims")


def claims_required_fields_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims carrying a company EIN, a service date and an amount."""
    return timeseries.required_fields(_claims(spark, tables_dir))


def daily_claim_cost_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact claim total per company and service day."""
    return timeseries.daily_cost(_claims(spark, tables_dir))


def rolling_claim_cost_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 90-day claim cost at every company claim day."""
    rolled = timeseries.rolling_cost(timeseries.daily_cost(_claims(spark, tables_dir)))
    return rolled.select("company_ein", "window_start", "window_end",
                         F.col("rolling_exact").cast("double").alias("current_90d_cost"))


def rolling_cost_baseline_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling 90-day cost beside its value at the previous claim day."""
    return timeseries.rolling_with_baseline(timeseries.daily_cost(_claims(spark, tables_dir)))


def cost_spikes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company days whose rolling cost is more than three times the previous claim day's."""
    t = TableFolder(spark, tables_dir)
    return timeseries.cost_spikes(t.feed("claims"), t.table("companies"))


def prior_period_spikes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost spikes judged against the preceding 90 calendar days."""
    t = TableFolder(spark, tables_dir)
    return timeseries.prior_period_spikes(t.feed("claims"), t.table("companies"))


def monthly_claim_cost_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim cost per company, claim type and month, with reversals."""
    return timeseries.monthly_cost_by_type(_claims(spark, tables_dir))


def dedupe_claims_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct claims row with its number of copies."""
    return dedupe_with_counts(_claims(spark, tables_dir))


def unknown_company_claims_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per EIN that matches no listed company (as stored).

    Claims are aggregated per EIN first, so the anti-join compares one row
    per EIN with the company list, and a very large company costs nothing
    beyond its partial aggregate.
    """
    t = TableFolder(spark, tables_dir)
    per_ein = (t.feed("claims").where(F.col("company_ein").isNotNull())
               .groupBy("company_ein")
               .agg(F.count(F.lit(1)).alias("claims"),
                    F.sum("amount").alias("total_amount"),
                    F.min("service_date").alias("first_service_date"),
                    F.max("service_date").alias("last_service_date")))
    return per_ein.join(t.table("companies").select("company_ein"), "company_ein", "left_anti")


def late_claim_arrivals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims the business-date watermark never loads: received after the
    claims mark but dated on or before it, per company EIN."""
    t = TableFolder(spark, tables_dir)
    marks = marks_from_table(t.table("load_state"))
    claims = t.feed("claims")
    empty = claims.where(F.lit(False))
    if "claims" not in marks:
        late = empty
    else:
        mark = marks["claims"].high_water_micros
        mark_day = F.date_from_unix_date(F.lit(int(mark // 86_400_000_000)))
        late = claims.where(F.col("company_ein").isNotNull() & F.col("service_date").isNotNull()
                            & (F.col("service_date") <= mark_day)
                            & (midnight_utc("service_date") <= mark_literal(mark))
                            & (F.col("received_at") > mark_literal(mark)))
    delay = F.datediff(utc_date("received_at"), F.col("service_date")).cast("long")
    return (late.groupBy("company_ein")
            .agg(F.count(F.lit(1)).alias("late_claims"),
                 F.sum("amount").alias("late_amount"),
                 F.max(delay).alias("max_delay_days")))


def claim_coverage_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean claim with the plan in force on its service date."""
    clean = lambda source: distinct_valid_rows(annotated_source(spark, tables_dir, source))
    return match_claims(clean("claims"), clean("plans"))


VALUATION = dt.date(2024, 12, 31)


def incurred_claims_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected final cost of every company's service months at the end of 2024."""
    return estimate_incurred(distinct_valid_rows(annotated_source(spark, tables_dir, "claims")), VALUATION)


def industry_cost_benchmark_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company's yearly claim cost per employee beside the others of its industry."""
    t = TableFolder(spark, tables_dir)
    industries = t.table("domain_attributes").where("industry IS NOT NULL").select("domain", "industry")
    members = (t.table("companies").join(industries, "domain").join(distinct_headcount_table(spark, tables_dir), "company_ein")
               .select("company_ein", "company_name", "industry", F.col("observed").alias("headcount")))
    yearly = (distinct_valid_rows(annotated_source(spark, tables_dir, "claims"))
              .where("service_date IS NOT NULL AND amount IS NOT NULL")
              .groupBy("company_ein", F.year("service_date").cast("long").alias("service_year")).agg(F.sum("amount").alias("claim_cost")))
    return compare_costs(members, yearly)


FORECAST_YEAR = 2024


def claim_cost_forecast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company's claim cost of 2024 as it could be foreseen when the year began."""
    return forecast_costs(distinct_valid_rows(annotated_source(spark, tables_dir, "claims")), FORECAST_YEAR)


def claim_outliers_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims far too large for their type, to be reviewed."""
    return large_claims(distinct_valid_rows(annotated_source(spark, tables_dir, "claims")))
