"""One overview row per company, from the reports on coverage, cost and headcount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.functions.grading import relative_change, severity
from benefitlens.plans import claims, coverage, roster
from benefitlens.sources.tables import TableFolder

SPIKE_THRESHOLD = 2.0
RECENT_DAYS = 365


def company_review_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed company with its coverage gaps, cost spikes, headcount check and recent claim cost.

    Each report is first reduced to one row per company, so the joins never meet a large group.
    The recent cost covers the ``RECENT_DAYS`` up to the latest claim of any company.
    """
    t = TableFolder(spark, tables_dir)
    gaps = (coverage.coverage_gaps_detail_report(spark, tables_dir).groupBy("company_ein")
            .agg(F.count("*").alias("gaps"), F.max("gap_length_days").cast("long").alias("longest_gap_days")))
    spikes = (claims.rolling_cost_baseline_table(spark, tables_dir).where(F.col("pct_change") > SPIKE_THRESHOLD)
              .groupBy("company_ein").agg(F.count("*").alias("spike_days"), F.max("window_end").alias("last_spike")))
    latest = claims.claims_required_fields_table(spark, tables_dir).agg(F.max("service_date")).first()[0]
    recent = (claims.daily_claim_cost_table(spark, tables_dir)
              .where(F.col("service_date") > F.date_sub(F.lit(latest).cast("date"), RECENT_DAYS))
              .groupBy("company_ein").agg(F.sum("daily_cost").alias("recent")))
    expected = t.table("expected_roster").select("company_ein", F.col("expected").cast("long").alias("expected"))
    rows = t.table("companies").select("company_ein", "company_name")
    for report in (gaps, spikes, expected, roster.distinct_headcount_table(spark, tables_dir), recent):
        rows = rows.join(report, "company_ein", "left")
    counted = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    difference = relative_change("observed", "expected")        # null if nobody was observed
    return rows.select("company_ein", "company_name", counted("gaps"), "longest_gap_days", counted("spike_days"), "last_spike",
                       "expected", counted("observed"), difference.alias("pct_diff"), severity(difference).alias("severity"),
                       F.coalesce("recent", F.lit(0)).cast("decimal(28,2)").alias("recent_claim_cost"))
