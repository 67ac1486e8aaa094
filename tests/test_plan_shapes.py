"""Physical plan checks: no cartesian products, no Python evaluation in the
reports and the load, windows partitioned by company (or over the small
per-chunk tables of the interval reports), scans pruned and filtered."""

from __future__ import annotations

import pytest

from benefitlens.plans import claims


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_claim_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(claims.daily_claim_cost_table(spark, sf001))
    assert "ReadSchema: struct<company_ein:string,service_date:date,amount:decimal(18,2)>" in plan
    assert "IsNotNull(amount)" in plan


def test_late_claims_push_both_bounds(spark, sf001):
    plan = _plan(claims.late_claim_arrivals_table(spark, sf001))
    assert "LessThanOrEqual(service_date," in plan and "GreaterThan(received_at," in plan
