"""The company overview against the reports that it sums up."""

from __future__ import annotations

import datetime as dt

from benefitlens.plans import claims, coverage, roster
from benefitlens.plans.review import company_review_table


def test_overview_agrees_with_the_reports(spark, sf001):
    rows = [r.asDict() for r in company_review_table(spark, sf001).collect()]
    listed = {r["company_ein"] for r in rows}
    assert len(rows) == len(listed) == spark.read.parquet(f"{sf001}/companies.parquet").count()
    gaps = [g for g in coverage.coverage_gaps_detail_report(spark, sf001).collect() if g["company_ein"] in listed]
    assert sum(r["gaps"] for r in rows) == len(gaps) > 0
    assert max(r["longest_gap_days"] or 0 for r in rows) == max(g["gap_length_days"] for g in gaps)
    spikes = claims.cost_spikes_report(spark, sf001).collect()
    assert sum(r["spike_days"] for r in rows) == len(spikes) > 0
    assert max(r["last_spike"] for r in rows if r["last_spike"]) == max(s["window_end"] for s in spikes)
    checked = {(r["company_name"], r["expected"], r["observed"], r["pct_diff"], r["severity"]) for r in rows if r["expected"] is not None}
    assert checked == {tuple(r) for r in roster.roster_reconciliation_report(spark, sf001).collect()}
    assert all((r["pct_diff"], r["severity"]) == (None, "Unknown") for r in rows if r["expected"] is None)
    daily = claims.daily_claim_cost_table(spark, sf001).collect()
    since = max(d["service_date"] for d in daily) - dt.timedelta(days=364)
    for row in rows:
        assert row["recent_claim_cost"] == sum(d["daily_cost"] for d in daily
                                               if d["company_ein"] == row["company_ein"] and d["service_date"] >= since)
