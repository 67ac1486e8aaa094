"""Roster operators on small employee tables built here (names and addresses are made up)."""

from __future__ import annotations

import datetime as dt

from benefitlens.operators import reconcile

EMP = "person_id long, full_name string, title string, email string, company_ein string, start_date string, notes string"
COMPANIES = "company_ein string, company_name string, domain string"


def _companies(spark):
    return spark.createDataFrame([("11-1111111", "acme", "acme.example"),
                                  ("22-2222222", "blue", "blue.example"),
                                  ("33-3333333", "empty", "empty.example")], COMPANIES)


def _employees(spark):
    return spark.createDataFrame([
        (1, "A", None, "a@acme.example", "22-2222222", None, None),
        (2, "B", None, " B@ACME.example ", None, None, None),
        (3, "C", None, "c@other.example", "22-2222222", None, None),
        (4, "D", None, "not-an-email", "22 2222222", None, None),
        (5, "E", None, None, "11-1111111", None, None),
        (6, "F", None, "a@acme.example", None, None, None),
    ], EMP)


def _expected(spark, rows):
    return spark.createDataFrame(rows, "company_ein string, expected long")


def test_domain_first_and_explicit_first_resolution(spark):
    rows = reconcile.roster_rows(_employees(spark))
    domain_first = {(r.person_id, r.company_ein) for r in
                    reconcile.resolve_company(rows, _companies(spark)).collect()}
    explicit_first = {(r.person_id, r.company_ein) for r in
                      reconcile.resolve_company(rows, _companies(spark), reconcile.EXPLICIT_FIRST).collect()}
    assert (1, "11-1111111") in domain_first and (1, "22-2222222") in explicit_first
    assert (4, "222222222") in domain_first


def test_counts_distinct_normalised_emails(spark):
    rows = reconcile.resolve_company(reconcile.roster_rows(_employees(spark)), _companies(spark))
    observed = {r.company_ein: r.observed for r in reconcile.observed_headcount(rows).collect()}
    assert observed == {"11-1111111": 2, "22-2222222": 1, "222222222": 1}


def test_report_grades_and_keeps_expected_companies_only(spark):
    expected = _expected(spark, [("11-1111111", 10), ("22-2222222", 0), ("33-3333333", 5),
                                 ("44-4444444", 3)])
    report = {r.company_name: r for r in
              reconcile.roster_reconciliation(_employees(spark), _companies(spark), expected).collect()}
    assert set(report) == {"acme", "blue", "empty"}
    assert report["acme"].observed == 2 and abs(report["acme"].pct_diff + 0.8) < 1e-12
    assert report["acme"].severity == "High"
    assert report["blue"].pct_diff is None and report["blue"].severity == "Unknown"
    assert report["empty"].observed == 0 and report["empty"].severity == "Unknown"


def test_approximate_counts_stay_close(spark):
    rows = [(i, "x", None, f"p{i}@acme.example", None, None, None) for i in range(3000)]
    employees = spark.createDataFrame(rows, EMP)
    expected = _expected(spark, [("11-1111111", 3000)])
    exact = reconcile.roster_reconciliation(employees, _companies(spark), expected).collect()[0]
    approx = reconcile.roster_reconciliation(employees, _companies(spark), expected,
                                             approximate=True).collect()[0]
    assert exact.observed == 3000
    assert abs(approx.observed - exact.observed) <= max(1, 0.02 * exact.observed)


def test_headcount_of_companies_that_nobody_expected(spark):
    rows = reconcile.resolve_company(reconcile.roster_rows(_employees(spark)), _companies(spark))
    found = reconcile.unexpected_companies(reconcile.observed_headcount(rows), _expected(spark, [("11-1111111", 2)]), _companies(spark))
    assert {(r.company_ein, r.observed) for r in found.collect()} == {("22-2222222", 1), ("222222222", 1)}


def test_trend_counts_each_person_once_from_their_first_month(spark):
    month = lambda m: dt.date(2024, m, 1)
    rows = [("E1", "a", month(1)), ("E1", "b", month(1)), ("E1", "a", month(3)), ("E1", "c", month(3)), ("E2", "a", month(3))]
    trend = reconcile.roster_trend(spark.createDataFrame(rows, "company_ein string, email_norm string, start_month date"))
    assert sorted(tuple(r) for r in trend.collect()) == [
        ("E1", month(1), 2, 2), ("E1", month(3), 1, 3), ("E2", month(3), 1, 1)]
