"""Cleaning, validation and de-duplication on small feeds built here
(people, addresses and EINs are made up for the test)."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from benefitlens.operators.quality import annotate, distinct_valid_rows, error_rows, store_annotated, told_columns
from benefitlens.sources.lookup import EnrichmentDefaults, load_domain_lookup

EMP = ("person_id long, full_name string, title string, email string, company_ein string, "
       "start_date string, notes string, __pos__ long")
PLANS = "company_ein string, plan_type string, carrier_name string, start_date date, end_date date, __pos__ long"
DEFAULTS = EnrichmentDefaults("Unclassified", "n/a", "n/a")


def _lookup(spark):
    raw = spark.createDataFrame([(0, "ACME.example ", "111111111"), (1, "blue.example", "22-2222222"),
                                 (2, " acme.example", "11 1111111")], "pos long, domain string, company_ein string")
    return load_domain_lookup(raw)


def _attributes(spark):
    return spark.createDataFrame([("acme.example", "Software", None, "120")],
                                 "domain string, industry string, revenue string, headcount string")


def _employees(spark):
    rows = [
        (1, "A", None, "a@acme.example", " ", None, None, 0),          # blank EIN, listed domain
        (2, "B", None, "bad email", None, None, None, 1),              # both rules fail
        (3, "C", None, "c@nowhere.example", None, None, None, 2),      # unlisted domain, no EIN
        (4, "D", None, "d@blue.example", "pending", None, None, 3),    # placeholder EIN passes
        (5, "E", None, "e@acme.example", "33-3333333", None, None, 4),
        (5, "E", None, "e@acme.example", "33-3333333", None, None, 5), # exact repeat
        (6, "F", None, "F@ACME.example", "333333333", None, None, 6),
    ]
    return spark.createDataFrame(rows, EMP)


def test_employee_cleaning_and_errors(spark):
    annotated = annotate("employees", _employees(spark), DEFAULTS, _lookup(spark), _attributes(spark))
    valid = {r["__rowid__"]: r for r in distinct_valid_rows(annotated).collect()}
    assert set(valid) == {"0", "3", "4", "6"}
    assert valid["0"].company_ein == "11-1111111"
    assert valid["3"].company_ein == "pending"
    assert (valid["0"].enrich_industry, valid["0"].enrich_revenue) == ("Software", None)
    assert valid["3"].enrich_industry == "Unclassified"
    assert valid["6"].email == "f@acme.example" and valid["6"].company_ein == "33-3333333"
    errors = sorted(tuple(r) for r in error_rows(annotated).collect())
    assert errors == [("1", "company_ein", "missing_ein_infer_failed", "employees"),
                      ("1", "email", "invalid_or_missing_email", "employees"),
                      ("2", "company_ein", "missing_ein_infer_failed", "employees")]


def test_repeat_keeps_the_first_position(spark):
    annotated = annotate("employees", _employees(spark), DEFAULTS, _lookup(spark), _attributes(spark))
    rows = distinct_valid_rows(annotated).where(F.col("person_id") == 5).collect()
    assert [r["__rowid__"] for r in rows] == ["4"]


def test_source_without_email_gets_defaults_and_no_email_rule(spark):
    import datetime as dt
    day = dt.date(2022, 1, 1)
    plans = spark.createDataFrame([("11 1111111", "Medical", "A", day, None, 0),
                                   (None, "Dental", "B", day, None, 1),
                                   ("  ", "Vision", "C", day, None, 2)], PLANS)
    annotated = annotate("plans", plans, DEFAULTS)
    valid = distinct_valid_rows(annotated).collect()
    assert [(r.company_ein, r.company_domain, r.enrich_industry) for r in valid] == [
        ("11-1111111", None, "Unclassified")]
    assert sorted(r.row_id for r in error_rows(annotated).collect()) == ["1", "2"]
    assert {r.field for r in error_rows(annotated).collect()} == {"company_ein"}


def test_processed_rows_split_into_valid_rejected_and_repeats(spark):
    annotated = annotate("employees", _employees(spark), DEFAULTS, _lookup(spark), _attributes(spark))
    total = annotated.count()
    rejected = annotated.where(F.size("__errors__") > 0).count()
    valid = distinct_valid_rows(annotated).count()
    assert total == valid + rejected + 1


def test_stored_rows_group_without_columns_that_have_one_value(spark):
    day = dt.date(2024, 1, 1)
    plans = spark.createDataFrame([("111111111", "Dental", "C", day, None, 0), ("11-1111111", "Dental", "C", day, None, 1),
                                   (None, "Vision", "C", day, None, 2)], PLANS)
    annotated = annotate("plans", plans, DEFAULTS)
    folder = f"{tempfile.mkdtemp(prefix='checked-')}/plans"
    stored = store_annotated(annotated, "plans", DEFAULTS, folder)
    assert stored.columns == annotated.columns and sorted(stored.collect(), key=str) == sorted(annotated.collect(), key=str)
    assert spark.read.parquet(folder).columns == [*plans.columns, "__errors__"]
    valid = distinct_valid_rows(stored, told_columns("plans", stored.columns, DEFAULTS))
    assert [tuple(r) for r in valid.collect()] == [tuple(r) for r in distinct_valid_rows(annotated).collect()]
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    keys = next(line for line in plan.splitlines() if "Aggregate [" in line).split("Aggregate [")[1].split("]")[0]
    assert [k.split("#")[0].strip() for k in keys.split(",")] == ["company_ein", "plan_type", "carrier_name", "start_date", "end_date"]


def test_company_domain_is_told_by_the_stored_email(spark):
    folder = f"{tempfile.mkdtemp(prefix='checked-')}/employees"
    annotated = annotate("employees", _employees(spark), DEFAULTS, _lookup(spark), _attributes(spark))
    stored = store_annotated(annotated, "employees", DEFAULTS, folder)
    assert "company_domain" not in spark.read.parquet(folder).columns
    assert sorted(stored.collect(), key=str) == sorted(annotated.collect(), key=str)
    valid = distinct_valid_rows(stored, told_columns("employees", stored.columns, DEFAULTS))
    assert sorted(valid.collect(), key=str) == sorted(distinct_valid_rows(annotated).collect(), key=str)
