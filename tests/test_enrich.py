"""Attribute fetching with providers made up for the test."""

from __future__ import annotations

import datetime as dt

from benefitlens.operators.enrich import enrich_by_domain, fetch_attributes, refresh_attribute_table
from benefitlens.sources.lookup import EnrichmentDefaults

ATTRS = "domain string, industry string, revenue string, headcount string, fetched_at timestamp"


class FailsFirst:
    """Made-up provider: fails the first ``failures`` calls per domain."""

    def __init__(self, failures: int):
        self.failures = failures
        self.calls: dict[str, int] = {}

    def __call__(self, domain: str) -> dict:
        self.calls[domain] = self.calls.get(domain, 0) + 1
        if self.calls[domain] <= self.failures:
            raise ConnectionError("made-up outage")
        return {"industry": "Tech", "revenue": "5M", "headcount": 12}


def _cached(spark):
    return spark.createDataFrame([("old.example", "Farming", None, "3",
                                   dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))], ATTRS)


def _domains(spark):
    return spark.createDataFrame([("new.example",), ("old.example",), (None,), ("new.example",)],
                                 "domain string")


def test_two_failures_then_an_answer(spark):
    got = fetch_attributes(_domains(spark), _cached(spark), FailsFirst(2), waits=(0, 0, 0)).collect()
    assert [(r.domain, r.industry, r.headcount) for r in got] == [("new.example", "Tech", "12")]


def test_three_failures_leave_the_domain_out(spark):
    table = refresh_attribute_table(_domains(spark), _cached(spark), FailsFirst(3), waits=(0, 0, 0))
    assert sorted(r.domain for r in table.collect()) == ["old.example"]


def test_enrich_falls_back_to_defaults(spark):
    rows = spark.createDataFrame([(1, "old.example"), (2, "other.example"), (3, None)],
                                 "person_id long, company_domain string")
    got = {r.person_id: (r.enrich_industry, r.enrich_revenue) for r in
           enrich_by_domain(rows, _cached(spark), EnrichmentDefaults("Unclassified", "n/a", None)).collect()}
    assert got == {1: ("Farming", None), 2: ("Unclassified", "n/a"), 3: ("Unclassified", "n/a")}
