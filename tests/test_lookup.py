"""Domain lookup and defaults loading on small tables built here."""

from __future__ import annotations

import pytest

from benefitlens.sources.lookup import (
    EnrichmentDefaults, company_directory, load_domain_lookup, load_enrichment_defaults,
    lookup_conflicts,
)

RAW = "pos long, domain string, company_ein string"


def test_largest_position_wins_even_when_blank(spark):
    raw = spark.createDataFrame([(5, "A.example", "111111111"), (9, " a.example\t", " "),
                                 (2, "b.example", "22-2222222"), (1, "B.EXAMPLE", "x")], RAW)
    got = {r.domain: r.company_ein for r in load_domain_lookup(raw).collect()}
    assert got == {"a.example": None, "b.example": "22-2222222"}
    conflicts = {r.domain: tuple(r)[1:] for r in lookup_conflicts(raw).collect()}
    assert conflicts == {"a.example": (2, 1, None, 5, 9), "b.example": (2, 2, "22-2222222", 1, 2)}
    names = {r.domain: r.company_name for r in company_directory(load_domain_lookup(raw)).collect()}
    assert names == {"b.example": "b"}


def test_defaults_table(spark):
    schema = "industry string, revenue string, headcount string"
    assert load_enrichment_defaults(spark.createDataFrame([], schema)) == EnrichmentDefaults("Unknown", None, None)
    one = spark.createDataFrame([("Tech", "10M", "5")], schema)
    assert load_enrichment_defaults(one) == EnrichmentDefaults("Tech", "10M", "5")
    with pytest.raises(ValueError):
        load_enrichment_defaults(spark.createDataFrame([("a", None, None), ("b", None, None)], schema))
