"""Rejected rows recovered after a correction. People and EINs are made up for the test."""

from __future__ import annotations

import pytest

from benefitlens.plans.quarantine import Quarantine
from benefitlens.sources.lookup import EnrichmentDefaults

ROWS = [(1, "a@acme.example", None, 0), (2, "b@acme.example", "11-1111111", 1), (3, "broken", None, 2), (4, "c@other.example", " ", 3),
        (4, "c@other.example", " ", 4), (5, "d@nobody.example", None, 5)]


def test_replay_recovers_once_and_survives_a_stop(spark, scratch, monkeypatch):
    lookup = lambda *rows: spark.createDataFrame(rows, "domain string, company_ein string")
    attributes = spark.createDataFrame([], "domain string, industry string, revenue string, headcount string")
    quarantine = Quarantine(spark, f"{scratch}/q", "employees")
    with pytest.raises(ValueError):
        quarantine.replay(EnrichmentDefaults(), lookup(("x", "y")), attributes)
    feed = spark.createDataFrame(ROWS, "person_id long, email string, company_ein string, __pos__ long")
    quarantine.fill(feed, EnrichmentDefaults(), lookup(("acme.example", "22-2222222")), attributes)
    held = lambda: sorted((r["person_id"], r["company_ein"], len(r["__errors__"])) for r in quarantine.rejected().collect())
    assert held() == [(3, None, 2), (4, " ", 1), (4, " ", 1), (5, None, 1)]

    corrected = EnrichmentDefaults(), lookup(("acme.example", "33-3333333"), ("other.example", "44-4444444")), attributes
    with monkeypatch.context() as stopped:
        stopped.setattr(Quarantine, "_finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            quarantine.replay(*corrected)
    assert len(held()) == 4
    recovered = quarantine.replay(*corrected).collect()
    assert [(r["person_id"], r["__rowid__"], r["company_ein"]) for r in recovered] == [(4, "3", "44-4444444")]
    assert held() == [(3, None, 2), (5, None, 1)]
    assert quarantine.replay(*corrected).count() == 0 and len(held()) == 2
