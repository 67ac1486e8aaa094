"""The attribute cache with a provider made up for the test, which notes each call in a file."""

from __future__ import annotations

import datetime as dt
import os

from benefitlens.sources.attribute_cache import ANSWERS, AttributeCache


class Provider:
    def __init__(self, log: str):
        self.log = log

    def __call__(self, domain: str) -> dict | None:
        with open(self.log, "a") as f:
            f.write(domain + "\n")
        if domain == "down.example":
            raise ConnectionError("made-up outage")
        return None if domain == "none.example" else {"industry": "Baking", "headcount": 7}


def test_provider_is_asked_once_however_often_answers_are_read(spark, scratch):
    log = os.path.join(scratch, "calls")
    calls = lambda: sorted(open(log).read().split())
    cache = AttributeCache(spark, f"{scratch}/cache", waits=(0, 0))
    cache.start(spark.createDataFrame([("old.example", "Farming", None, "3", dt.datetime(2024, 1, 1))], ANSWERS))
    domains = spark.createDataFrame([(d,) for d in ("new.example", "old.example", "down.example", None, "new.example")], "domain string")
    for run in (1, 2):
        answers = cache.refresh(domains, Provider(log), callers=2)
        for _ in range(2):
            assert {(r["domain"], r["industry"], r["headcount"], r["run"]) for r in answers.collect()} == {
                ("old.example", "Farming", "3", 0), ("new.example", "Baking", "7", 1)}
        assert calls() == ["down.example"] * 3 * run + ["new.example"]
    assert {(r["run"], r["domain"], r["attempts"], r["answered"]) for r in cache.asked().collect()} == {
        (1, "new.example", 1, True), (1, "down.example", 3, False), (2, "down.example", 3, False)}


def test_answers_of_a_stopped_run_are_kept(spark, scratch, monkeypatch):
    log = os.path.join(scratch, "calls")
    cache = AttributeCache(spark, f"{scratch}/cache", waits=())
    domains = spark.createDataFrame([("new.example",), ("none.example",)], "domain string")
    with monkeypatch.context() as stopped:
        stopped.setattr(AttributeCache, "_add_answers", lambda *_: None)
        assert cache.refresh(domains, Provider(log)).count() == 0
    assert cache.refresh(domains, Provider(log)).count() == 1
    assert sorted(open(log).read().split()) == ["new.example", "none.example", "none.example"]
