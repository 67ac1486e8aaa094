"""Employees without a plan, against a day-by-day count. Plans and people are made up."""

from __future__ import annotations

import datetime as dt
import random

from benefitlens.operators.uncovered import count_uncovered, coverage_breaks

DAY0 = dt.date(2023, 1, 1)
PLANS = "company_ein string, plan_type string, start_date date, end_date date"
PEOPLE = "person_id long, company_ein string, employed_from date"


def _day(n):
    return None if n is None else DAY0 + dt.timedelta(days=n)


def _expected(plans, people):
    covered = {}
    for company, kind, start, end in plans:
        days = range(start, (400 if end is None else end) + 1)
        covered.setdefault((company, kind.strip().lower()), set()).update(days)
    rows = set()
    for (company, kind), days in covered.items():
        days = sorted(days)
        for low, high in zip(days, days[1:]):
            if high - low > 7:
                worked = [sum(1 for d in range(low + 1, high) if start is None or start <= d)
                          for _, employer, start in people if employer == company]
                rows.add((company, kind, _day(low), _day(high), high - low, sum(1 for w in worked if w), sum(worked)))
    return rows


def test_equals_a_count_by_days(spark):
    pick = random.Random(11)
    plans = []
    for company in "ABCD":
        for _ in range(14):
            start = pick.randrange(300)
            plans.append((company, pick.choice(["Medical", " medical", "Dental"]), start, start + pick.randrange(-3, 25)))
    plans += [("D", "Dental", 320, None), ("D", "Dental", 360, 365), plans[0], ("E", "Vision", 0, 10), ("E", "Vision", 18, 20),
              ("E", "Vision", 27, 28)]
    people = [(i, pick.choice(["A", "B", "C", None]), pick.choice([None, *range(-20, 330)])) for i in range(200)]
    people += [(900, "E", 17), (901, "E", 18), (902, "E", 10), (903, "E", None)]
    expected = _expected(plans, people)
    breaks = coverage_breaks(spark.createDataFrame([(c, k, _day(s), _day(e)) for c, k, s, e in plans], PLANS))
    got = count_uncovered(breaks, spark.createDataFrame([(i, c, _day(s)) for i, c, s in people], PEOPLE))
    assert {tuple(r) for r in got.collect()} == expected
    assert got.count() == len(expected) > 12 and any(r[0] == "D" and r[5] == 0 for r in expected)


def test_no_employees_or_plans(spark):
    plans = spark.createDataFrame([("A", "x", _day(0), _day(1)), ("A", "x", _day(20), None)], PLANS)
    nobody = spark.createDataFrame([], PEOPLE)
    assert [tuple(r)[4:] for r in count_uncovered(coverage_breaks(plans), nobody).collect()] == [(19, 0, 0)]
    assert count_uncovered(coverage_breaks(plans.limit(0)), nobody).count() == 0
