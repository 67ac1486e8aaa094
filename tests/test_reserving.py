"""Expected claim costs on a triangle worked out by hand. Amounts are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from benefitlens.operators.reserving import estimate_incurred

CLAIMS = "company_ein string, service_date date, amount decimal(18,2), received_at timestamp"


def _at(year: int, month: int, day: int = 15) -> dt.datetime:
    return dt.datetime(year, month, day, 12, tzinfo=dt.timezone.utc)


def _claim(company, month, amount, received):
    return company, dt.date(2024, month, 3), None if amount is None else Decimal(amount), received


# October: 100 at once, 50 a month later, 30 two months later. November: 200 and 40. December: 80.
ROWS = [_claim("A", 10, "60", _at(2024, 10)), _claim("B", 10, "40", _at(2024, 9)), _claim("A", 10, "50", _at(2024, 11)),
        _claim("A", 10, "30", _at(2024, 12)), _claim("A", 11, "200", _at(2024, 11)), _claim("B", 11, "40", _at(2024, 12)),
        _claim("A", 12, "80", _at(2024, 12)), _claim("A", 12, None, _at(2024, 12))]
LATE = [_claim("A", 12, "500", _at(2025, 2)), _claim("C", 11, "7", _at(2025, 1, 1))]


def test_worked_triangle(spark):
    first = (150 + 240) / (100 + 200)       # age 0 to 1, October and November
    second = 180 / 150                      # age 1 to 2, October only
    growth = {10: 1.0, 11: second, 12: first * second}
    known = {("A", 10): 140, ("B", 10): 40, ("A", 11): 200, ("B", 11): 40, ("A", 12): 80, ("C", 11): 0}
    for rows, late in ((ROWS, {}), (ROWS + LATE, {("A", 12): 500, ("C", 11): 7})):
        got = {(r["company_ein"], r["service_month"].month): r for r in
               estimate_incurred(spark.createDataFrame(rows, CLAIMS), dt.date(2024, 12, 31)).collect()}
        assert set(got) == {key for key in known if known[key] or key in late}
        for key, row in got.items():
            assert (row["known_cost"], row["late_cost"]) == (known[key], late.get(key, 0))
            assert row["growth"] == pytest.approx(growth[key[1]])
            assert row["expected_cost"] == pytest.approx(known[key] * growth[key[1]], abs=0.005)


def test_months_without_known_claims_do_not_grow(spark):
    rows = [_claim("A", 10, "0", _at(2024, 10)), _claim("A", 10, "30", _at(2024, 12))]
    got = estimate_incurred(spark.createDataFrame(rows, CLAIMS), dt.date(2024, 12, 31)).first()
    assert (got["known_cost"], got["growth"], got["expected_cost"]) == (30, 1.0, 30.0)
    assert estimate_incurred(spark.createDataFrame([], CLAIMS), dt.date(2024, 12, 31)).count() == 0
