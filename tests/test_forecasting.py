"""Claim cost forecasts: worked values, what they may learn from, and their error. Amounts are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from benefitlens.operators.forecasting import forecast_costs
from benefitlens.plans.claims import claim_cost_forecast_table

CLAIMS = "company_ein string, service_date date, amount decimal(18,2), received_at timestamp"


def _claim(company, year, amount, received=None, month=1):
    day = dt.date(year, month, 1)
    at = dt.datetime(received or year, month, 2, tzinfo=dt.timezone.utc)
    return company, day, None if amount is None else Decimal(amount), at


HISTORY = [_claim("A", 2022, 10), _claim("A", 2022, 20), _claim("A", 2023, 30), _claim("A", 2023, 20),
           _claim("B", 2022, 200), _claim("B", 2023, 240), _claim("C", 2023, 100)]
LATER = [_claim("A", 2024, 70), _claim("B", 2023, 9000, received=2024), _claim("D", 2024, 5), _claim("D", 2025, 6)]


def _forecasts(spark, rows):
    return {r["company_ein"]: r for r in forecast_costs(spark.createDataFrame(rows, CLAIMS), 2024).collect()}


def test_worked_forecast(spark):
    got = _forecasts(spark, HISTORY + LATER + [_claim("A", 2023, None)])
    groups = {"A": [10, 20, 30, 20], "B": [200, 240], "C": [100]}
    every = [x for g in groups.values() for x in g]
    mean = sum(every) / len(every)
    own = {c: sum(g) / len(g) for c, g in groups.items()}
    within = sum((x - own[c]) ** 2 for c, g in groups.items() for x in g) / (len(every) - len(groups))
    apart = sum(len(g) * (own[c] - mean) ** 2 for c, g in groups.items()) - (len(groups) - 1) * within
    between = apart / (len(every) - sum(len(g) ** 2 for g in groups.values()) / len(every))
    years = (dt.date(2024, 1, 1) - dt.date(2022, 1, 1)).days / 365.25
    for company, g in groups.items():
        weight = len(g) * between / (len(g) * between + within)
        assert 0 < weight < 1
        expected = len(g) / years * (weight * own[company] + (1 - weight) * mean)
        assert got[company]["forecast_cost"] == pytest.approx(expected)
    assert got["D"]["forecast_cost"] == pytest.approx(mean)
    costs = {c: (r["prior_cost"], r["actual_cost"]) for c, r in got.items()}
    assert costs == {"A": (50, 70), "B": (240, 0), "C": (100, 0), "D": (0, 5)}


def test_later_claims_change_no_forecast(spark):
    before, after = _forecasts(spark, HISTORY), _forecasts(spark, HISTORY + LATER)
    assert all(after[c]["forecast_cost"] == before[c]["forecast_cost"] for c in "ABC")


def test_little_or_no_history(spark):
    assert _forecasts(spark, []) == {}
    assert _forecasts(spark, [_claim("A", 2024, 9)])["A"]["forecast_cost"] == 0.0
    assert _forecasts(spark, [_claim("A", 2023, 9)])["A"]["forecast_cost"] == pytest.approx(9.0)


def test_better_than_repeating_the_last_year(spark, sf01):
    error = lambda name: F.sum(F.abs(F.col(name).cast("double") - F.col("actual_cost").cast("double"))).alias(name)
    got = claim_cost_forecast_table(spark, sf01).agg(error("forecast_cost"), error("prior_cost")).first()
    assert got["forecast_cost"] <= 0.9 * got["prior_cost"]
