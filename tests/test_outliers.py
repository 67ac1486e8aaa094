"""Large claims against a plain Python version. Amounts are made up."""

from __future__ import annotations

import math
import random
import statistics
from decimal import Decimal

import pytest

from benefitlens.operators.outliers import large_claims

CLAIMS = "claim_id long, company_ein string, service_date date, claim_type string, amount decimal(18,2)"


def _expected(rows):
    groups = {}
    for claim, _, _, kind, amount in rows:
        if amount is not None and amount > 0:
            groups.setdefault(None if kind is None else kind.strip().lower(), []).append((claim, math.log(amount)))
    found = {}
    for group in groups.values():
        middle = statistics.median(x for _, x in group)
        deviation = statistics.median(abs(x - middle) for _, x in group)
        if deviation:
            scores = {claim: 0.6745 * (x - middle) / deviation for claim, x in group}
            found |= {claim: (math.exp(middle), score) for claim, score in scores.items() if score > 3.5}
    return found


def test_equals_the_plain_version(spark):
    pick = random.Random(5)
    kinds = ["Dental", " dental", "DENTAL\t", "Vision", None, None, ""]
    rows = [(i, "A", None, pick.choice(kinds), Decimal(round(math.exp(pick.gauss(4, 1.5)), 2)).quantize(Decimal("0.01")))
            for i in range(600)]
    rows += [(1000 + i, None, None, pick.choice(kinds), Decimal(900000 + i)) for i in range(9)]
    rows += [(2000, "A", None, "Vision", None), (2001, "A", None, "Vision", Decimal(-5)), (2002, "A", None, "Vision", Decimal(0))]
    rows += [(3000 + i, "B", None, "flat", Decimal(7 if i else 7000)) for i in range(9)]      # no deviation, so no scores
    expected = _expected(rows)
    for parts in (1, 7):
        got = {r["claim_id"]: r for r in large_claims(spark.createDataFrame(rows, CLAIMS).repartition(parts)).collect()}
        assert set(got) == set(expected) and len(got) >= 9
        for claim, (typical, score) in expected.items():
            assert (got[claim]["typical_amount"], got[claim]["score"]) == (pytest.approx(typical), pytest.approx(score))
    assert {r["claim_type"] for r in got.values()} >= {None}


def test_empty_table(spark):
    assert large_claims(spark.createDataFrame([], CLAIMS)).count() == 0


def test_claims_are_not_gathered_by_type(spark):
    claims = spark.range(300).selectExpr("id AS claim_id", "'A' AS company_ein", "cast(null AS date) AS service_date",
                                         "'Dental' AS claim_type", "cast(id + 1 AS decimal(18,2)) AS amount")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = large_claims(claims)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Only the last join's own plan is left: the claims before it are stored or come from a scan.
    assert "BroadcastHashJoin [typed" in plan and "SortMergeJoin [typed#" not in plan.split("BroadcastExchange")[0]
