"""Claims matched with plans against comparing each claim with each plan. Carriers are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from benefitlens.operators.claim_matching import match_claims

CLAIMS = "claim_id long, company_ein string, service_date date, claim_type string, amount decimal(18,2)"
PLANS = "company_ein string, plan_type string, carrier_name string, start_date date, end_date date"


def _expected(claim: tuple, plans: list[tuple]) -> tuple:
    claim_id, ein, day, kind, _ = claim
    own = [p for p in plans if p[0] == ein and kind is not None and p[1].strip().lower() == kind.strip().lower()]
    covering = [p for p in own if day is not None and p[3] <= day and (p[4] is None or day <= p[4])]
    covered = None if day is None or kind is None else bool(covering)
    if covering:
        best = min(covering, key=lambda p: (-p[3].toordinal(), -(p[4] or dt.date.max).toordinal(), p[2] is None, p[2] or ""))
        return claim_id, covered, len(covering), best[2], best[3], best[4], None
    ended = [p[4] for p in own if covered is False and p[4] is not None and p[4] < day]
    return claim_id, covered, 0, None, None, None, (day - max(ended)).days if ended else None


def test_equals_comparing_every_claim_with_every_plan(spark):
    rng = random.Random(4)
    day = lambda: dt.date(2023, 1, 1) + dt.timedelta(rng.randint(0, 500))
    plans = []
    for _ in range(150):
        start = day()
        end = rng.choice([None, start, start - dt.timedelta(3), start + dt.timedelta(rng.randint(1, 250)), dt.date(9999, 12, 30)])
        plans.append((rng.choice("AAAB"), rng.choice(["Medical", "medical ", "Dental"]), rng.choice(["X", "Y", None]), start, end))
    claims = [(i, rng.choice("AAABC"), rng.choice([day(), day(), day(), None]), rng.choice(["Medical", "DENTAL", "Vision", None]), None)
              for i in range(600)]
    got = match_claims(spark.createDataFrame(claims, CLAIMS), spark.createDataFrame(plans, PLANS)).select(
        "claim_id", "covered", "covering_plans", "carrier_name", "plan_start", "plan_end", "days_since_coverage")
    assert sorted(map(tuple, got.collect())) == [_expected(c, plans) for c in claims]


def test_claims_without_any_plan(spark):
    claims = spark.createDataFrame([(1, "A", dt.date(2023, 1, 1), "Dental", None)], CLAIMS)
    row = match_claims(claims, spark.createDataFrame([], PLANS)).first()
    assert (row["covered"], row["covering_plans"], row["days_since_coverage"]) == (False, 0, None)
    assert match_claims(claims.where("false"), spark.createDataFrame([], PLANS)).count() == 0


def test_days_with_claims_are_worked_out_once(spark):
    path = f"{tempfile.mkdtemp(prefix='claims-')}/claims"
    spark.createDataFrame([], CLAIMS).write.parquet(path)
    matched = match_claims(spark.read.parquet(path), spark.createDataFrame([], PLANS))
    plan = matched._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("] parquet") == 1         # the claims themselves
