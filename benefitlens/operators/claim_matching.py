"""Claims matched with the benefit plans in force on their service date.

A company's coverage is worked out once per plan type and service day, not per
claim. Days and plans meet in spans of ``SPAN_DAYS`` calendar days: a plan joins
each span that it touches, so the plans and days of one large company spread over
as many groups as there are spans, and no group has more than ``SPAN_DAYS`` days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.functions.text import strip_whitespace
from benefitlens.session import ensure_checkpoint_dir

SPAN_DAYS = 32
_KEY = ["company_ein", "kind"]
_FOREVER = dt.date(9999, 12, 31)        # the last day of plans that still run


def _kind(name: str) -> Column:
    """A plan or claim type without case and surrounding whitespace."""
    return F.lower(strip_whitespace(name)).alias("kind")


def _span(day: Column) -> Column:
    return F.floor(F.unix_date(day) / SPAN_DAYS)


def _covered_days(days: DataFrame, plans: DataFrame) -> DataFrame:
    """Per covered day: the number of covering plans, and the one that starts last."""
    periods = (plans.withColumn("last_day", F.coalesce("end_date", F.lit(_FOREVER))).where("start_date <= last_day")
               .groupBy(*_KEY, "start_date", "last_day").agg(F.count("*").alias("plans"), F.min("carrier_name").alias("carrier_name")))
    # Open plans run on to the last day that has claims.
    bounds = days.groupBy(*_KEY).agg(F.min("service_date").alias("first_claim"), F.max("service_date").alias("last_claim"))
    spans = (periods.join(bounds, _KEY).where("start_date <= last_claim AND last_day >= first_claim")
             .withColumn("span", F.explode(F.sequence(_span(F.greatest("start_date", "first_claim")),
                                                      _span(F.least("last_day", "last_claim")))))
             .drop("first_claim", "last_claim"))
    latest = F.max(F.struct("start_date", "last_day", "carrier_name"))
    return (days.withColumn("span", _span(F.col("service_date"))).join(spans, [*_KEY, "span"])
            .where("service_date BETWEEN start_date AND last_day")
            .groupBy(*_KEY, "service_date").agg(F.sum("plans").alias("covering_plans"), latest.alias("plan")))


def _days_since(days: DataFrame, plans: DataFrame) -> DataFrame:
    """Per day: the days since the latest earlier plan end, null if there is none.

    The window holds calendar days of one company and type, not plans or claims.
    """
    ends = plans.where("end_date IS NOT NULL").select(*_KEY, F.col("end_date").alias("day"), F.col("end_date").alias("ended"))
    both = days.select(*_KEY, F.col("service_date").alias("day")).unionByName(ends.distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy(*_KEY).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    return (both.withColumn("last_end", F.max("ended").over(earlier)).where("ended IS NULL")
            .select(*_KEY, F.col("day").alias("service_date"),
                    F.datediff("day", "last_end").cast("long").alias("days_since_coverage")))


def match_claims(claims: DataFrame, plans: DataFrame) -> DataFrame:
    """Every claim with its ``covering_plans`` and the carrier and dates of the covering
    plan that starts last (then ends last, then has the smallest carrier name).

    A plan covers a claim of its company and type from ``start_date`` to ``end_date``,
    both included; without an end it still runs. ``covered`` is null for claims
    without a date or type, and uncovered claims tell the ``days_since_coverage``.
    """
    plans = plans.select("company_ein", _kind("plan_type"), "carrier_name", "start_date", "end_date")
    claims = claims.select("claim_id", "company_ein", "service_date", "claim_type", "amount", _kind("claim_type"))
    # Stored, because three steps read them: Spark would scan and reduce all claims for each.
    ensure_checkpoint_dir(claims.sparkSession)
    days = claims.where("service_date IS NOT NULL AND kind IS NOT NULL").select(*_KEY, "service_date").distinct().checkpoint()
    on = [*_KEY, "service_date"]
    known = days.join(_covered_days(days, plans), on, "left").join(_days_since(days, plans), on, "left")
    covered = F.when(F.col("service_date").isNotNull() & F.col("kind").isNotNull(), F.col("plan").isNotNull())
    return claims.join(known, on, "left").select(
        "claim_id", "company_ein", "service_date", "claim_type", "amount", covered.alias("covered"),
        F.coalesce("covering_plans", F.lit(0)).cast("long").alias("covering_plans"),
        F.col("plan.carrier_name").alias("carrier_name"), F.col("plan.start_date").alias("plan_start"),
        F.nullif(F.col("plan.last_day"), F.lit(_FOREVER)).alias("plan_end"),
        F.when(F.col("plan").isNull(), F.col("days_since_coverage")).alias("days_since_coverage"))
