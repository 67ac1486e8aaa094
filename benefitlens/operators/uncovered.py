"""Employees whom breaks in their company's plan coverage left without a plan.

Plans and employees are first counted per company and calendar day, so every window here
holds calendar days and breaks of one company, not plans or people. How many were employed,
and for how many days altogether, then follows from running totals at a break's two ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.functions.text import strip_whitespace

_FOREVER = dt.date(9999, 12, 31)        # the last day of plans that still run
_ALWAYS = dt.date(1000, 1, 1)           # the first day of employees without a start date, before any plan
_BREAK = ["company_ein", "plan_type", "gap_start", "gap_end"]


def coverage_breaks(plans: DataFrame, min_break_days: int = 7) -> DataFrame:
    """Neighbouring covered days of a company and plan type more than ``min_break_days`` apart.

    A plan covers its days from ``start_date`` to ``end_date``, both included, and without an
    end it still runs; overlapping, nested and repeated plans make no breaks. Plan types are
    compared without case and surrounding whitespace.
    """
    periods = (plans.select("company_ein", F.lower(strip_whitespace("plan_type")).alias("plan_type"), "start_date",
                            F.coalesce("end_date", F.lit(_FOREVER)).alias("last_day")).where("start_date <= last_day")
               .groupBy("company_ein", "plan_type", "start_date").agg(F.max("last_day").alias("last_day")))
    earlier = Window.partitionBy("company_ein", "plan_type").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    return (periods.select("company_ein", "plan_type", F.max("last_day").over(earlier).alias("gap_start"),
                           F.col("start_date").alias("gap_end"))
            .withColumn("gap_length_days", F.datediff("gap_end", "gap_start").cast("long"))
            .where(F.col("gap_length_days") > min_break_days))


def count_uncovered(breaks: DataFrame, employees: DataFrame) -> DataFrame:
    """``breaks`` with the ``employees`` employed on any day strictly inside, and their ``employee_days``.

    ``employees`` holds one row per person with ``company_ein`` and ``employed_from``; without
    that day a person was always employed, and nobody leaves.
    """
    starts = (employees.where("company_ein IS NOT NULL")
              .groupBy("company_ein", F.unix_date(F.coalesce("employed_from", F.lit(_ALWAYS))).cast("long").alias("day"))
              .agg(F.count("*").alias("started")))
    end = lambda day, sign: F.struct(F.unix_date(day).cast("long").alias("day"), F.lit(sign).alias("sign"))
    ends = breaks.select("*", F.inline(F.array(end(F.col("gap_start"), -1), end(F.date_sub("gap_end", 1), 1))))
    so_far = Window.partitionBy("company_ein").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda value: F.coalesce(F.sum(value).over(so_far), F.lit(0))
    # Days worked up to and including this one, by all who have started.
    worked = (F.col("day") + 1) * total(F.col("started")) - total(F.col("started") * F.col("day"))
    return (ends.unionByName(starts, allowMissingColumns=True)
            .withColumn("employed", total(F.col("started"))).withColumn("worked", worked).where("sign IS NOT NULL")
            .groupBy(*_BREAK, "gap_length_days")
            .agg(F.max("employed").alias("employees"), F.sum(F.col("sign") * F.col("worked")).alias("employee_days")))
