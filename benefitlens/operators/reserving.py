"""What claims will finally cost, from how fast earlier months' claims came in.

The chain-ladder method: claims of a service month arrive over the following months.
How much the known amount grew from one age to the next, over all months old enough
to show it, gives a factor for each age; the amount known of a young month is
multiplied by the factors of all ages that it has yet to reach.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from benefitlens.functions.time import utc_date


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def growth_factors(known: DataFrame) -> DataFrame:
    """``age, factor`` from ``distance`` (the service month's age today), ``age`` and ``amount``.

    An age's factor compares the amounts known one month later and at that age, over the
    months that have reached both. Works on one row per pair of ages.
    """
    cells = known.groupBy("distance", "age").agg(F.sum("amount").alias("amount")).where("distance > 0")
    reached = cells.select("amount", F.col("age").alias("arrived"),
                           F.explode(F.sequence(F.greatest(F.col("age") - 1, F.lit(0)), F.greatest("age", "distance") - 1)).alias("age"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast("double")
    sums = reached.groupBy("age").agg(total(F.col("arrived") <= F.col("age")).alias("before"), total(F.lit(True)).alias("after"))
    return sums.select("age", F.when(F.col("before") == 0, 1.0).otherwise(F.try_divide("after", "before")).alias("factor"))


def estimate_incurred(claims: DataFrame, valuation: dt.date) -> DataFrame:
    """Known, late and expected cost per company and service month up to ``valuation``.

    Claims received after that day count as ``late_cost`` only and change no estimate.
    Claims without amount or with a later or no service date are left out.
    """
    today = F.lit(valuation).cast("date")
    received = utc_date("received_at")
    service = F.col("service_date")
    rows = claims.where(F.col("amount").isNotNull() & (service <= today)).select(
        "company_ein", F.trunc("service_date", "month").alias("service_month"), "amount", (received <= today).alias("known"),
        (_month_number(today) - _month_number(service)).alias("distance"),
        F.greatest(_month_number(received) - _month_number(service), F.lit(0)).alias("age"))
    factors = growth_factors(rows.where("known"))
    growth = (factors.select("factor", F.explode(F.sequence(F.lit(0), "age")).alias("distance"))
              .groupBy("distance").agg(F.product("factor").alias("growth")))
    cost = lambda known: F.coalesce(F.sum(F.when(F.col("known") == known, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    months = rows.groupBy("company_ein", "service_month", "distance").agg(cost(True).alias("known_cost"), cost(False).alias("late_cost"))
    grown = F.coalesce("growth", F.lit(1.0))
    return months.join(growth, "distance", "left").select(
        "company_ein", "service_month", "known_cost", "late_cost", grown.alias("growth"),
        (F.col("known_cost").cast("double") * grown).alias("expected_cost"))
