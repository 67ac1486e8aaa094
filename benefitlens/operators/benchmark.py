"""Companies' yearly cost per employee compared within their industry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.operators.ranking import medians, ranked_values

_GROUP = ["industry", "service_year"]


def compare_costs(members: DataFrame, yearly: DataFrame) -> DataFrame:
    """``members`` (one row per company with ``industry`` and ``headcount``) beside their industry.

    ``yearly`` holds ``claim_cost`` per company and year; every member gets a row for
    each year that any company has claims in. ``industry_median`` includes the company
    itself; ``cheaper_share`` is the share of the others with a lower cost per head,
    null if there are none.
    """
    years = sorted(row[0] for row in yearly.select("service_year").distinct().collect())     # bounded by the calendar
    every = members.withColumn("service_year", F.explode(F.lit(years).cast("array<long>")))
    cost = F.coalesce("claim_cost", F.lit(0)).cast("decimal(28,2)")
    rows = (every.join(yearly, ["company_ein", "service_year"], "left").withColumn("claim_cost", cost)
            .withColumn("cost_per_head", F.col("claim_cost").cast("double") / F.col("headcount")))
    ranked = ranked_values(rows, _GROUP, "cost_per_head")
    middle = medians(ranked, _GROUP, "cost_per_head").withColumnRenamed("median", "industry_median")
    share = F.when(F.col("total") > 1, F.col("lower") / (F.col("total") - 1))
    return rows.join(ranked, [*_GROUP, "cost_per_head"]).join(middle, _GROUP).select(
        "company_ein", "company_name", "industry", "service_year", "claim_cost", F.col("headcount").cast("long").alias("headcount"),
        "cost_per_head", "industry_median", share.alias("cheaper_share"))
