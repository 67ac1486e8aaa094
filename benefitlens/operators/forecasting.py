"""Next year's claim cost of every company, from how often and how much it claimed so far.

The number of claims a year is steady, while single amounts vary widely: one very large
claim says little about the next year. So a company's average amount counts only as far
as its claims are worth believing (Buehlmann-Straub credibility); the rest of the weight
goes to the average of all companies. The weights follow from two variances, within and
between companies, which one aggregate over one row per company gives.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from benefitlens.functions.time import midnight_utc
from benefitlens.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class SeverityModel:
    """The average amount of all claims, and their variances within and between companies."""
    mean: float
    within: float
    between: float

    @classmethod
    def fit(cls, sums: Row) -> SeverityModel:
        """From ``companies, claims, total, squares, own_squares`` (totals squared over claims)
        and ``claims_squared``, each summed over the companies."""
        if not sums["claims"]:
            return cls(0.0, 0.0, 0.0)
        mean = sums["total"] / sums["claims"]
        repeated = sums["claims"] - sums["companies"]
        spread = sums["claims"] - sums["claims_squared"] / sums["claims"]
        if repeated == 0 or spread <= 0:
            return cls(mean, 0.0, 0.0)
        within = max(0.0, (sums["squares"] - sums["own_squares"]) / repeated)
        apart = sums["own_squares"] - mean * mean * sums["claims"] - (sums["companies"] - 1) * within
        return cls(mean, within, max(0.0, apart / spread))

    def expected_amount(self, claims: Column, total: Column) -> Column:
        """A company's expected amount per claim from the number and total of its claims."""
        weight = F.coalesce(F.try_divide(claims * self.between, claims * self.between + self.within), F.lit(0.0))
        return weight * F.coalesce(F.try_divide(total, claims), F.lit(0.0)) + (1 - weight) * self.mean


def forecast_costs(claims: DataFrame, year: int, history_years: int = 3) -> DataFrame:
    """``forecast_cost`` of ``year`` per company, beside its ``prior_cost`` and ``actual_cost``.

    The forecast learns only from claims dated in the ``history_years`` before and received
    before the year began; a company without any is expected to claim once. ``prior_cost``
    is what was known of the year before, ``actual_cost`` what the year came to. Claims
    without date or amount are left out.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    start, service = dt.date(year, 1, 1), F.col("service_date")
    known = (service < F.lit(start)) & (F.col("received_at") < midnight_utc(F.lit(start)))
    learned = known & (service >= F.lit(dt.date(year - history_years, 1, 1)))
    amount = F.col("amount")
    cost = lambda which: F.coalesce(F.sum(F.when(which, amount)), F.lit(0)).cast("decimal(28,2)")
    # Stored: the model is fitted on these rows before they are forecast.
    companies = (claims.where("service_date IS NOT NULL AND amount IS NOT NULL").groupBy("company_ein")
                 .agg(F.count_if(learned).alias("claims"), cost(learned).cast("double").alias("total"),
                      F.coalesce(F.sum(F.when(learned, amount * amount)), F.lit(0)).cast("double").alias("squares"),
                      F.min(F.when(learned, service)).alias("first_day"),
                      cost(known & (F.year(service) == year - 1)).alias("prior_cost"),
                      cost(F.year(service) == year).alias("actual_cost")).checkpoint())
    sums = companies.where("claims > 0").agg(
        F.count("*").alias("companies"), F.sum("claims").alias("claims"), F.sum("total").alias("total"),
        F.sum("squares").alias("squares"), F.sum(F.col("total") * F.col("total") / F.col("claims")).alias("own_squares"),
        F.sum(F.col("claims").cast("double") * F.col("claims")).alias("claims_squared"), F.min("first_day").alias("first_day")).first()
    model = SeverityModel.fit(sums)
    years = max(1.0, (start - sums["first_day"]).days / 365.25) if sums["first_day"] else 1.0
    yearly = F.when(F.col("claims") > 0, F.col("claims") / years).otherwise(1.0)
    return companies.select("company_ein", (yearly * model.expected_amount(F.col("claims"), F.col("total"))).alias("forecast_cost"),
                            "prior_cost", "actual_cost")
