"""Claims whose amount is far above what is usual for their type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.functions.text import strip_whitespace
from benefitlens.operators.ranking import medians, ranked_values
from benefitlens.session import ensure_checkpoint_dir

NORMAL_SCALE = 0.6745       # the median deviation of a normal distribution, in standard deviations
_TYPE = ["typed", "kind"]


def large_claims(claims: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Claims with a ``score`` above ``threshold``, beside the ``typical_amount`` of their type.

    The score is the distance of the amount's logarithm from the median of its type, in
    robust standard deviations. Types are compared without case and surrounding whitespace,
    and claims without one form a type of their own. Amounts of zero or less take no part.
    A type in which at least half of the claims have the typical amount has no scores.
    """
    ensure_checkpoint_dir(claims.sparkSession)
    kind = F.lower(strip_whitespace("claim_type"))
    # Stored: both medians and the result read these rows.
    rows = (claims.where("amount > 0")
            .select("claim_id", "company_ein", "service_date", "claim_type", "amount", kind.isNotNull().alias("typed"),
                    F.coalesce(kind, F.lit("")).alias("kind"), F.ln(F.col("amount").cast("double")).alias("size")).checkpoint())
    # One row a type: sent to the claims, since a few types would gather all claims in as many tasks.
    typical = medians(ranked_values(rows, _TYPE, "size"), _TYPE, "size").withColumnRenamed("median", "middle")
    apart = rows.join(F.broadcast(typical), _TYPE).withColumn("distance", F.abs(F.col("size") - F.col("middle")))
    usual = medians(ranked_values(apart, _TYPE, "distance"), _TYPE, "distance").withColumnRenamed("median", "deviation")
    score = F.try_divide(NORMAL_SCALE * (F.col("size") - F.col("middle")), "deviation")
    return (apart.join(F.broadcast(usual), _TYPE).withColumn("score", score).where(F.col("score") > threshold)
            .select("claim_id", "company_ein", "service_date", "claim_type", "amount", F.exp("middle").alias("typical_amount"), "score"))
