"""Exact ranks and medians within groups of any size.

A window over a group would put all its rows into one task. Here the distinct values
of all groups are sorted across the cluster and cut into ranges; ranks are counted
within each range, and what lies in earlier ranges of the same group is added from a
table with one row per group and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.session import ensure_checkpoint_dir


def ranked_values(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """Each group's distinct non-null values with the number of rows that are ``lower``,
    the ``same`` and in ``total``."""
    ensure_checkpoint_dir(rows.sparkSession)
    # Stored, because range bounds are sampled: all readers must see the same ranges.
    values = (rows.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("same"))
              .repartitionByRange(*group, value).withColumn("range", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (values.groupBy(*group, "range").agg(F.sum("same").alias("n"))
              .select(*group, "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                      F.sum("n").over(Window.partitionBy(*group)).alias("total")))
    inside = Window.partitionBy(*group, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (values.withColumn("inside", F.coalesce(F.sum("same").over(inside), F.lit(0))).join(ranges, [*group, "range"])
            .select(*group, value, (F.col("earlier") + F.col("inside")).alias("lower"), "same", "total"))


def medians(ranked: DataFrame, group: list[str], value: str) -> DataFrame:
    """Each group's ``median`` from :func:`ranked_values`: the mean of the middle two, if there are two."""
    holds = lambda place: ((F.col("lower") <= place) & (place < F.col("lower") + F.col("same"))).cast("int")
    middles = holds(F.floor((F.col("total") - 1) / 2)) + holds(F.floor(F.col("total") / 2))
    return ranked.groupBy(*group).agg((F.sum(middles * F.col(value)) / 2).alias("median"))
