"""Mixing sources to target weights by Pareto order sampling.

Every document is expected in the mix ``target / source size`` times. The whole
part of that number is certain: so many copies are taken. The rest is an
inclusion probability p, and the documents of a source are ranked by

    (u / (1 - u)) / (p / (1 - p)),    u uniform in (0, 1),

smallest first, which gives samples of fixed size with unequal probabilities.
Here size means words: the ranking is cut where the source's remaining words
are reached, and one more document, the one that fits the gap best, closes it.

No source is sorted as a whole. Ranks are first summed in ``BINS`` steps, which
finds the step that holds the cut; only that step's documents are put in order.
The decisions are one small row per source, joined to the documents.

``u`` comes from a hash of the document, so reruns agree, and rows repeated in
every column are taken or left together. Null is a source of its own. A
document without words is never taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.llm.common import free_name, let, materialize

BINS = 1 << 16
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: Column, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row of ``source, source_size`` each.

    The sum of all sizes is shared by weight. No target exceeds ``most`` times
    its source; what that cuts off is shared again by weight. ``weights`` may
    read ``place``, the source's number from 0 in code-point order, null last.
    """
    everything = Window.partitionBy()           # one row per source
    placed = sizes.withColumn("place", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1).withColumn("weight", weights)
    # Sources reach their limit in the order of limit / weight. Each row asks: were all
    # sources before this one at their limit, what would a unit of weight get?
    limited = placed.withColumn("limit", F.lit(most) * F.col("source_size"))
    before = (Window.orderBy(F.col("limit") / F.col("weight"), "place")
              .rowsBetween(Window.unboundedPreceding, -1))
    total, shares = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    level = ((total - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / (shares - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    open_level = F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("level"))
    return (limited.withColumn("level", level)
            .withColumn("level", F.max(open_level).over(everything))
            .select("source", "source_size", F.coalesce(
                F.least(F.col("limit"), F.col("level") * F.col("weight")), F.col("limit"))
                .cast("double").alias("target")))


def _plan(sizes: DataFrame, weights: Column, most: int) -> DataFrame:
    """One small row per source: its target, certain copies, the odds of one more,
    the last rank that gets it, and the rank of the document that fills the gap."""
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    open_share = F.col("expected") - F.col("whole")
    sources = materialize(
        source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
        .withColumn("expected", expected).withColumn("whole", F.floor("expected"))
        .withColumn("odds", open_share / (1 - open_share))
        .withColumn("open", F.col("target") - F.col("whole") * F.col("source_size")), "source targets")
    ranked = (_of_source(sizes, sources.where("odds > 0").select("source", "odds", "open"))
              .where("size > 0").withColumn("rank", F.col("draw") / F.col("odds"))
              .withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS)))

    steps = ranked.groupBy("source", "bin", "open").agg(F.sum("size").alias("words")).withColumn(
        "reached", F.sum("words").over(Window.partitionBy("source").orderBy("bin")))
    crossing = materialize(steps.where("reached > open").groupBy("source").agg(F.min_by(
        F.struct("bin", "open", (F.col("reached") - F.col("words")).alias("before")), "bin").alias("step"))
        .select("source", F.col("step.bin").alias("cut_bin"), F.col("step.open").alias("room"), "step.before"),
        "crossing steps")
    inside = _of_source(ranked, crossing)
    earlier = (inside.where("bin < cut_bin").groupBy("source", "room", "before").agg(F.max("rank").alias("cut"))
               .select("source", "room", F.struct(F.col("before").alias("reached"), "cut").alias("best")))
    ordered = (inside.where("bin = cut_bin").withColumn("reached", F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)))
        .where("reached <= room").select("source", "room", F.struct("reached", F.col("rank").alias("cut")).alias("best")))
    nothing = crossing.select("source", "room", F.struct(
        F.lit(0).cast("long").alias("reached"), F.lit(0.0).alias("cut")).alias("best"))
    cuts = materialize(earlier.union(ordered).union(nothing).groupBy("source", "room").agg(F.max("best").alias("best"))
                       .select("source", "best.cut", (F.col("room") - F.col("best.reached")).alias("gap")), "rank cuts")
    off = F.abs(F.col("size") - F.col("gap"))
    fillers = (_of_source(ranked, cuts).where((F.col("rank") > F.col("cut")) & (off < F.col("gap")))
               .groupBy("source").agg(F.min(F.struct(off.alias("off"), F.col("rank")))["rank"].alias("filler")))
    return materialize(_of_source(_of_source(sources, cuts, "left"), fillers, "left").select(
        F.col("source").alias("of"), "source_size", "target", "whole", "odds", "cut", "filler"), "mixing plan")


def _of_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join one row per source; null is a source too."""
    named = sources.withColumnRenamed("source", "joined_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("joined_source")), how).drop("joined_source")


def mix(docs: DataFrame, size: Column, source: Column, identity: Column, weights: Column,
        most: int = MOST_COPIES, into: str = "mix") -> DataFrame:
    """``docs`` with a struct (``mix``): size, source_size, target and copies of every row.

    ``identity`` is what the random numbers are drawn from.
    """
    # 52 bits of the hash, moved by half a step to stay off 0 and 1.
    u = (F.shiftrightunsigned(F.xxhash64(identity, F.lit(20240917)), 12) + 0.5) / float(1 << 52)
    own, group, draw = (free_name(docs, f"__{n}__") for n in ("size", "source", "draw"))
    drawn = docs.select("*", size.cast("long").alias(own), source.alias(group),
                        let(u, lambda x: x / (1 - x)).alias(draw))
    sizes = materialize(drawn.select(F.col(own).alias("size"), F.col(group).alias("source"),
                                     F.col(draw).alias("draw")), "document sizes")
    plan = _plan(sizes, weights, most).alias("p")
    rank = F.col(draw) / F.col("p.odds")
    # A source all of whose open share fits has no cut: each of its documents is taken once more.
    more = F.when(F.col("p.odds") > 0, F.when(F.col("p.cut").isNull(), F.col(own) > 0).otherwise(
        (rank <= F.col("p.cut")) | F.coalesce(rank == F.col("p.filler"), F.lit(False)))).otherwise(F.lit(False))
    return drawn.join(plan, F.col(group).eqNullSafe(F.col("p.of"))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != into], F.struct(
            F.col(own).alias("size"), F.col("p.source_size").alias("source_size"), F.col("p.target").alias("target"),
            (F.col("p.whole") + more.cast("long")).alias("copies")).alias(into))
