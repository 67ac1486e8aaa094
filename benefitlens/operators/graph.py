"""Connected components of an undirected graph held as an edge DataFrame.

Minimum-label propagation with pointer jumping: every node starts labelled
with itself; each round a node takes the smallest label among itself and
its neighbours, then jumps to its label's label. Labels only decrease and
always name a node of the same component, so at the fixed point every
component is labelled with its smallest node. Each round is a join and a
grouped minimum; every round's labels are written as a reliable checkpoint
in the shared checkpoint folder, so the lineage stays one round long and a
lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has two columns of one ordered type; self-loops and repeats are
    allowed. Returns ``node, component``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .union(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
            .where(F.col("a") != F.col("b"))
            .distinct())
    nodes = (edges.select(F.col(src).alias("node"))
             .union(edges.select(F.col(dst).alias("node"))).distinct())
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    both = both.checkpoint()

    while True:     # labels only fall, so this ends
        # Smallest label among the node and its neighbours.
        offered = both.join(labels, both["b"] == labels["node"]).select(
            F.col("a").alias("node"), "label")
        spread = (labels.unionByName(offered)
                  .groupBy("node").agg(F.min("label").alias("label")))
        # Pointer jump: adopt the label of the node named by the label.
        parent = spread.select(F.col("node").alias("p_node"), F.col("label").alias("p_label"))
        jumped = (spread.join(parent, spread["label"] == parent["p_node"], "left")
                  .select("node", F.least("label", F.coalesce("p_label", "label")).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
