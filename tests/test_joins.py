"""The left join that spreads null keys: same rows as a plain left join, and
rows without a key (even exact copies of one row) land in many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from benefitlens.operators.joins import left_join_spreading_nulls


def test_same_rows_as_a_plain_left_join_and_copies_spread(spark):
    left = spark.createDataFrame(
        [("a.example", 1)] * 3 + [(None, 2)] * 2000 + [("b.example", 3), ("zz.example", 4), ("\u00007", 5)],
        "domain string, v int").repartition(4)
    right = spark.createDataFrame([("a.example", "A"), ("b.example", "B"), ("b.example", "B2"), ("\u00007", "C"), ("7", "D")],
                                  "d string, name string")
    plain = left.join(right, left["domain"] == right["d"], "left")
    # Force a shuffled join and keep its partitions apart.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        spread = left_join_spreading_nulls(left, right, "domain", "d")
        got = sorted(map(tuple, spread.collect()), key=str)
        null_parts = (spread.where(F.col("domain").isNull())
                      .select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == sorted(map(tuple, plain.collect()), key=str)
    assert null_parts > 1
