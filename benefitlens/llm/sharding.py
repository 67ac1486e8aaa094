"""Byte-balanced shards by Karmarkar-Karp differencing.

Rows with equal text form a group that is never split. Differencing keeps a
pool of partial partitions, each a list of shard totals; again and again the
two with the largest spread are combined, the largest total of one with the
smallest of the other. It runs in two levels: each task combines the groups of
its part of the data, and one row of shard totals per part is then combined in
the same way, which says how the parts' slots line up. So no task sees more
than ``GROUPS_PER_PART`` groups, and the driver only one row for each part.

Null groups stay together as well. A group larger than a fair shard makes its
shard that much larger. Rows keep all their columns, repeated rows are dealt
like any others, and the result has as many rows as the input.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.llm.common import free_name, materialize

GROUPS_PER_PART = 200_000
ROWS_PER_RUN = 100_000                  # rows numbered together within a shard


def difference(vectors: Sequence[Sequence[int]], shards: int) -> list[list[int]]:
    """Combine partial partitions into one.

    Each vector holds up to ``shards`` totals, largest first. Returns, for each
    vector, the final shard of each of its places.
    """
    heap = []
    for number, totals in enumerate(vectors):
        slots = [(t, (number, place)) for place, t in enumerate(totals)]
        slots += [(0, None)] * (shards - len(slots))
        heap.append((slots[-1][0] - slots[0][0], number, slots))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, number, large = heapq.heappop(heap)
        _, _, other = heap[0]
        slots = [(a[0] + b[0], (a[1], b[1]) if a[1] and b[1] else a[1] or b[1])
                 for a, b in zip(large, reversed(other))]
        slots.sort(key=lambda s: -s[0])
        heapq.heapreplace(heap, (slots[-1][0] - slots[0][0], number, slots))
    found = [[0] * len(v) for v in vectors]
    for shard, (_, tree) in enumerate(heap[0][2] if heap else ()):
        stack = [tree] if tree else []
        while stack:
            a, b = stack.pop()
            if isinstance(a, int):
                found[a][b] = shard
            else:
                stack += (a, b)
    return found


def _place_groups(shards: int):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId() << 32
        waiting: list[pd.DataFrame] = []

        def settle() -> pd.DataFrame:
            groups = pd.concat(waiting, ignore_index=True)
            found = difference([(int(b),) for b in groups["bytes"]], shards)
            return groups.assign(part=part, place=[f[0] for f in found])

        for batch in batches:
            for first in range(0, len(batch), GROUPS_PER_PART):
                waiting.append(batch.iloc[first:first + GROUPS_PER_PART])
                if sum(map(len, waiting)) >= GROUPS_PER_PART:
                    yield settle()
                    waiting.clear()
                    part += 1
        if waiting:
            yield settle()
    return place


def shard_documents(docs: DataFrame, shards: int, size: Column, group: Column,
                    shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``docs`` with each row's shard and its place in the shard, from 0 without gaps.

    ``size`` is what a row adds to its shard, at least 0; rows with equal
    ``group`` stay together.
    """
    spark = docs.sparkSession
    key, own, run, part, place = (free_name(docs, f"__{n}__") for n in ("group", "size", "run", "part", "place"))
    # Two groups whose hashes agree by chance are dealt as one, which does no harm.
    keyed = docs.select("*", F.xxhash64(group).alias(key), size.alias(own),
                        F.xxhash64(*docs.columns).alias(run))
    groups = keyed.groupBy(F.col(key).alias("group")).agg(
        F.sum(own).cast("long").alias("bytes"), F.count("*").alias("rows"))
    placed = materialize(groups.mapInPandas(
        _place_groups(shards), "group long, bytes long, rows long, part long, place int"), "shard groups")

    totals = placed.groupBy("part", "place").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    parts = (totals.groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("bytes", "place")), asc=False).alias("places"),
        F.sum("rows").alias("rows")).orderBy("part").collect())
    lined = difference([[p["bytes"] for p in row["places"]] for row in parts], shards)
    table = [(row["part"], p["place"], s) for row, found in zip(parts, lined)
             for p, s in zip(row["places"], found)]
    final = spark.createDataFrame(table, "part long, place int, shard int")
    chosen = placed.join(final, ["part", "place"]).select(F.col("group").alias(part), F.col("shard").alias(place))

    runs = max(8, sum(row["rows"] for row in parts) // (shards * ROWS_PER_RUN))
    dealt = (keyed.join(chosen, keyed[key] == chosen[part])
             .withColumns({shard: F.col(place), run: F.pmod(run, F.lit(runs))}))
    # Rows are numbered in runs, and a shard's runs follow one another.
    before = (dealt.groupBy(F.col(shard).alias("s"), F.col(run).alias("r")).agg(F.count("*").alias("n"))
              .select("s", "r", (F.sum("n").over(Window.partitionBy("s").orderBy("r")) - F.col("n")).alias("before")))
    local = F.row_number().over(Window.partitionBy(shard, run).orderBy(key))
    return (dealt.withColumn(slot, local.cast("long"))
            .join(before, (F.col(shard) == F.col("s")) & (F.col(run) == F.col("r")))
            .withColumn(slot, F.col(slot) + F.col("before") - 1)
            .select(*docs.columns, shard, slot))
