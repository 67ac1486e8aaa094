"""Exact top-k search by inner product over integer vectors.

All vectors are packed into blocks by descending length. They are looked at
through the rotation that a singular value decomposition of the whole table
gives, which moves most of their length into the first coordinates. For a query
q and a vector x, the product of the first coordinates plus the product of the
lengths of the rest (Cauchy-Schwarz) bounds q.x from above. Pairs whose bound
stays below the query's k-th best product so far are dropped, the others are
multiplied out in whole numbers, so no match is lost to rounding.

The block of the longest vectors gives every query its first bound. Queries
travel in packed groups of about ``QUERIES_PER_GROUP``; every block meets every
group, and a task keeps k matches a query.

Vectors of different sizes are compared as if the shorter one ended in zeros.
Null vectors, vectors with null elements and null ids take no part; of rows with
the same ``vec_id`` the smallest vector counts. No vector matches itself, and
ties go to the smaller ``vec_id``. Products must fit a long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from benefitlens.llm.common import materialize

BLOCK_BYTES = 1 << 21
QUERIES_PER_GROUP = 4096
_QUERIES_AT_ONCE = 512
_GROUPS_HELD = 64
_NONE = np.iinfo(np.int64).min          # the product of a match not found yet
_BLOCK = "ids binary, vectors binary"
_FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _squares(width: int):
    """Each task's sum of x.T @ x over its vectors, cell by cell."""
    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch["vector"], width).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(width * width), pa.int32()), "value": total.ravel()})
    return squares


def rotation(points: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all ``points``, those of most weight first."""
    cells = (points.select("vector").mapInArrow(_squares(width), "cell int, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())         # width * width numbers
    total = np.zeros(width * width)
    for row in cells:
        total[row["cell"]] = row["value"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _packed(ids: np.ndarray, vectors: np.ndarray) -> dict[str, pa.Array]:
    return {"ids": pa.array([ids.astype("<i8").tobytes()], pa.binary()),
            "vectors": pa.array([vectors.astype("<i8").tobytes()], pa.binary())}


def _blocks(width: int):
    rows = max(1, BLOCK_BYTES // (8 * width))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch["vec_id"].to_numpy(), _matrix(batch["vector"], width)
            for first in range(0, len(ids), rows):
                some = vectors[first:first + rows]
                yield pa.RecordBatch.from_pydict(
                    {"longest": [float(np.square(some[0].astype(float)).sum())]} | _packed(ids[first:first + rows], some))
    return blocks


def _group(width: int):
    def group(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        return pa.table({"group": table["group"][:1]} | _packed(
            table["vec_id"].to_numpy(), _matrix(table["vector"].combine_chunks(), width)))
    return group


class Matches:
    """The k best matches of one group of queries so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, turn: np.ndarray, bounds: np.ndarray | None = None):
        self.ids, self.vectors, self.k, self.turn = ids, vectors, k, turn
        self.turned = vectors @ turn
        self.found = np.full((len(ids), k), _NONE)
        self.found_ids = np.zeros((len(ids), k), np.int64)
        self.bounds = np.full(len(ids), _NONE) if bounds is None else bounds.copy()

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare every query with a block of vectors."""
        turned, head = vectors @ self.turn, max(1, vectors.shape[1] // 3)
        rest = np.linalg.norm(turned[:, head:], axis=1)
        longest = np.linalg.norm(turned, axis=1).max(initial=0)
        for first in range(0, len(self.ids), _QUERIES_AT_ONCE):
            some = slice(first, first + _QUERIES_AT_ONCE)
            lengths = np.linalg.norm(self.turned[some], axis=1)
            slack = 0.5 + 1e-9 * lengths * longest          # more than rounding can hide
            near = np.flatnonzero(lengths * longest + slack >= self.bounds[some])
            if not len(near):
                continue
            q = near + first
            head_rest = np.linalg.norm(self.turned[q, head:], axis=1)
            bound = self.turned[q, :head] @ turned[:, :head].T + np.outer(head_rest, rest)
            a, b = np.nonzero(bound >= (self.bounds[q] - slack[near])[:, None])
            if len(a) > bound.size // 16:
                scores = _multiply(self.vectors[q], vectors)
                scores[self.ids[q][:, None] == ids] = _NONE
                if len(ids) > self.k:
                    least = np.partition(scores, -self.k, axis=1)[:, -self.k]
                    self.bounds[q] = np.maximum(self.bounds[q], least)
                a, b = np.nonzero((scores >= self.bounds[q][:, None]) & (scores > _NONE))
                self._keep(q[a], ids[b], scores[a, b])
            elif len(a):
                a, b = (x[self.ids[q[a]] != ids[b]] for x in (a, b))
                scores = np.einsum("ij,ij->i", self.vectors[q[a]], vectors[b])
                good = scores >= self.bounds[q[a]]
                self._keep(q[a][good], ids[b][good], scores[good])

    def _keep(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(queries):
            return
        own = np.unique(queries)
        old_q, old = np.repeat(own, self.k), self.found[own].ravel()
        known = old > _NONE
        queries = np.concatenate([queries, old_q[known]])
        ids = np.concatenate([ids, self.found_ids[own].ravel()[known]])
        scores = np.concatenate([scores, old[known]])
        order = np.lexsort((ids, -scores, queries))
        queries, ids, scores = queries[order], ids[order], scores[order]
        rank = np.arange(len(queries)) - np.searchsorted(queries, queries)
        best = rank < self.k
        self.found[queries[best], rank[best]] = scores[best]
        self.found_ids[queries[best], rank[best]] = ids[best]
        self.bounds = np.maximum(self.bounds, self.found[:, -1])

    def rows(self) -> pa.RecordBatch:
        q, rank = np.nonzero(self.found > _NONE)
        return pa.RecordBatch.from_pydict({
            "query_id": self.ids[q], "vec_id": self.found_ids[q, rank], "score": self.found[q, rank]})


def _multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All products in whole numbers; floating point serves while it is exact."""
    if float(abs(a).max(initial=0)) * float(abs(b).max(initial=0)) * a.shape[1] < 2.0 ** 53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _unpack(row: dict, width: int, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[prefix + "ids"], "<i8")
    return ids, np.frombuffer(row[prefix + "vectors"], "<i8").reshape(len(ids), width)


def _first_bounds(longest: dict | None, k: int, turn: np.ndarray) -> Callable:
    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matches = Matches(*_unpack(row, len(turn)), k, turn)
                matches.offer(*_unpack(longest, len(turn)))
                yield pa.RecordBatch.from_pylist([row | {"bounds": matches.bounds.astype("<i8").tobytes()}], pa.schema(
                    [("group", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("bounds", pa.binary())]))
    return bounds


def _search(k: int, turn: np.ndarray) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Matches] = {}
        for batch in batches:
            for row in batch.to_pylist():
                matches = held.get(row["group"])
                if matches is None:
                    if len(held) == _GROUPS_HELD:
                        yield held.pop(next(iter(held))).rows()
                    matches = held[row["group"]] = Matches(
                        *_unpack(row, len(turn), "query_"), k, turn, np.frombuffer(row["bounds"], "<i8"))
                matches.offer(*_unpack(row, len(turn)))
        for matches in held.values():
            yield matches.rows()
    return search


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); ``is_query`` tells
    from ``vec_id`` which rows are queries.
    """
    valid = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    points = materialize(vectors.where(valid).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                         .agg(F.min(F.col("vector").cast("array<long>")).alias("vector")), "vectors")
    n_queries, width = points.agg(F.count_if(is_query), F.max(F.size("vector"))).first()
    result = "query_id long, rank int, vec_id long, score long"
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], result)
    width = max(1, width)
    points = points.withColumn("vector", F.concat("vector", F.array_repeat(
        F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    turn = rotation(points, width)

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    blocks = materialize(points.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id")
                         .sortWithinPartitions(F.desc("length"), "vec_id").select("vec_id", "vector")
                         .mapInArrow(_blocks(width), "longest double, " + _BLOCK), "vector blocks")
    longest = blocks.orderBy(F.desc("longest")).limit(1).collect()[0].asDict()      # BLOCK_BYTES at most
    groups = -(-n_queries // QUERIES_PER_GROUP)
    queries = materialize(points.where(is_query)
                          .select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("group"), "vec_id", "vector")
                          .groupBy("group").applyInArrow(_group(width), "group long, " + _BLOCK)
                          .mapInArrow(_first_bounds(longest, k, turn), f"group long, {_BLOCK}, bounds binary"),
                          "query groups", rows_per_batch=4)
    every_group = F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))
    met = (blocks.select("ids", "vectors", F.explode(every_group).alias("group"))
           .join(queries.withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"}), "group"))
    found = materialize(met.mapInArrow(_search(k, turn), _FOUND), "matches", rows_per_batch=4)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
