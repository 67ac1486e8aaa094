"""Join helpers for feeds joined to dimensions on nullable keys.

In a shuffled left join every row with a null key hashes to the same
partition, so a feed where many rows lack a domain would send them all to
one task. The join therefore has a second key, which is a per-row salt where
the first one is null, so those rows spread over all partitions and still
match nothing. Broadcast joins are unaffected. The salt is a
per-row position, not a value of the row, so even many exact copies of one
row without a key are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                              salt: Column | None = None) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key == right_key``.

    ``salt`` is a per-row value of ``left`` that differs between rows (a
    stored position) used to spread rows whose key is null; by default the
    row's scan position, which is stable when ``left`` is read from files.
    Streams take a hash of the row instead (positions are not available
    there; a micro-batch is bounded by the trigger). The helper column is
    dropped again.
    """
    if salt is None:
        salt = (F.xxhash64(*[F.col(c) for c in left.columns]) if left.isStreaming
                else F.monotonically_increasing_id())
    keyed = left.withColumn("__join_key__", F.coalesce(F.col(left_key), salt.cast("string")))
    same = (keyed["__join_key__"] == right[right_key]) & (keyed[left_key] == right[right_key])
    return keyed.join(right, same, "left").drop("__join_key__")
