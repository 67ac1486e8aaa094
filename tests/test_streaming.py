"""Streaming jobs against their batch counterparts, on small feeds written
here file by file (claims and people are made up for the test)."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from benefitlens.operators import reconcile
from benefitlens.sources.tables import EMPLOYEES_SCHEMA
from benefitlens.streaming import roster as roster_streams
from tests.frames import assert_same_rows, spark_rows

UTC = dt.timezone.utc
DAY0 = dt.date(2022, 1, 1)


def _claim(i, ein, day, amount, received_day):
    return (i, ein, DAY0 + dt.timedelta(days=day), None if amount is None else Decimal(str(amount)),
            "Medical", dt.datetime(2022, 1, 1, tzinfo=UTC) + dt.timedelta(days=received_day))


BATCHES = [
    [_claim(1, "11-1111111", 0, 100, 1), _claim(2, "11-1111111", 1, 50, 2), _claim(3, "22-2222222", 3, 10, 3)],
    [_claim(4, "11-1111111", 200, 400, 201), _claim(4, "11-1111111", 200, 400, 201),
     _claim(5, None, 201, 5, 202), _claim(6, "22 2222222", 202, 7, 203)],
    # a late claim revising day 0 and a second copy of claim 4
    [_claim(7, "11-1111111", 0, 300, 300), _claim(4, "11-1111111", 200, 400, 201),
     _claim(8, "22-2222222", 150, 1000, 301)],
]


def _stage(spark, folder, batches, schema, start=0):
    for i, rows in enumerate(batches, start):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part={i:04d}"))
    return os.path.join(folder, "part=*")


def _companies(spark):
    return spark.createDataFrame([("11-1111111", "acme", "acme.example"), ("22-2222222", "blue", "blue.example")],
                                 "company_ein string, company_name string, domain string")


def test_roster_stream_equals_batch(spark, scratch):
    people = [[(1, "A", None, "a@acme.example", None, None, None), (2, "B", None, "x@other.example", "22-2222222", None, None)],
              [(3, "C", None, " A@ACME.example", None, None, None), (4, "D", None, "d@blue.example", None, None, None)],
              [(5, "E", None, "a@acme.example", None, None, None)]]
    staged = _stage(spark, os.path.join(scratch, "in"), people, EMPLOYEES_SCHEMA)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    expected_roster = spark.createDataFrame([("11-1111111", 2), ("22-2222222", 4)],
                                            "company_ein string, expected long")
    roster_streams.observed_headcount(roster_streams.read_employees_stream(spark, staged, 1),
                                      _companies(spark), out, cp).awaitTermination()
    got = roster_streams.roster_result(spark, out, expected_roster, _companies(spark))
    whole = spark.createDataFrame([r for b in people for r in b], EMPLOYEES_SCHEMA)
    expected = reconcile.roster_reconciliation(whole, _companies(spark), expected_roster)
    assert_same_rows(spark_rows(got), spark_rows(expected))
