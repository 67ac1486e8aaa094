"""Column expressions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from benefitlens.functions import (
    clean_email, domain_label_name, lenient_timestamp, load_domain, normalize_ein,
    roster_domain, roster_email, severity, squeeze_ein,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_email(spark):
    values = [" A@B.org ", "a@b", "a b@c.org", None, "\tX.Y+z@Sub.Example.COM\n", "a@@b.org",
              "é@b.org", "a@b.c", " a@b.org ", " a@b.org"]
    assert _one_col(spark, values, clean_email) == [
        "a@b.org", None, None, None, "x.y+z@sub.example.com", None, None, None, "a@b.org", "a@b.org"]


def test_strip_covers_unicode_whitespace(spark):
    odd = "\u3000\u00a0\x1c\u2009"
    assert _one_col(spark, [f"{odd}A@B.org{odd}\x85"], clean_email) == ["a@b.org"]
    assert _one_col(spark, [f"{odd}123456789\u2028"], normalize_ein) == ["12-3456789"]
    assert _one_col(spark, ["\u00a0 X@Y.example\t"], roster_email) == ["x@y.example\t"]


def test_clean_email_is_idempotent(spark):
    values = [" A@B.org ", "x.y@z.example", "bad"]
    once = _one_col(spark, values, clean_email)
    twice = _one_col(spark, [v for v in once], clean_email)
    assert once == twice


def test_load_domain(spark):
    assert _one_col(spark, ["a@b.org", None], lambda c: load_domain(clean_email(c))) == ["b.org", None]


def test_roster_domain(spark):
    values = ["a@@x.example", "@x.example", "a@", "Ab@Cd.Example", " a@b\t", "plain"]
    got = _one_col(spark, values, lambda c: roster_domain(roster_email(c)))
    assert got == ["@x.example", None, None, "cd.example", "b\t", None]


def test_normalize_ein(spark):
    values = ["012345678", "01 234 5678", "pending", " ", None, "12-3456789", "\t123456789\n", "0",
              "1234567890", "ab12cd3456789"]
    assert _one_col(spark, values, normalize_ein) == [
        "01-2345678", "01-2345678", "pending", None, None, "12-3456789", "12-3456789", "0",
        "1234567890", "12-3456789"]


def test_normalize_ein_is_idempotent(spark):
    values = ["012345678", "01 234 5678", "pending", "12 - 3456789"]
    once = _one_col(spark, values, normalize_ein)
    assert _one_col(spark, once, normalize_ein) == once


def test_squeeze_ein(spark):
    values = ["01 234 5678", "12 - 3456789", "123456789", "  ", "  12 34 ", "a\t\tb c"]
    assert _one_col(spark, values, squeeze_ein) == [
        "01234 5678", "12- 3456789", "123456789", None, "1234", "ab c"]


def test_lenient_timestamp(spark):
    values = ["2023-02-28", "2023-02-30", "2023-02-28 13:04:05", "03/15/2019", " 2020-01-01 ",
              "", "2023-02-28 24:00:00", "2023-02-28 23:59:60", "2024-02-29", "20230-01-01"]
    utc = dt.timezone.utc
    got = [None if v is None else v for v in _one_col(
        spark, values, lambda c: F.unix_micros(lenient_timestamp(c)))]
    expect = [dt.datetime(2023, 2, 28, tzinfo=utc), None, dt.datetime(2023, 2, 28, 13, 4, 5, tzinfo=utc),
              None, dt.datetime(2020, 1, 1, tzinfo=utc), None, None, None,
              dt.datetime(2024, 2, 29, tzinfo=utc), None]
    assert got == [None if e is None else int(e.timestamp() * 1_000_000) for e in expect]


def test_severity_bands(spark):
    df = spark.createDataFrame([(9,), (8,), (5,), (20,), (21,), (None,)], "obs long")
    pct = (F.col("obs") - F.lit(10)).cast("double") / F.lit(10.0)
    got = [r[0] for r in df.select(severity(pct)).collect()]
    assert got == ["Low", "Medium", "High", "High", "Critical", "Unknown"]


def test_domain_label_name(spark):
    assert _one_col(spark, ["alpha-co.example", "nodot", "a.b.c"], domain_label_name) == [
        "alpha-co", "nodot", "a.b"]
