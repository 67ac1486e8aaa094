"""Plan interval operators on small plan tables built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from benefitlens.operators import intervals

SCHEMA = "company_ein string, plan_type string, carrier_name string, start_date date, end_date date"
COMPANIES = "company_ein string, company_name string, domain string"


def d(m, day, y=2022):
    return dt.date(y, m, day)


def _companies(spark):
    return spark.createDataFrame([("11-1111111", "acme", "acme.example")], COMPANIES)


def test_seven_days_is_no_gap_eight_is(spark):
    plans = spark.createDataFrame([
        ("11-1111111", "Medical", "A", d(1, 1), d(1, 31)), ("11-1111111", "Medical", "B", d(2, 7), d(3, 31)),
        ("11-1111111", "Dental", "A", d(1, 1), d(1, 31)), ("11-1111111", "Dental", "B", d(2, 8), d(3, 31)),
    ], SCHEMA)
    rows = intervals.coverage_gaps(plans, _companies(spark)).collect()
    assert [(r.gap_start, r.gap_end, r.gap_length_days) for r in rows] == [(d(1, 31), d(2, 8), 8)]


def test_next_carrier_is_after_the_resuming_plan(spark):
    plans = spark.createDataFrame([
        ("11-1111111", "Medical", "A", d(1, 1), d(1, 31)),
        ("11-1111111", "Medical", "B", d(3, 1), d(3, 31)),
        ("11-1111111", "Medical", "C", d(4, 1), d(4, 30)),
    ], SCHEMA)
    row = intervals.coverage_gaps(plans, _companies(spark), detail=True).collect()[0]
    assert (row.previous_carrier, row.resuming_carrier, row.next_carrier) == ("A", "B", "C")


def test_nested_plan_gives_a_neighbour_gap_but_no_running_max_gap(spark):
    plans = spark.createDataFrame([
        ("11-1111111", "Medical", "A", d(1, 1), d(12, 31)),
        ("11-1111111", "Medical", "B", d(2, 1), d(2, 28)),
        ("11-1111111", "Medical", "C", d(6, 1), d(12, 31)),
    ], SCHEMA)
    gaps = intervals.coverage_gaps(plans, _companies(spark)).collect()
    assert [r.gap_length_days for r in gaps] == [93]
    assert intervals.running_max_gaps(plans).count() == 0
    spans = intervals.coverage_spans(plans).collect()
    assert [(s.span_start, s.span_end, s.plans) for s in spans] == [(d(1, 1), d(12, 31), 3)]


def test_open_plan_blocks_gaps(spark):
    plans = spark.createDataFrame([
        ("11-1111111", "Medical", "A", d(1, 1), None),
        ("11-1111111", "Medical", "B", d(6, 1), d(6, 30)),
        ("11-1111111", "Medical", "C", d(9, 1), d(9, 30)),
    ], SCHEMA)
    assert intervals.coverage_gaps(plans, _companies(spark)).count() == 1  # B -> C only
    assert intervals.running_max_gaps(plans).count() == 0
    spans = intervals.coverage_spans(plans).collect()
    assert [(s.span_start, s.span_end, s.plans) for s in spans] == [(d(1, 1), None, 3)]


def test_spans_break_exactly_at_running_max_gaps(spark):
    plans = spark.createDataFrame([
        ("11-1111111", "Vision", "A", d(1, 1), d(1, 31)),
        ("11-1111111", "Vision", "A", d(1, 1), d(1, 31)),
        ("11-1111111", "Vision", "B", d(2, 5), d(2, 28)),
        ("11-1111111", "Vision", "C", d(4, 1), d(4, 30)),
    ], SCHEMA)
    spans = sorted((s.span_start, s.span_end, s.plans) for s in intervals.coverage_spans(plans).collect())
    assert spans == [(d(1, 1), d(2, 28), 3), (d(4, 1), d(4, 30), 1)]
    gaps = intervals.running_max_gaps(plans).collect()
    assert [(g.gap_start, g.gap_end) for g in gaps] == [(d(2, 28), d(4, 1))]


def test_unknown_company_keeps_gap_with_null_name(spark):
    plans = spark.createDataFrame([
        ("99-9999999", "Medical", "A", d(1, 1), d(1, 31)), ("99-9999999", "Medical", "B", d(3, 1), None),
    ], SCHEMA)
    rows = intervals.coverage_gaps(plans, _companies(spark)).collect()
    assert len(rows) == 1 and rows[0].company_name is None


def test_result_does_not_depend_on_input_order_or_partitions(spark):
    rnd = random.Random(7)
    rows = []
    for company in range(5):
        for k in range(12):
            start = d(1, 1, 2019) + dt.timedelta(days=rnd.randint(0, 2000))
            end = None if rnd.random() < 0.1 else start + dt.timedelta(days=rnd.randint(20, 400))
            rows.append((f"1{company}-0000000", rnd.choice(["Medical", "Dental"]),
                         rnd.choice(["A", "B", None]), start, end))
    rows += rows[:5]  # repeated plans stay separate plans
    base = None
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        plans = spark.createDataFrame(shuffled, SCHEMA).repartition(seed + 1)
        got = sorted(map(tuple, intervals.coverage_gaps(plans, _companies(spark), detail=True).collect()),
                     key=str)
        base = base or got
        assert got == base


def _brute_force(rows):
    """Neighbours, running-max gaps and spans computed one group at a time."""
    def key(r):
        return (r[3], r[4] is None, r[4] or dt.date.min, r[2] is None, r[2] or "")
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    neighbours, gaps, spans, tenures, overlaps = [], [], [], [], []
    for g, rs in groups.items():
        rs.sort(key=key)
        until, open_before, span = None, False, None
        for i, r in enumerate(rs):
            prev = rs[i - 1] if i else None
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            neighbours.append((*g, r[2], r[3], r[4], prev and prev[3], prev and prev[4],
                               prev and prev[2], nxt and nxt[2]))
            if prev is None or prev[2] != r[2]:
                tenures.append([*g, r[2], r[3], [], 0])
            tenures[-1][4].append(r[4])
            tenures[-1][5] += 1
            if open_before or (until is not None and r[3] <= until):
                overlaps.append((*g, r[2], r[3], r[4], open_before, until))
            opens = not open_before and until is not None and (r[3] - until).days > 7
            if opens:
                gaps.append((*g, until, r[3], (r[3] - until).days))
            if span is None or opens:
                span = [*g, r[3], r[4], 0, r[4] is None]
                spans.append(span)
            span[3] = max(span[3], r[4]) if span[3] and r[4] else (span[3] or r[4])
            span[4] += 1
            span[5] = span[5] or r[4] is None
            open_before = open_before or r[4] is None
            until = max(until, r[4]) if until and r[4] else (until or r[4])
    spans = [(s[0], s[1], s[2], None if s[5] else s[3], s[4]) for s in spans]
    tenures = [(t[0], t[1], t[2], t[3], None if None in t[4] else max(t[4]), t[5]) for t in tenures]
    return (sorted(neighbours, key=str), sorted(gaps, key=str), sorted(spans, key=str),
            sorted(tenures, key=str), sorted(overlaps, key=str))


def test_a_hot_group_spread_over_chunks_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):  # one company holding most plans
        start = d(1, 1, 2000) + dt.timedelta(days=rnd.randint(0, 9000))
        end = None if rnd.random() < 0.002 else start + dt.timedelta(days=rnd.randint(-3, 12))
        rows.append(("11-1111111", "Medical", rnd.choice(["A", "B", None]), start, end))
    rows += rows[100:400]  # exact copies
    for company in range(20):
        for k in range(3):
            start = d(1, 1, 2021) + dt.timedelta(days=rnd.randint(0, 700))
            rows.append((f"2{company:01d}-0000000", "Dental", "C", start, start + dt.timedelta(days=30)))
    plans = spark.createDataFrame(rows, SCHEMA).repartition(4)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        chunks = (intervals.in_chunks(plans).where(F.col("company_ein") == "11-1111111")
                  .select(intervals.CHUNK).distinct().count())
        assert chunks > 1
        want_n, want_g, want_s, want_t, want_o = _brute_force(rows)
        got_o = sorted(map(tuple, intervals.plan_overlaps(plans).collect()), key=str)
        got_t = sorted(map(tuple, intervals.carrier_tenures(plans).collect()), key=str)
        got_n = sorted(map(tuple, intervals.plan_neighbours(plans).collect()), key=str)
        got_g = sorted(map(tuple, intervals.running_max_gaps(plans).collect()), key=str)
        got_s = sorted(map(tuple, intervals.coverage_spans(plans).collect()), key=str)
    finally:
        spark.conf.set(key, before)
    assert got_n == want_n
    assert got_g == want_g
    assert got_s == want_s
    assert got_t == want_t
    assert got_o == want_o
