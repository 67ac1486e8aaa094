"""Jobs without reference SQL, checked on the small table folders: identity
clusters against a brute-force union-find, the CSV report export against
the reports, event columns, and the approximate roster against the exact one."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from benefitlens.functions.ein import normalize_ein
from benefitlens.functions.text import strip_whitespace
from benefitlens.plans import export, lookups, quality, roster
from tests.test_graph import _union_find


def test_identity_clusters_match_union_find(spark, sf01):
    got = {(r.kind, r.node): (r.cluster_id, r.cluster_size) for r in
           lookups.company_identity_clusters_table(spark, sf01).collect()}
    lookup = spark.read.parquet(os.path.join(sf01, "domain_lookup.parquet")).select(
        F.lower(strip_whitespace("domain")).alias("d"), normalize_ein("company_ein").alias("e"))
    companies = spark.read.parquet(os.path.join(sf01, "companies.parquet")).select(
        F.lower("domain").alias("d"), normalize_ein("company_ein").alias("e"))
    edges = [(("domain", r.d), ("ein", r.e)) for r in lookup.unionByName(companies).collect()
             if r.d is not None and r.e is not None]
    # Union-find over (kind, text) nodes; the cluster name is the smallest EIN text.
    roots = _union_find(edges)
    members = {}
    for node, root in roots.items():
        members.setdefault(root, []).append(node)
    expected = {}
    for nodes in members.values():
        name = min(text for kind, text in nodes if kind == "ein")
        for node in nodes:
            expected[node] = (name, len(nodes))
    listed = {r.d for r in lookup.unionByName(companies).collect() if r.d is not None}
    expected |= {("domain", d): (None, 1) for d in listed if ("domain", d) not in expected}
    assert got == expected and any(name is None for name, _ in got.values())


def test_report_export_writes_one_csv_file_per_report(spark, sf001, scratch):
    counts = {r.report: r.rows for r in export.export_reports(spark, sf001, scratch).collect()}
    assert sorted(f for f in os.listdir(scratch) if f[0] != ".") == ["gaps.csv", "roster.csv", "spikes.csv"]
    for name, build in export.REPORTS:
        report = build(spark, sf001)
        with open(os.path.join(scratch, f"{name}.csv"), newline="") as f:
            header, *rows = csv.reader(f)
        assert header == report.columns and len(rows) == counts[name]
        assert [r[0] for r in rows] == [str(r[0]) for r in report.collect()]


def test_error_rows_are_delivered_beside_valid_ones(spark, sf001, scratch):
    expected = sorted(map(tuple, quality.failed_rules(spark, sf001).collect()))
    found = []
    for source in ("employees", "plans", "claims"):
        folder = os.path.join(scratch, source)
        valid = quality.clean_validate_job(spark, sf001, source, folder)
        assert valid.count() > 0
        for part in glob.glob(os.path.join(folder, "errors.csv", "part-*.csv")):
            with open(part, newline="") as f:
                header, *rows = csv.reader(f)
            assert header == ["row_id", "field", "error_reason", "source"]
            found += map(tuple, rows)
    assert sorted(found) == expected
    assert sorted(map(tuple, quality.validation_errors_table(spark, sf001).collect())) == expected


def test_approximate_roster_stays_within_tolerance(spark, sf01):
    exact = {r.company_name: r.observed for r in roster.roster_reconciliation_report(spark, sf01).collect()}
    approx = roster.roster_approx_report(spark, sf01).collect()
    assert len(approx) == len(exact)
    for r in approx:
        truth = exact[r.company_name]
        assert abs(r.observed - truth) <= max(1, 0.02 * truth)
        assert (r.observed == 0) == (truth == 0)
