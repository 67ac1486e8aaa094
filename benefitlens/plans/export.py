"""Export of the three reports as CSV files with header lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from benefitlens.plans.claims import cost_spikes_report
from benefitlens.plans.coverage import coverage_gaps_report
from benefitlens.plans.roster import roster_reconciliation_report
from benefitlens.session import fresh_folder
from benefitlens.sources.csv import write_csv_file

REPORTS = (("gaps", coverage_gaps_report),
           ("spikes", cost_spikes_report),
           ("roster", roster_reconciliation_report))


def write_report_csv(report: DataFrame, path: str) -> int:
    """Write a report, in its order, as one CSV file with a header line; return its row count."""
    counter = Observation("rows")
    write_csv_file(report.observe(counter, F.count(F.lit(1)).alias("rows")), path)
    return int(counter.get.get("rows", 0))


def export_reports(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Run the gap, spike and roster reports in that order, writing each to
    ``<output_dir>/<report>.csv``; the first failure stops the rest."""
    rows = [(name, write_report_csv(build(spark, tables_dir), f"{output_dir.rstrip('/')}/{name}.csv"))
            for name, build in REPORTS]
    return spark.createDataFrame(rows, "report string, rows long")


def report_export_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the three reports into a fresh folder (or ``output_dir``)."""
    return export_reports(spark, tables_dir, output_dir or fresh_folder(spark, "report_export"))
