"""Plan coverage jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benefitlens.functions.time import lenient_timestamp, utc_date
from benefitlens.operators import intervals
from benefitlens.operators.quality import distinct_valid_rows
from benefitlens.operators.uncovered import count_uncovered, coverage_breaks
from benefitlens.plans.quality import annotated_source
from benefitlens.sources.tables import TableFolder


def coverage_gaps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of more than 7 days between consecutive plans of a company and plan type."""
    t = TableFolder(spark, tables_dir)
    return intervals.coverage_gaps(t.feed("plans"), t.table("companies"))


def coverage_gaps_detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap report with EIN, plan type, resuming carrier and previous plan start."""
    t = TableFolder(spark, tables_dir)
    return intervals.coverage_gaps(t.feed("plans"), t.table("companies"), detail=True)


def plan_neighbours_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plan with its neighbouring plans' dates and carriers."""
    return intervals.plan_neighbours(TableFolder(spark, tables_dir).feed("plans"))


def running_max_gaps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps measured from the latest end date so far (no false gaps from nested plans)."""
    return intervals.running_max_gaps(TableFolder(spark, tables_dir).feed("plans"))


def carrier_switches_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of carrier between consecutive plans."""
    return intervals.carrier_switches(TableFolder(spark, tables_dir).feed("plans"))


def carrier_tenures_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of one carrier per company and plan type."""
    return intervals.carrier_tenures(TableFolder(spark, tables_dir).feed("plans"))


def plan_overlaps_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans starting while earlier coverage of the same type is still running."""
    return intervals.plan_overlaps(TableFolder(spark, tables_dir).feed("plans"))


def coverage_spans_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous coverage spans bridging breaks of up to 7 days."""
    return intervals.coverage_spans(TableFolder(spark, tables_dir).feed("plans"))


def uncovered_employees_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every break in a company's plan coverage with the employees it left without a plan."""
    employed_from = utc_date(lenient_timestamp("start_date")).alias("employed_from")
    people = annotated_source(spark, tables_dir, "employees").select("person_id", "company_ein", employed_from).distinct()
    breaks = coverage_breaks(distinct_valid_rows(annotated_source(spark, tables_dir, "plans")))
    return count_uncovered(breaks, people)
