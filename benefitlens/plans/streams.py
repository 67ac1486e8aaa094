"""Streaming jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benefitlens.plans.incremental_load import dimension_paths
from benefitlens.session import fresh_folder
from benefitlens.sources.tables import SOURCES
from benefitlens.streaming import feeds


def feed_file_pattern(tables_dir: str, name: str) -> str:
    """A file-stream path for table ``name`` of a folder of ``<name>.parquet``
    tables. A file stream needs a folder or a glob, so this is a glob that
    matches exactly that table, whether it is one file or a folder of parts."""
    return f"{tables_dir.rstrip('/')}/{name}.parq[u]et"


def file_tracking_load_job(spark: SparkSession, tables_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Load every feed file not seen before (no date watermark) and return all
    rows loaded so far. Reruns with the same folders process nothing twice."""
    out = output_dir or fresh_folder(spark, "streaming_incremental_etl")
    paths = {s: feed_file_pattern(tables_dir, s) for s in SOURCES}
    feeds.load_new_files(spark, paths, dimension_paths(tables_dir), f"{out}/data", f"{out}/checkpoints")
    return feeds.loaded_rows(spark, f"{out}/data")
