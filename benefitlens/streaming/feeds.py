"""The clean-and-validate load over newly arrived feed files.

Each source is a Parquet file stream; a run processes the files not seen
before and stops, and the checkpoint records which files were processed, so
every file is loaded exactly once across restarts. No date watermark is
applied, so late rows are never dropped. Row ids are positions within each
row's own file, and repeats are collapsed among rows of the same file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from benefitlens.operators.incremental import event_column, event_time
from benefitlens.operators.quality import (
    ERROR_COLUMNS, POSITION, SOURCE_COL, annotate, distinct_valid_rows, error_rows, told_columns,
)
from benefitlens.plans.incremental_load import CLEAN_SCHEMA, Dimensions
from benefitlens.sources.lookup import load_domain_lookup, load_enrichment_defaults
from benefitlens.sources.tables import FEED_SCHEMAS, SOURCES

FILE_COL = "__file__"


def load_new_files(spark: SparkSession, feeds: dict[str, str], dimensions: Dimensions,
                   output_dir: str, checkpoint_dir: str,
                   files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Start one file stream per source (in source order) and run each to the
    end of the files available now. Clean rows go to
    ``<output_dir>/clean/__source__=<s>/batch_id=N``, errors to
    ``<output_dir>/errors/<s>/batch_id=N``."""
    read = spark.read.parquet
    lookup = load_domain_lookup(read(dimensions.domain_lookup))
    attributes = read(dimensions.domain_attributes)
    defaults = load_enrichment_defaults(read(dimensions.enrich_defaults))
    queries = []
    for source in SOURCES:
        if source not in feeds:
            continue
        reader = spark.readStream.schema(FEED_SCHEMAS[source])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        raw = reader.parquet(feeds[source])
        located = raw.select(*raw.columns, F.col("_metadata.file_path").alias(FILE_COL),
                             F.col("_metadata.row_index").alias(POSITION))

        def write(batch: DataFrame, batch_id: int, source=source) -> None:
            column = event_column([c for c in batch.columns if c not in (POSITION, FILE_COL)], source)
            frame = batch.withColumn(column, event_time(batch, column)) if column else batch
            # The file path stays a data column, so repeats collapse only within a file.
            employees = source == "employees"
            annotated = annotate(source, frame, defaults, lookup if employees else None,
                                 attributes if employees else None)
            told = told_columns(source, annotated.columns, defaults)
            kept = annotated.drop(*told).persist()
            checked = kept.withColumns(told).select(*annotated.columns)
            clean = distinct_valid_rows(checked, told).drop(FILE_COL)
            stored = [c for c in CLEAN_SCHEMA.fieldNames() if c in clean.columns and c != SOURCE_COL]
            clean.select(*stored).write.mode("overwrite").parquet(
                f"{output_dir}/clean/{SOURCE_COL}={source}/batch_id={batch_id}")
            error_rows(checked).select(*ERROR_COLUMNS).write.mode("overwrite").option("header", True) \
                .csv(f"{output_dir}/errors/{source}/batch_id={batch_id}")
            kept.unpersist()

        query = (located.writeStream.foreachBatch(write)
                 .option("checkpointLocation", f"{checkpoint_dir}/{source}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        queries.append(query)
    return queries


def loaded_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """All clean rows loaded so far, in the clean-data column order."""
    stored = T.StructType([f for f in CLEAN_SCHEMA.fields if f.name != SOURCE_COL]
                          + [T.StructField(SOURCE_COL, T.StringType()),
                             T.StructField("batch_id", T.LongType())])
    return (spark.read.schema(stored).parquet(f"{output_dir}/clean")
            .select(*CLEAN_SCHEMA.fieldNames()))
