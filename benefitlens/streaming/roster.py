"""The roster reconciliation kept current while employees rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from benefitlens.operators import reconcile
from benefitlens.sources.tables import EMPLOYEES_SCHEMA
from benefitlens.streaming.upsert import KeyedResultTable

COUNT_SCHEMA = T.StructType([T.StructField("company_ein", T.StringType()),
                             T.StructField("observed", T.LongType())])


def read_employees_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The employees feed as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(EMPLOYEES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def observed_headcount(stream: DataFrame, companies: DataFrame, output_dir: str,
                       checkpoint: str) -> StreamingQuery:
    """Maintain distinct-email counts per resolved company EIN.

    Each (EIN, normalised email) pair is kept once by a stateful
    de-duplication in the checkpoint, so an address seen again in a later
    micro-batch is not counted twice. Each micro-batch adds its new pairs to
    the counts of the companies it touched.
    """
    spark = stream.sparkSession
    table = KeyedResultTable(spark, f"{output_dir}/observed", ["company_ein"], COUNT_SCHEMA)
    pairs = (reconcile.resolve_company(reconcile.roster_rows(stream), companies)
             .where(F.col("company_ein").isNotNull())
             .select("company_ein", "email_norm")
             .dropDuplicates(["company_ein", "email_norm"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("company_ein").agg(F.count(F.lit(1)).alias("added"))
        before = table.current(before_batch=batch_id)
        updated = (added.join(before, "company_ein", "left")
                   .select("company_ein",
                           (F.coalesce("observed", F.lit(0)) + F.col("added")).cast("long")
                           .alias("observed")))
        table.write_changes(batch_id, upserts=updated)

    return (pairs.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def roster_result(spark: SparkSession, output_dir: str, expected: DataFrame,
                  companies: DataFrame) -> DataFrame:
    """The roster report over the current counts."""
    counts = KeyedResultTable(spark, f"{output_dir}/observed", ["company_ein"], COUNT_SCHEMA).current()
    return reconcile.reconcile(counts, expected, companies)
