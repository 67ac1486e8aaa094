"""Feed and dimension tables, their declared schemas, and stored row positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSITION = "__pos__"

# Declared schemas of the three raw feeds. Ids are longs; EINs, emails and
# the employees start date arrive as text.
EMPLOYEES_SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("company_ein", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("notes", T.StringType()),
])
PLANS_SCHEMA = T.StructType([
    T.StructField("company_ein", T.StringType()),
    T.StructField("plan_type", T.StringType()),
    T.StructField("carrier_name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])
CLAIMS_SCHEMA = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("company_ein", T.StringType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("claim_type", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
FEED_SCHEMAS = {"employees": EMPLOYEES_SCHEMA, "plans": PLANS_SCHEMA, "claims": CLAIMS_SCHEMA}
SOURCES = ("employees", "plans", "claims")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet table per name."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, path: str, source: str,
              with_position: bool = False) -> DataFrame:
    """Read a feed with its declared column types.

    With ``with_position`` the frame gains ``__pos__``: the row's 0-based
    position in the stored table, files taken in path order and counted on
    across files. It is computed from the Parquet row index, so it does not
    depend on how the scan is split.
    """
    schema = FEED_SCHEMAS[source]
    raw = spark.read.parquet(path)
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if not with_position:
        return raw.select(*typed)
    return with_positions(raw, typed)


def with_positions(raw: DataFrame, columns: list | None = None) -> DataFrame:
    """Add ``__pos__`` to a freshly read Parquet frame (see :func:`read_feed`)."""
    columns = columns if columns is not None else [F.col(c) for c in raw.columns]
    located = raw.select(*columns,
                         F.col("_metadata.file_path").alias("__file__"),
                         F.col("_metadata.row_index").alias("__row_index__"))
    files = raw.inputFiles()
    if len(files) <= 1:
        return (located.withColumn(POSITION, F.col("__row_index__"))
                .drop("__file__", "__row_index__"))
    # One row per input file: the number of rows stored before it.
    per_file = located.groupBy("__file__").agg(F.count(F.lit(1)).alias("__rows__"))
    before = Window.orderBy("__file__").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "__file__", F.coalesce(F.sum("__rows__").over(before), F.lit(0)).alias("__offset__"))
    # The driver has listed all files already, so one row a file fits everywhere.
    return (located.join(F.broadcast(offsets), "__file__")
            .withColumn(POSITION, F.col("__offset__") + F.col("__row_index__"))
            .drop("__file__", "__row_index__", "__offset__"))


TABLES = ("companies", "domain_lookup", "expected_roster", "employees", "plans", "claims",
          "domain_attributes", "enrich_defaults", "load_state")


def register_tables(spark: SparkSession, tables_dir: str, names=TABLES) -> list[str]:
    """Register each table of a folder as a temporary view of the same name,
    for use from SQL. Returns the names registered."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(names)


class TableFolder:
    """The tables of one folder (``<name>.parquet`` each), read on demand."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def feed(self, source: str, with_position: bool = False) -> DataFrame:
        return read_feed(self.spark, self.path(source), source, with_position)
