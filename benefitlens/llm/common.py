"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.session import fresh_folder

SPACES = r"[ \t-\r]+"                   # ASCII white space: 0x20, 0x09 to 0x0D
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body).getItem(0)


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.size(words_of(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """A-Z folded to a-z; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str, rows_per_batch: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Later steps start from these files, so a lost executor replays one step
    only, and work that two readers share is done once. Shuffle files of the
    finished step are dropped as soon as it is written. ``rows_per_batch`` bounds
    what a Python function of this step gets at once, for rows of megabytes.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, re.sub(r"\W+", "-", name))
    settings = {_CLEANUP: "true"} | ({_BATCH_ROWS: str(rows_per_batch)} if rows_per_batch else {})
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def tokenizer_path(file: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)
