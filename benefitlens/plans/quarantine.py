"""A quarantine of rejected rows, from which corrections recover what they can.

Layout below the quarantine's folder::

    rejected/version=N/     whole raw rows with ``__pos__`` and their errors, after step N
    recovered/version=N/    cleaned rows that step N recovered
    done/version=N/         written last; only then does step N count

A stopped step leaves its version without ``done``; the next one writes that version
anew from the last complete one, so no row is lost or recovered twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.operators.quality import ERRORS_COL, POSITION, annotate, distinct_valid_rows
from benefitlens.sources.lookup import EnrichmentDefaults

_RAW = "__raw__"


class Quarantine:
    """Rejected rows of one source below ``root``."""

    def __init__(self, spark: SparkSession, root: str, source: str):
        self.spark, self.root, self.source = spark, root.rstrip("/"), source

    def version(self) -> int:
        """The last complete step, 0 before the first."""
        try:
            done = self.spark.read.schema("version int").parquet(f"{self.root}/done")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return 0
            raise
        return done.agg(F.max("version")).first()[0] or 0

    def rejected(self) -> DataFrame:
        """The rows in quarantine, as they came, with ``__pos__`` and ``__errors__``."""
        return self.spark.read.parquet(f"{self.root}/rejected/version={self.version()}")

    def _check(self, rows: DataFrame, defaults: EnrichmentDefaults, lookup: DataFrame, attributes: DataFrame) -> DataFrame:
        raw = F.struct(*[c for c in rows.columns if c != POSITION]).alias(_RAW)
        return annotate(self.source, rows.select("*", raw), defaults, lookup, attributes)

    def _finish(self, rejected: DataFrame, version: int) -> None:
        kept = rejected.where(F.size(ERRORS_COL) > 0).select(f"{_RAW}.*", POSITION, ERRORS_COL)
        kept.write.mode("overwrite").parquet(f"{self.root}/rejected/version={version}")
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/done/version={version}")

    def fill(self, rows: DataFrame, defaults: EnrichmentDefaults, lookup: DataFrame, attributes: DataFrame) -> None:
        """Put the rows of a feed (with ``__pos__``) that break a rule into a new quarantine."""
        if self.version():
            raise ValueError(f"{self.root} already holds a quarantine")
        self._finish(self._check(rows, defaults, lookup, attributes), 1)

    def replay(self, defaults: EnrichmentDefaults, lookup: DataFrame, attributes: DataFrame) -> DataFrame:
        """Check the quarantined rows again, with a corrected ``lookup``.

        Returns the rows that are valid now, cleaned and without repeats; they leave
        the quarantine with their copies, and the others stay with their errors.
        """
        version = self.version() + 1
        if version == 1:
            raise ValueError(f"{self.root} holds no quarantine")
        again = self._check(self.rejected().drop(ERRORS_COL), defaults, lookup, attributes)
        recovered = f"{self.root}/recovered/version={version}"
        distinct_valid_rows(again.drop(_RAW)).write.mode("overwrite").parquet(recovered)
        self._finish(again, version)
        return self.spark.read.parquet(recovered)
