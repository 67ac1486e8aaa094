"""A lasting table of company attributes, filled by asking an outside provider.

Layout below the cache's folder::

    asked/run=N/       every domain asked in run N, with its attempts and any answer
    answers/run=N/     the answers of run N; run 0 holds those known at the start

``answers`` is a table of attributes by domain that the load can read as it is. Only
domains without an answer are asked, once per run whatever reads the result, since
later steps read stored answers. A run that stopped before its answers were added
gets them added by the next one, without asking again.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefitlens.sources.lookup import ENRICHMENT_FIELDS

_FIELDS = ", ".join(f"{name} string" for name in ENRICHMENT_FIELDS)
ANSWERS = f"domain string, {_FIELDS}, fetched_at timestamp"
_ASKED = f"{ANSWERS}, attempts long, answered boolean"


class AttributeCache:
    """Stored answers below ``root``. ``waits`` are the seconds between attempts, so
    there is one attempt more than waits."""

    def __init__(self, spark: SparkSession, root: str, waits: tuple[float, ...] = (0.2, 0.4)):
        self.spark, self.root, self.waits = spark, root.rstrip("/"), waits

    def _read(self, table: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"{schema}, run int").parquet(f"{self.root}/{table}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def start(self, known: DataFrame) -> None:
        """Take over attributes that are known already."""
        known.select("domain", *[F.col(c).cast("string") for c in ENRICHMENT_FIELDS], "fetched_at").write.parquet(
            f"{self.root}/answers/run=0")

    def answers(self) -> DataFrame:
        """All stored answers, with the run that each came from."""
        stored = self._read("answers", ANSWERS)
        return self.spark.createDataFrame([], f"{ANSWERS}, run int") if stored is None else stored

    def asked(self) -> DataFrame:
        """Every question so far: domain, run, attempts and whether it was answered."""
        stored = self._read("asked", _ASKED)
        stored = self.spark.createDataFrame([], f"{_ASKED}, run int") if stored is None else stored
        return stored.select("domain", "run", "attempts", "answered")

    def _add_answers(self, run: int) -> None:
        asked = self.spark.read.schema(_ASKED).parquet(f"{self.root}/asked/run={run}")
        asked.where("answered").drop("attempts", "answered").write.mode("overwrite").parquet(f"{self.root}/answers/run={run}")

    def refresh(self, domains: DataFrame, provider: Callable[[str], dict | None], callers: int | None = None) -> DataFrame:
        """Ask ``provider`` for each of ``domains`` that has no answer yet, and return all answers.

        A failure, by exception or None, is not stored and gets asked again next time.
        ``callers`` bounds how many tasks ask at once. Spark repeats a lost task, so a
        question may reach the provider again then.
        """
        last = self.asked().agg(F.max("run")).first()[0] or 0
        if last:
            self._add_answers(last)
        new = (domains.where("domain IS NOT NULL").select("domain").distinct()
               .join(self.answers().select("domain"), "domain", "left_anti"))
        new = new.repartition(callers) if callers else new
        new.mapInArrow(_questions(provider, self.waits), _ASKED).write.mode("overwrite").parquet(f"{self.root}/asked/run={last + 1}")
        self._add_answers(last + 1)
        return self.answers()


def _questions(provider: Callable[[str], dict | None], waits: tuple[float, ...]):
    def ask(domain: str) -> tuple[dict | None, int]:
        for attempt in range(len(waits) + 1):
            try:
                answer = provider(domain)
            except Exception:                   # whatever the provider raises counts as no answer
                answer = None
            if answer is not None:
                return answer, attempt + 1
            if attempt < len(waits):
                time.sleep(waits[attempt])
        return None, len(waits) + 1

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for domain in batch["domain"].to_pylist():
                answer, attempts = ask(domain)
                fields = {k: None if (answer or {}).get(k) is None else str(answer[k]) for k in ENRICHMENT_FIELDS}
                yield pa.RecordBatch.from_pydict(
                    {"domain": [domain]} | {k: pa.array([v], pa.string()) for k, v in fields.items()}
                    | {"fetched_at": pa.array([time.time_ns() // 1000], pa.timestamp("us", "UTC")),
                       "attempts": pa.array([attempts], pa.int64()), "answered": [answer is not None]})
    return questions
