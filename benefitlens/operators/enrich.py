"""Company attributes by email domain, and the job that fills the attribute table.

Attributes are a dimension keyed by domain. Rows are enriched with a join, not
a per-row call; rows without a domain, or with one the table lacks, get the
default record. Filling the table asks an outside provider once per new
domain, on executors, and keeps only successful answers.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benefitlens.operators.joins import left_join_spreading_nulls
from benefitlens.sources.lookup import ENRICHMENT_FIELDS, EnrichmentDefaults


def enrichment_columns(matched: F.Column, defaults: EnrichmentDefaults,
                       prefix: str = "attr_") -> list:
    """``enrich_<field>`` columns: the attribute when matched, else the default."""
    return [F.when(matched, F.col(prefix + k))
            .otherwise(F.lit(defaults.value(k)).cast("string"))
            .alias(f"enrich_{k}") for k in ENRICHMENT_FIELDS]


def attribute_dimension(attributes: DataFrame, prefix: str = "attr_") -> DataFrame:
    """Attributes renamed for a join: ``attr_domain, attr_<field>...``."""
    return attributes.select(F.col("domain").alias(prefix + "domain"),
                             *[F.col(k).cast("string").alias(prefix + k) for k in ENRICHMENT_FIELDS])


def enrich_by_domain(df: DataFrame, attributes: DataFrame, defaults: EnrichmentDefaults,
                     domain_col: str = "company_domain") -> DataFrame:
    """Add ``enrich_industry, enrich_revenue, enrich_headcount`` by exact domain
    match; matched attribute nulls are kept as nulls."""
    dims = attribute_dimension(attributes)
    joined = left_join_spreading_nulls(df, dims, domain_col, "attr_domain")
    matched = F.col("attr_domain").isNotNull()
    keep = [F.col(c) for c in df.columns]
    return joined.select(*keep, *enrichment_columns(matched, defaults))


# Waits before the second and third attempt and after the last failure, in seconds.
RETRY_WAITS = (0.2, 0.4, 0.8)

FETCHED_SCHEMA = T.StructType(
    [T.StructField("domain", T.StringType())]
    + [T.StructField(k, T.StringType()) for k in ENRICHMENT_FIELDS]
    + [T.StructField("fetched_at", T.TimestampType())])


def _ask(provider: Callable[[str], dict], domain: str, attempts: int,
         waits: tuple[float, ...]) -> dict | None:
    for attempt in range(attempts):
        try:
            answer = provider(domain)
            if answer is not None:
                return answer
        except Exception:
            pass
        time.sleep(waits[min(attempt, len(waits) - 1)])
    return None


def fetch_attributes(domains: DataFrame, cached: DataFrame, provider: Callable[[str], dict],
                     attempts: int = 3, waits: tuple[float, ...] = RETRY_WAITS,
                     parallelism: int | None = None) -> DataFrame:
    """Ask ``provider`` for each domain not yet in ``cached``; return the answers.

    ``domains`` has a ``domain`` column (nulls ignored, repeats collapsed).
    Each new domain is asked up to ``attempts`` times with the given waits;
    a domain that never succeeds is left out, so it is asked again next time
    and rows keep using the defaults meanwhile. ``parallelism`` bounds the
    number of concurrent callers. Spark may retry a task, so the provider
    must be idempotent; write the result before joining it.
    """
    new = (domains.where(F.col("domain").isNotNull()).select("domain").distinct()
           .join(cached.select("domain"), "domain", "left_anti"))
    if parallelism:
        new = new.repartition(parallelism)

    def ask_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for domain in batch["domain"]:
                answer = _ask(provider, domain, attempts, waits)
                if answer is not None:
                    out.append({"domain": domain,
                                **{k: (None if answer.get(k) is None else str(answer.get(k)))
                                   for k in ENRICHMENT_FIELDS},
                                "fetched_at": pd.Timestamp.now(tz="UTC")})
            yield pd.DataFrame(out, columns=FETCHED_SCHEMA.fieldNames())

    return new.mapInPandas(ask_batches, FETCHED_SCHEMA)


def refresh_attribute_table(domains: DataFrame, cached: DataFrame,
                            provider: Callable[[str], dict], **kwargs) -> DataFrame:
    """The attribute table after one fill: cached rows plus new successful answers."""
    fetched = fetch_attributes(domains, cached, provider, **kwargs)
    keep = cached.select(*[F.col(c).cast(FETCHED_SCHEMA[c].dataType) for c in FETCHED_SCHEMA.fieldNames()])
    return keep.unionByName(fetched)
