"""Row lineage, cleaning, validation and de-duplication of the raw feeds.

One pass annotates every row of a source: lineage columns, the cleaned email
and EIN, the EIN inferred from the email domain, the company domain, the
enrichment attributes and an array of failed rules. Valid rows, error rows
and run counts are all projections of that one annotated frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benefitlens.functions.ein import normalize_ein
from benefitlens.functions.text import clean_email, load_domain
from benefitlens.operators.enrich import attribute_dimension, enrichment_columns
from benefitlens.operators.joins import left_join_spreading_nulls
from benefitlens.sources.lookup import ENRICHMENT_FIELDS, EnrichmentDefaults
from benefitlens.sources.tables import POSITION

SOURCE_COL = "__source__"
ROWID_COL = "__rowid__"
ERRORS_COL = "__errors__"
LINEAGE_AND_ENRICHMENT = [SOURCE_COL, ROWID_COL, "company_domain"] + [
    f"enrich_{k}" for k in ENRICHMENT_FIELDS]

ERROR_COLUMNS = ["row_id", "field", "error_reason", "source"]
ERROR_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ERROR_COLUMNS])
EMAIL_RULE = ("email", "invalid_or_missing_email")
EIN_RULE = ("company_ein", "missing_ein_infer_failed")


def lineage(df: DataFrame, source: str) -> DataFrame:
    """``__source__`` and ``__rowid__`` (the stored position as a decimal string)."""
    return df.withColumn(SOURCE_COL, F.lit(source)).withColumn(
        ROWID_COL, F.col(POSITION).cast("string"))


def _rule(failed, rule: tuple[str, str]):
    field, reason = rule
    return F.when(failed, F.struct(F.lit(field).alias("field"),
                                   F.lit(reason).alias("error_reason")))


def annotate(source: str, df: DataFrame, defaults: EnrichmentDefaults,
             lookup: DataFrame | None = None, attributes: DataFrame | None = None) -> DataFrame:
    """Clean, resolve and enrich one source; failed rules go to ``__errors__``.

    ``df`` holds the source columns and ``__pos__``. If it has an ``email``
    column, the address is cleaned (null when malformed), a missing EIN is
    inferred from the lookup EIN of the clean address's domain, the domain
    becomes ``company_domain`` and attributes are matched on it. Without an
    email column, there is no email rule, no inference, a null domain and the
    default attributes. A row fails ``company_ein`` when no EIN remains.

    Lookup and attributes are both keyed by domain, so they are combined
    into one dimension first and the feed is joined once.
    """
    source_cols = [c for c in df.columns if c != POSITION]
    has_email = "email" in df.columns
    out = df
    if has_email:
        out = out.withColumn("email", clean_email("email"))
    ein = normalize_ein("company_ein") if "company_ein" in df.columns else F.lit(None).cast("string")
    out = out.withColumn("company_ein", ein)
    added = [] if "company_ein" in source_cols else ["company_ein"]
    out = lineage(out, source)

    if has_email:
        out = out.withColumn("company_domain", load_domain("email"))
        dims = _domain_dimension(lookup, attributes)
        if dims is not None:
            out = left_join_spreading_nulls(out, dims, "company_domain", "dim_domain",
                                            F.col(POSITION))
            if lookup is not None:
                out = out.withColumn("company_ein", F.coalesce("company_ein", "lookup_ein"))
        matched = F.col("attr_domain").isNotNull() if attributes is not None else F.lit(False)
    else:
        out = out.withColumn("company_domain", F.lit(None).cast("string"))
    if has_email and attributes is not None:
        enriched = enrichment_columns(matched, defaults)
    else:
        enriched = [F.lit(defaults.value(k)).cast("string").alias(f"enrich_{k}")
                    for k in ENRICHMENT_FIELDS]

    rules = []
    if has_email:
        rules.append(_rule(F.col("email").isNull(), EMAIL_RULE))
    rules.append(_rule(F.col("company_ein").isNull(), EIN_RULE))
    errors = F.filter(F.array(*rules), lambda r: r.isNotNull()).alias(ERRORS_COL)

    return out.select(*source_cols, SOURCE_COL, ROWID_COL, *added, "company_domain", *enriched,
                      POSITION, errors)


def _domain_dimension(lookup: DataFrame | None, attributes: DataFrame | None) -> DataFrame | None:
    if lookup is None and attributes is None:
        return None
    parts = []
    if lookup is not None:
        parts.append(lookup.select(F.col("domain").alias("lookup_domain"),
                                   F.col("company_ein").alias("lookup_ein")))
    if attributes is not None:
        parts.append(attribute_dimension(attributes))
    if len(parts) == 1:
        only = parts[0]
        key = "lookup_domain" if lookup is not None else "attr_domain"
        return only.withColumn("dim_domain", F.col(key))
    lk, at = parts
    both = lk.join(at, lk["lookup_domain"] == at["attr_domain"], "full")
    return both.withColumn("dim_domain", F.coalesce("lookup_domain", "attr_domain"))


def told_columns(source: str, columns: Sequence[str], defaults: EnrichmentDefaults) -> dict[str, Column]:
    """Annotated columns that need not be stored, grouped or shuffled: the row id, which the
    position tells, the domain, which the clean email tells, and those with one value in all
    rows of the source."""
    told = {SOURCE_COL: F.lit(source), ROWID_COL: F.col(POSITION).cast("string")}
    if "email" in columns:
        told["company_domain"] = load_domain("email")
    else:
        told["company_domain"] = F.lit(None).cast("string")
        told |= {f"enrich_{k}": F.lit(defaults.value(k)).cast("string") for k in ENRICHMENT_FIELDS}
    return told


def store_annotated(annotated: DataFrame, source: str, defaults: EnrichmentDefaults, path: str) -> DataFrame:
    """Write an annotated source to the new folder ``path``, and return it as stored."""
    told = told_columns(source, annotated.columns, defaults)
    annotated.drop(*told).write.option("compression", "zstd").parquet(path)
    return annotated.sparkSession.read.parquet(path).withColumns(told).select(*annotated.columns)


def output_columns(annotated: DataFrame) -> list[str]:
    """Source, lineage and enrichment columns of an annotated frame, in order."""
    return [c for c in annotated.columns if c not in (POSITION, ERRORS_COL)]


def valid_rows(annotated: DataFrame) -> DataFrame:
    """Rows that passed every applicable rule (still with ``__pos__``)."""
    return annotated.where(F.size(ERRORS_COL) == 0)


def distinct_valid_rows(annotated: DataFrame, told: dict[str, Column] | None = None) -> DataFrame:
    """Valid rows, rows equal in every output column except ``__rowid__``
    collapsed to the one stored first (smallest position).

    Grouping on the data columns is a partial (map-side) aggregation, so
    repeated rows are combined before the shuffle. Columns in ``told`` (see
    :func:`told_columns`) are added afterwards.
    """
    told = told or {ROWID_COL: F.col(POSITION).cast("string")}
    cols = output_columns(annotated)
    data_cols = [c for c in cols if c not in told]
    collapsed = (valid_rows(annotated)
                 .groupBy(*data_cols)
                 .agg(F.min(POSITION).alias(POSITION)))
    return collapsed.select(*[told[c].alias(c) if c in told else F.col(c) for c in cols])


def error_rows(annotated: DataFrame) -> DataFrame:
    """One row per failed rule: ``row_id, field, error_reason, source``."""
    return (annotated.where(F.size(ERRORS_COL) > 0)
            .select(F.col(ROWID_COL).alias("row_id"), F.inline(ERRORS_COL), F.col(SOURCE_COL).alias("source"))
            .select(*ERROR_COLUMNS))


def dedupe_with_counts(df: DataFrame, first_position: bool = False) -> DataFrame:
    """One row per distinct row (null equals null) with ``copies``; with
    ``first_position`` also ``first_rowid``, the smallest ``__pos__``."""
    data_cols = [c for c in df.columns if c != POSITION]
    aggs = [F.count(F.lit(1)).alias("copies")]
    if first_position:
        aggs.insert(0, F.min(POSITION).alias("first_rowid"))
    return df.groupBy(*data_cols).agg(*aggs)
