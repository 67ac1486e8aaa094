"""Plan intervals per company and plan type: neighbours, gaps and spans.

Plans are grouped by ``company_ein`` and ``plan_type`` exactly as stored and
ordered by start date, end date and carrier, nulls last, then by scan
position, which makes the order total.

One company may hold a large share of all plans, so a group is never handed
to a single task. The plans are range-partitioned on the whole order; each
range (a *chunk*) is bounded in size, and a group too large for one task
spans consecutive chunks. Windows run per group and chunk, and what crosses
a chunk boundary (the neighbour on the other side, the running maximum end
date, the number of spans so far) is carried over from a table with one row
per chunk, so only a table bounded by the number of partitions is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from benefitlens.session import ensure_checkpoint_dir

GROUP = ("company_ein", "plan_type")
CHUNK = "_chunk"
SEQ = "_row_seq"


def _order_cols(tie_breakers: Sequence[str]) -> tuple[str, ...]:
    return ("start_date", "end_date", *tie_breakers)


def _total_order(tie_breakers: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in (*GROUP, *_order_cols(tie_breakers), SEQ)]


def plan_window(tie_breakers: Sequence[str] = ("carrier_name",)) -> WindowSpec:
    """Window over one chunk of one company's plans of one type, in coverage order."""
    order = [F.col(c).asc_nulls_last() for c in (*_order_cols(tie_breakers), SEQ)]
    return Window.partitionBy(*GROUP, CHUNK).orderBy(*order)


def in_chunks(plans: DataFrame, tie_breakers: Sequence[str] = ("carrier_name",)) -> DataFrame:
    """The plan columns the interval reports use, range-partitioned on the
    total order and tagged with the chunk (range) number and scan position.

    Chunk numbers follow the order: every row of chunk ``k`` sorts before
    every row of chunk ``k + 1``. The scan position lets even exact copies of
    one plan fall into different chunks; it is stable for a table scan.
    """
    cols = list(dict.fromkeys((*GROUP, "carrier_name", *_order_cols(tie_breakers))))
    ranged = (plans.select(*cols)
              .withColumn(SEQ, F.monotonically_increasing_id())
              .repartitionByRange(*_total_order(tie_breakers)))
    # Stored, because range bounds are sampled: every reader must see the same chunks.
    ensure_checkpoint_dir(plans.sparkSession)
    return ranged.withColumn(CHUNK, F.spark_partition_id()).checkpoint()


def _sort_key(tie_breakers: Sequence[str]) -> Column:
    """A struct that compares like the total order (nulls last per field)."""
    fields = []
    for c in (*GROUP, *_order_cols(tie_breakers)):
        fields += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    fields.append(F.col(SEQ).alias(SEQ))
    if "carrier_name" not in tie_breakers:
        fields.append(F.col("carrier_name").alias("carrier_name"))
    return F.struct(*fields)


def chunk_bounds(chunked: DataFrame, tie_breakers: Sequence[str] = ("carrier_name",)) -> DataFrame:
    """One row per chunk: its first row ``lo``, its last row ``hi``, and over
    the rows of its last group the latest end date (``tail_until``) and
    whether any plan is open-ended (``tail_open``).

    A struct led by the group keys compares group first, so its maximum
    belongs to the chunk's last group and carries that group's largest value.
    Each chunk is one partition, so the aggregation is map-side and the
    result has as many rows as there are partitions.
    """
    key = _sort_key(tie_breakers)

    def last_group_max(value: Column) -> Column:
        group = [x for c in GROUP for x in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]
        return F.max(F.struct(*group, value.alias("v")))["v"]

    return chunked.groupBy(CHUNK).agg(
        F.min(key).alias("lo"), F.max(key).alias("hi"),
        last_group_max(F.col("end_date")).alias("tail_until"),
        last_group_max(F.col("end_date").isNull().cast("int")).alias("tail_open"))


def _same_group(a: Column, b: Column) -> Column:
    return F.coalesce(a["company_ein"].eqNullSafe(b["company_ein"])
                      & a["plan_type"].eqNullSafe(b["plan_type"]), F.lit(False))


def _in_first_group(bounds_lo: str = "lo") -> Column:
    """The row belongs to the group its chunk starts with."""
    return (F.col("company_ein").eqNullSafe(F.col(bounds_lo)["company_ein"])
            & F.col("plan_type").eqNullSafe(F.col(bounds_lo)["plan_type"]))


def _across_chunks() -> WindowSpec:
    # Over the per-chunk table only: one row per partition, so one task holds it.
    return Window.orderBy(CHUNK)


def plan_neighbours(plans: DataFrame, tie_breakers: Sequence[str] = ("carrier_name",)) -> DataFrame:
    """Every plan with the dates and carrier of the plan before it and the
    carrier of the plan after it (null at the ends)."""
    neighbours, _ = _neighbours_in_chunks(plans, tie_breakers)
    return neighbours.drop(CHUNK, SEQ)


def _neighbours_in_chunks(plans: DataFrame,
                          tie_breakers: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Neighbour columns with the chunk number and position kept, and the
    per-chunk bounds."""
    chunked = in_chunks(plans, tie_breakers)
    w = plan_window(tie_breakers)
    local = chunked.select(
        *GROUP, "carrier_name", "start_date", "end_date", CHUNK, SEQ,
        F.lag("start_date").over(w).alias("_prev_start"),
        F.lag("end_date").over(w).alias("_prev_end"),
        F.lag("carrier_name").over(w).alias("_prev_carrier"),
        F.lead("carrier_name").over(w).alias("_next_carrier"))
    bounds = chunk_bounds(chunked, tie_breakers)
    prev_hi, next_lo = F.lag("hi").over(_across_chunks()), F.lead("lo").over(_across_chunks())
    fixes = bounds.select(
        CHUNK, F.col("lo")[SEQ].alias("_first_seq"), F.col("hi")[SEQ].alias("_last_seq"),
        F.when(_same_group(prev_hi, F.col("lo")), prev_hi).alias("_before"),
        F.when(_same_group(next_lo, F.col("hi")), next_lo).alias("_after"))
    joined = local.join(F.broadcast(fixes), CHUNK)
    first, last = F.col(SEQ) == F.col("_first_seq"), F.col(SEQ) == F.col("_last_seq")
    return joined.select(
        *GROUP, "carrier_name", "start_date", "end_date", CHUNK, SEQ,
        F.when(first, F.col("_before")["start_date"]).otherwise(F.col("_prev_start")).alias("prev_start_date"),
        F.when(first, F.col("_before")["end_date"]).otherwise(F.col("_prev_end")).alias("prev_end_date"),
        F.when(first, F.col("_before")["carrier_name"]).otherwise(F.col("_prev_carrier"))
        .alias("previous_carrier"),
        F.when(last, F.col("_after")["carrier_name"]).otherwise(F.col("_next_carrier")).alias("next_carrier")), bounds


def gaps_between_neighbours(plans: DataFrame, min_gap_days: int = 7,
                            tie_breakers: Sequence[str] = ("carrier_name",)) -> DataFrame:
    """Gaps measured from the immediately preceding plan's end date.

    A plan P whose predecessor Q has an end date opens a gap when
    ``P.start_date - Q.end_date > min_gap_days``. ``next_carrier`` is the
    carrier of the plan after P, not P's own (that is ``resuming_carrier``).
    A short plan nested in a longer one can therefore produce a gap.
    """
    n = plan_neighbours(plans, tie_breakers)
    length = F.datediff("start_date", "prev_end_date").cast("long")
    return (n.where(F.col("prev_end_date").isNotNull() & (length > min_gap_days))
            .select(*GROUP,
                    F.col("prev_end_date").alias("gap_start"),
                    F.col("start_date").alias("gap_end"),
                    length.alias("gap_length_days"),
                    "previous_carrier",
                    F.col("carrier_name").alias("resuming_carrier"),
                    "next_carrier",
                    "prev_start_date"))


def coverage_gaps(plans: DataFrame, companies: DataFrame, min_gap_days: int = 7,
                  detail: bool = False) -> DataFrame:
    """The coverage gap report, ordered by company EIN, plan type and gap start.

    Company names come from ``companies`` (unique per EIN); a gap of an
    unlisted company stays, with a null name. With ``detail`` the EIN, plan
    type, resuming carrier and the start of the plan before the gap are kept.
    """
    gaps = gaps_between_neighbours(plans, min_gap_days)
    names = companies.select("company_ein", "company_name")
    labelled = gaps.join(names, "company_ein", "left")
    # Required order first; the remaining keys only make ties deterministic.
    ordered = labelled.orderBy(*[F.col(c).asc_nulls_last() for c in (
        "company_ein", "plan_type", "gap_start", "gap_end", "previous_carrier",
        "resuming_carrier", "next_carrier", "prev_start_date")])
    if detail:
        return ordered.select("company_ein", "plan_type", "company_name", "gap_start",
                              "gap_end", "gap_length_days", "previous_carrier",
                              "resuming_carrier", "next_carrier", "prev_start_date")
    return ordered.select("company_name", "gap_start", "gap_end", "gap_length_days",
                          "previous_carrier", "next_carrier")


def carrier_switches(plans: DataFrame) -> DataFrame:
    """Each change of carrier between consecutive plans of a company and plan
    type: the plan that starts with a different carrier than the one before
    it (null carriers count as a carrier of their own)."""
    n = plan_neighbours(plans)
    changed = ~F.col("carrier_name").eqNullSafe(F.col("previous_carrier"))
    return (n.where(F.col("prev_start_date").isNotNull() & changed)
            .select(*GROUP, F.col("start_date").alias("switch_date"),
                    F.col("previous_carrier").alias("from_carrier"),
                    F.col("carrier_name").alias("to_carrier"),
                    F.col("prev_end_date").alias("previous_end_date")))


def _carry_into_first_group(bounds: DataFrame, tails: DataFrame | None,
                            combine: dict[str, str]) -> DataFrame:
    """Per chunk, the tail values of all earlier chunks of the group it starts with.

    ``tails`` holds, per chunk, values over the rows of the chunk's last group
    (a group continuing into later chunks is always a chunk's last group);
    when it is ``None`` the values are columns of ``bounds``.
    Chunks whose last group is ``g`` are consecutive, so a running combine
    per last group, read at the previous chunk, gives the carry when the
    previous chunk ends with the group this chunk starts with.
    """
    t = bounds.select(CHUNK, "lo", "hi", *[c for c in combine if tails is None])
    if tails is not None:
        t = t.join(tails, CHUNK, "left")
    hi_group = [F.col("hi")["company_ein"], F.col("hi")["plan_type"]]
    run = Window.partitionBy(*hi_group).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, 0)
    funcs = {"max": F.max, "sum": F.sum}
    t = t.select(CHUNK, "lo", "hi", *[funcs[how](F.col(c)).over(run).alias(c) for c, how in combine.items()])
    prev = _across_chunks()
    continues = _same_group(F.lag("hi").over(prev), F.col("lo"))
    return t.select(CHUNK, "lo", *[F.when(continues, F.lag(c).over(prev)).alias(f"_carry_{c}")
                                   for c in combine])


def _last_group_tails(frame: DataFrame, bounds: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Per chunk, aggregates over the rows of the chunk's last group."""
    last_group = (F.col("company_ein").eqNullSafe(F.col("hi")["company_ein"])
                  & F.col("plan_type").eqNullSafe(F.col("hi")["plan_type"]))
    return (frame.join(F.broadcast(bounds.select(CHUNK, "hi")), CHUNK)
            .where(last_group).groupBy(CHUNK)
            .agg(*[v.alias(name) for name, v in values.items()]))


def _with_coverage_before(plans: DataFrame, min_gap_days: int) -> tuple[DataFrame, DataFrame]:
    """Plans in chunks with the latest end date of all earlier plans of the
    group (``covered_until``), whether an earlier plan is open-ended, and
    whether the plan opens a gap. Also returns the per-chunk bounds."""
    chunked = in_chunks(plans)
    bounds = chunk_bounds(chunked)
    w = plan_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    open_end = F.col("end_date").isNull().cast("int")
    local = chunked.select(*GROUP, "carrier_name", "start_date", "end_date", CHUNK, SEQ,
                           F.max("end_date").over(before).alias("_local_until"),
                           F.max(open_end).over(before).alias("_local_open"))
    carry = _carry_into_first_group(bounds, None, {"tail_until": "max", "tail_open": "max"})
    joined = local.join(F.broadcast(carry), CHUNK)
    from_before = _in_first_group()
    covered_until = F.greatest(F.col("_local_until"),
                               F.when(from_before, F.col("_carry_tail_until")))
    open_before = F.coalesce(F.greatest(F.col("_local_open"),
                                        F.when(from_before, F.col("_carry_tail_open"))), F.lit(0))
    length = F.datediff("start_date", "covered_until").cast("long")
    marked = (joined.select(*GROUP, "carrier_name", "start_date", "end_date", CHUNK, SEQ,
                            covered_until.alias("covered_until"), open_before.alias("open_before"))
              .withColumn("gap_length_days", length)
              .withColumn("opens_gap",
                          (F.col("open_before") == 0) & F.col("covered_until").isNotNull()
                          & (F.col("gap_length_days") > min_gap_days)))
    return marked, bounds


def running_max_gaps(plans: DataFrame, min_gap_days: int = 7) -> DataFrame:
    """Gaps measured from the latest end date of all earlier plans in the group.

    An earlier plan without an end date keeps coverage open, so no later plan
    of the group has a gap; plans nested inside longer ones create none.
    """
    marked, _ = _with_coverage_before(plans, min_gap_days)
    return (marked.where("opens_gap")
            .select(*GROUP, F.col("covered_until").alias("gap_start"),
                    F.col("start_date").alias("gap_end"), "gap_length_days"))


def _number_runs(frame: DataFrame, bounds: DataFrame, starts: Column, name: str) -> DataFrame:
    """Number runs of consecutive plans per group: ``name`` is the running
    count of rows where ``starts`` holds, counted across chunks.

    The local count runs per group and chunk; the count of earlier chunks of
    the group is carried in from the per-chunk table.
    """
    flag = starts.cast("int")
    w = plan_window().rowsBetween(Window.unboundedPreceding, 0)
    local = frame.select("*", F.sum(flag).over(w).alias("_local_runs"))
    tails = _last_group_tails(frame, bounds.select(CHUNK, "hi"), {"tail_runs": F.sum(flag)})
    carry = _carry_into_first_group(bounds, tails, {"tail_runs": "sum"})
    carried = F.coalesce(F.when(_in_first_group(), F.col("_carry_tail_runs")), F.lit(0))
    return (local.join(F.broadcast(carry), CHUNK)
            .withColumn(name, F.col("_local_runs") + carried)
            .drop("_local_runs", "_carry_tail_runs", "lo"))


def plan_overlaps(plans: DataFrame) -> DataFrame:
    """Plans that start while earlier coverage of the same company and plan
    type is still running: an earlier plan is open-ended, or the latest end
    date of the earlier plans is on or after this plan's start (double
    coverage, paid twice). ``covered_until`` is that latest end date."""
    marked, _ = _with_coverage_before(plans, 0)
    earlier_open = F.col("open_before") > 0
    return (marked.where(earlier_open | (F.col("start_date") <= F.col("covered_until")))
            .select(*GROUP, "carrier_name", "start_date", "end_date",
                    earlier_open.alias("earlier_open_ended"), "covered_until"))


def coverage_spans(plans: DataFrame, max_break_days: int = 7) -> DataFrame:
    """Continuous coverage spans, bridging breaks of up to ``max_break_days``.

    A plan opens a new span where :func:`running_max_gaps` reports a gap (and
    the first plan opens the first). Per span: first start date, latest end
    date (null if any plan is open-ended) and the number of plan rows. Spans
    are numbered per group across chunks; the span aggregation combines
    partial results map-side, so a long span of one company stays spread.
    """
    marked, bounds = _with_coverage_before(plans, max_break_days)
    first_plan = F.col("covered_until").isNull() & (F.col("open_before") == 0)
    numbered = _number_runs(marked, bounds, F.col("opens_gap") | first_plan, "span_no")
    return (numbered.groupBy(*GROUP, "span_no")
            .agg(F.min("start_date").alias("span_start"),
                 F.max("end_date").alias("latest_end"),
                 F.max(F.col("end_date").isNull().cast("int")).alias("open_ended"),
                 F.count(F.lit(1)).alias("plans"))
            .select(*GROUP, "span_start",
                    F.when(F.col("open_ended") == 0, F.col("latest_end")).alias("span_end"),
                    "plans"))


def carrier_tenures(plans: DataFrame) -> DataFrame:
    """Unbroken runs of one carrier per company and plan type.

    Consecutive plans (in coverage order) with the same carrier, null
    counting as a carrier of its own, form one tenure: its carrier, first
    start date, latest end date (null if any plan is open-ended) and number
    of plan rows. Breaks in coverage do not end a tenure; a carrier change
    does.
    """
    neighbours, bounds = _neighbours_in_chunks(plans, ("carrier_name",))
    first = F.col("prev_start_date").isNull()
    changed = ~F.col("carrier_name").eqNullSafe(F.col("previous_carrier"))
    numbered = _number_runs(neighbours, bounds, first | changed, "tenure_no")
    return (numbered.groupBy(*GROUP, "tenure_no")
            .agg(F.max("carrier_name").alias("carrier_name"),
                 F.min("start_date").alias("tenure_start"),
                 F.max("end_date").alias("latest_end"),
                 F.max(F.col("end_date").isNull().cast("int")).alias("open_ended"),
                 F.count(F.lit(1)).alias("plans"))
            .select(*GROUP, "carrier_name", "tenure_start",
                    F.when(F.col("open_ended") == 0, F.col("latest_end")).alias("tenure_end"),
                    "plans"))
