"""Ratios and severity grades used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from benefitlens.functions.text import _col

# Upper bounds of the roster severity bands on |pct_diff|: Low below 0.20,
# Medium below 0.50, High up to and including 1.00, Critical above.
DEFAULT_BANDS = (0.20, 0.50, 1.00)


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous`` as a double; null if previous is null or 0."""
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    return F.when(prev != 0, (cur - prev) / prev)


def severity(pct: Column | str, bands: tuple[float, float, float] = DEFAULT_BANDS) -> Column:
    """Grade a relative difference: Unknown, Low, Medium, High or Critical."""
    low, medium, high = bands
    size = F.abs(_col(pct))
    return (F.when(_col(pct).isNull(), "Unknown")
            .when(size < low, "Low")
            .when(size < medium, "Medium")
            .when(size <= high, "High")
            .otherwise("Critical"))
