"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from benefitlens.functions.text import _col, strip_whitespace

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_MICROS_PER_DAY = 86_400_000_000


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def lenient_timestamp(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` (midnight UTC) or ``yyyy-MM-dd HH:mm:ss`` (read as UTC).

    Surrounding whitespace is ignored. Anything else, including impossible
    dates such as 2023-02-30 and other layouts such as 03/15/2019, is null.
    """
    text = strip_whitespace(c)
    utc = F.lit("UTC")
    zero = F.lit(0)
    day = F.try_make_timestamp(_part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2),
                               zero, zero, zero, utc)
    secs = _part(text, 18, 2)
    moment = F.try_make_timestamp(_part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2),
                                  _part(text, 12, 2), _part(text, 15, 2), secs, utc)
    return (F.when(text.rlike(_DATE), day)
            .when(text.rlike(_DATETIME) & (secs < 60), moment))


def midnight_utc(d: Column | str) -> Column:
    """Timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * 86400)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))
