"""Employer identification number (EIN) expressions. The clean form is NN-NNNNNNN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from benefitlens.functions.text import ROSTER_TRIM, _col, strip_whitespace

# Whitespace the roster's squeeze removes: space, tab, line feed, carriage return, form feed.
_SQUEEZE_WS = " \t\n\r\f"
FIRST_WS_RUN_PATTERN = f"^([^{_SQUEEZE_WS}]*)[{_SQUEEZE_WS}]+"


def normalize_ein(c: Column | str) -> Column:
    """Strip; blank is null; exactly nine ASCII digits anywhere become NN-NNNNNNN;
    any other text is kept as stripped (``pending``, ``N/A``, ``0``).

    Digits are counted with a character translation; the digit-extracting
    regular expression runs only for values that hold nine digits but are not
    already in the clean form.
    """
    text = strip_whitespace(c)
    digit_count = F.length(text) - F.length(F.translate(text, "0123456789", ""))
    already_clean = (F.length(text) == 10) & (F.substring(text, 3, 1) == "-") & (digit_count == 9)
    digits = F.regexp_replace(text, "[^0-9]", "")
    formatted = F.concat(F.substring(digits, 1, 2), F.lit("-"), F.substring(digits, 3, 7))
    return (F.when(text == "", F.lit(None).cast("string"))
            .when(already_clean, text)
            .when(digit_count == 9, formatted)
            .otherwise(text))


def squeeze_ein(c: Column | str) -> Column:
    """The roster's light cleanup: trim spaces and no-break spaces, delete the
    first inner whitespace run only, empty as null; digits are not reformatted."""
    trimmed = F.trim(_col(c), F.lit(ROSTER_TRIM))
    squeezed = F.regexp_replace(trimmed, FIRST_WS_RUN_PATTERN, "$1")
    return F.nullif(squeezed, F.lit(""))
