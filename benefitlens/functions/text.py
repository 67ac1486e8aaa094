"""Email and domain expressions.

Two cleaning rules coexist on purpose. The load (clean-and-validate) strips
whitespace of any kind and validates addresses strictly. The roster report
only trims spaces and no-break spaces and lower-cases, so malformed addresses
still count as distinct emails there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around a value by the load's strip: every Unicode
# White_Space character plus the information separators U+001C..U+001F, the
# same set Python's str.strip() removes. In order: tab, line feed, vertical
# tab, form feed, carriage return, U+001C..U+001F, space, next line, no-break
# space, ogham space mark, en quad through hair space (U+2000..U+200A), line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space.
ANY_WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                  + "".join(chr(c) for c in range(0x2000, 0x200B))
                  + "\u2028\u2029\u202f\u205f\u3000")

# Characters removed around a value by the roster's trim: space and no-break space.
ROSTER_TRIM = " \u00a0"

# A clean address after lower-casing: local part, one @, host, dot suffix of 2+ letters.
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any Unicode kind."""
    return F.trim(_col(c), F.lit(ANY_WHITESPACE))


def clean_email(c: Column | str) -> Column:
    """Stripped, lower-cased address if it is well formed, else null."""
    e = F.lower(strip_whitespace(c))
    return F.when(e.rlike(EMAIL_PATTERN), e)


def load_domain(clean: Column | str) -> Column:
    """Domain of an address cleaned by :func:`clean_email` (text after the @)."""
    clean = _col(clean)
    return F.when(clean.isNotNull(), F.substring_index(clean, "@", -1))


def roster_email(c: Column | str) -> Column:
    """The roster's normalised email: spaces and no-break spaces trimmed, lower case."""
    return F.lower(F.trim(_col(c), F.lit(ROSTER_TRIM)))


def roster_domain(norm: Column | str) -> Column:
    """Text after the first @ when some @ has a character on both sides, else null.

    Applied to :func:`roster_email` output; the domain is not validated, so
    ``a@@x.example`` yields ``@x.example``.
    """
    norm = _col(norm)
    return F.when(norm.rlike(r"(?s).+@.+"),
                  F.regexp_extract(norm, r"(?s)^[^@]*@(.*)$", 1))


def domain_label_name(domain: Column | str) -> Column:
    """Company name from a domain: drop the last dot and the label after it."""
    return F.regexp_replace(_col(domain), r"\.[^.]*$", "")
