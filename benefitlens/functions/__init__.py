"""Column expressions: text and identifier normalisation, time parsing, grading."""

from benefitlens.functions.ein import normalize_ein, squeeze_ein
from benefitlens.functions.grading import relative_change, severity
from benefitlens.functions.text import (
    clean_email, domain_label_name, load_domain, roster_domain, roster_email,
    strip_whitespace,
)
from benefitlens.functions.time import lenient_timestamp, midnight_utc, utc_date

__all__ = [
    "clean_email", "domain_label_name", "lenient_timestamp", "load_domain",
    "midnight_utc", "normalize_ein", "relative_change", "roster_domain",
    "roster_email", "severity", "squeeze_ein", "strip_whitespace", "utc_date",
]
