"""Lenient text-to-date parsing.

Court exports write dates in several shapes. A value is a date when, after
optional leading white space, it holds the three numeric fields of the layout
separated by single non-digits and followed by its end or a non-digit; any
trailing text (such as a time) is ignored. Impossible calendar dates are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field order of each supported layout, with the regular expression that finds the fields.
LAYOUTS = {
    "YYYY-MM-DD": (r"^\s*(\d{4})\D(\d{1,2})\D(\d{1,2})(?:\D|$)", (1, 2, 3)),
    "MM/DD/YYYY": (r"^\s*(\d{1,2})\D(\d{1,2})\D(\d{4})(?:\D|$)", (3, 1, 2)),
}


def lenient_date(c: Column, layout: str = "YYYY-MM-DD") -> Column:
    """Parse text as a date in the given layout; NULL when it is not a valid date."""
    pattern, (yi, mi, di) = LAYOUTS[layout]
    y = F.regexp_extract(c, pattern, yi)
    m = F.regexp_extract(c, pattern, mi)
    d = F.regexp_extract(c, pattern, di)
    text = F.concat_ws("-", y, m, d)
    return F.when(c.rlike(pattern), F.try_to_date(text, "yyyy-M-d"))


def timestamp_ntz_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from a ``datetime`` or ``'YYYY-MM-DD HH:MM:SS'`` text.

    The wall time is kept exactly; no session time zone is applied.
    """
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal from a ``date``/``datetime`` or ``'YYYY-MM-DD'`` text."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d")
    return F.lit(text[:10]).cast("date")
