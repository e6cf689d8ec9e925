"""Text cleaning expressions: sentinel NULLs, keyword tests and file-name parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_in(c: Column, sentinels: Iterable[str]) -> Column:
    """NULL when the value is exactly one of the sentinels; NULL stays NULL."""
    values = list(sentinels)
    return F.when(~c.isin(values), c)


def contains_any_upper(c: Column, keywords: Iterable[str]) -> Column:
    """True when the upper-cased value contains any keyword; NULL for NULL."""
    up = F.upper(c)
    out = None
    for k in keywords:
        hit = up.contains(k)
        out = hit if out is None else (out | hit)
    return out if out is not None else F.lit(False)


def glob_like(pattern: str) -> str:
    """Translate a shell file-name glob (``*`` and ``?``) into a SQL LIKE pattern."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def matches_glob(c: Column, pattern: str) -> Column:
    """Case-sensitive match of a whole file name against a shell glob."""
    return c.like(glob_like(pattern))


# A court export file name ends in "_<letters and spaces> County <letters and spaces> Court.csv".
COURT_FROM_FILE_NAME = r"(?s)^.*_([A-Za-z\s]+County[A-Za-z\s]+Court)\.csv$"
UNKNOWN_COURT = "Unknown Court"


def court_from_file_name(c: Column, default: str = UNKNOWN_COURT) -> Column:
    """Court name carried by a file name, the default when it carries none, NULL for NULL."""
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c.rlike(COURT_FROM_FILE_NAME), F.regexp_extract(c, COURT_FROM_FILE_NAME, 1))
        .otherwise(F.lit(default))
    )
