"""Row routing and cleaning operators: code-set routes, category mappings,
sentinel NULLs, keyword exclusions and letter-case rescues."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import contains_any_upper, null_if_in


def is_in(c: Column, codes: Iterable[str]) -> Column:
    """True when the value is exactly one of the codes; False for NULL."""
    return F.coalesce(c.isin(list(codes)), F.lit(False))


def route_in(df: DataFrame, col: str, codes: Iterable[str]) -> DataFrame:
    """Rows whose value is exactly one of the codes (NULL excluded)."""
    return df.filter(is_in(F.col(col), codes))


def route_not_in(df: DataFrame, col: str, codes: Iterable[str]) -> DataFrame:
    """Exact complement of :func:`route_in`: other values and NULL."""
    return df.filter(~is_in(F.col(col), codes))


def map_codes(
    c: Column,
    mapping: Mapping[str, str],
    on_null: str | None = None,
    default: str | None = None,
) -> Column:
    """Map exact codes to labels, with a label for NULL and one for anything else."""
    expr = F.when(c.isNull(), F.lit(on_null))
    for code, label in mapping.items():
        expr = expr.when(c == code, F.lit(label))
    return expr.otherwise(F.lit(default)).cast("string")


def normalize_nulls(
    df: DataFrame,
    cols: Iterable[str],
    sentinels: Iterable[str],
    exempt: Iterable[str] = (),
) -> DataFrame:
    """Turn sentinel values into NULL across ``cols`` in a single projection."""
    skip = set(exempt)
    values = tuple(sentinels)
    return df.withColumns({c: null_if_in(F.col(c), values) for c in cols if c not in skip})


def passes_system_exclusion(system: Column, keywords: Iterable[str], must_be_null: Iterable[Column] = ()) -> Column:
    """A NULL system, or one free of every keyword in any case; and each listed column NULL."""
    ok = system.isNull() | ~contains_any_upper(system, keywords)
    for c in must_be_null:
        ok = ok & c.isNull()
    return F.coalesce(ok, F.lit(False))


def exclude_systems(df: DataFrame, col: str, keywords: Iterable[str], must_be_null: Iterable[str] = ()) -> DataFrame:
    """Drop rows whose system names an excluded keyword or whose listed columns are set."""
    return df.filter(passes_system_exclusion(F.col(col), keywords, [F.col(c) for c in must_be_null]))


def has_exact(c: Column, keyword: str) -> Column:
    return F.coalesce(c.contains(keyword), F.lit(False))


def has_other_case(c: Column, keyword: str) -> Column:
    """Contains the keyword only when letter case is ignored."""
    return F.coalesce(~c.contains(keyword) & F.upper(c).contains(keyword.upper()), F.lit(False))


def rescue_exact_case(df: DataFrame, col: str, keyword: str) -> DataFrame:
    """Rows whose value contains the keyword exactly (case-sensitive)."""
    return df.filter(has_exact(F.col(col), keyword))


def rescue_other_case(df: DataFrame, col: str, keyword: str) -> DataFrame:
    """Rows matching the keyword only in another letter case; disjoint from the exact rescue."""
    return df.filter(has_other_case(F.col(col), keyword))
