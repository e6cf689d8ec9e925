"""Operators over JSON text columns: validation, expansion and field extraction."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.dates import lenient_date
from docketry.functions.json import elements_or_self, field_text, json_kind, strict_json


def parse_json_column(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the strict JSON variant of text column ``col`` (NULL when invalid)."""
    return df.withColumn(out, strict_json(F.col(col)))


def json_kinds(df: DataFrame, cols: Iterable[str], suffix: str = "_kind") -> DataFrame:
    """Add the JSON type of each text column, NULL where the text is not valid JSON."""
    return df.withColumns({f"{c}{suffix}": json_kind(strict_json(F.col(c))) for c in cols})


def explode_json(df: DataFrame, col: str, pos: str = "position", element: str = "element") -> DataFrame:
    """One row per element of a JSON array in text column ``col``, one row for any other
    valid value, none for ``[]`` or invalid text. Adds ``pos`` (0-based) and ``element``.

    The text is parsed into a column first: Spark repeats an expression wherever an exploded one uses it."""
    parsed = parse_json_column(df, col, "_parsed")
    return parsed.select(*df.columns, F.posexplode(elements_or_self(F.col("_parsed"))).alias(pos, element))


def unpack_fields(
    df: DataFrame,
    element: str,
    text_keys: Iterable[tuple[str, str]],
    date_keys: Iterable[tuple[str, str, str]] = (),
) -> DataFrame:
    """Extract object keys of a variant element into columns; a missing key or a
    non-object element gives NULL. Date keys are parsed leniently in their layout."""
    e = F.col(element)
    cols = {name: field_text(e, key) for name, key in text_keys}
    for name, key, layout in date_keys:
        cols[name] = lenient_date(field_text(e, key), layout)
    return df.withColumns(cols)
