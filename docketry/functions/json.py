"""Strict JSON parsing of text columns into Spark variants.

Text is valid when it is exactly one JSON value with optional surrounding
white space: SQL NULL, empty text, single quotes, truncated text or anything
after the first complete value give NULL. A repeated object key keeps its last
value, which needs ``spark.sql.variant.allowDuplicateKeys`` (see
:func:`allow_duplicate_keys`).

Spark's parser stops after the first complete value, so the text is wrapped as
``[text,hash]``: it is valid exactly when that parses to an array of two elements,
the second being the text's own hash, which no text can supply itself.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let JSON objects with a repeated key parse, the last value winning."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def strict_json(c: Column) -> Column:
    """Variant of the text when it is one valid JSON value, else NULL."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), F.xxhash64(c).cast("string"), F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    whole = (F.array_size(items) == 2) & (F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(c))
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def json_kind(v: Column) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null."""
    head = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(head == "OBJECT", "object")
        .when(head == "ARRAY", "array")
        .when(head == "STRING", "string")
        .when(head == "BOOLEAN", "boolean")
        .when(head == "VOID", "null")
        .otherwise("number")
    )


def elements_or_self(v: Column) -> Column:
    """Elements of a JSON array, or a one-element array holding any other value.

    ``[]`` gives an empty array and SQL NULL gives NULL, so exploding yields no row.
    """
    return F.when(v.isNotNull(), F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array(v)))


def field_text(v: Column, key: str) -> Column:
    """Text of an object's key; NULL when the key is missing or the value is not an object."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return F.try_variant_get(v, f'$["{escaped}"]', "string")
