"""Identifier expressions: strict integer casts and key-derived surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_bigint(c: Column, label: str) -> Column:
    """Cast text to bigint, failing the job on a value that is not an integer.

    NULL stays NULL. Unlike a plain cast this fails even when ANSI mode is off.
    """
    cast = c.try_cast("bigint")
    bad = F.raise_error(F.concat(F.lit(f"{label} is not an integer: "), c))
    return F.when(c.isNull(), F.lit(None).cast("bigint")).otherwise(F.coalesce(cast, bad.cast("bigint")))


def key_uuid(*parts: Column, namespace: str) -> Column:
    """A UUID-shaped id derived from a natural key, so reruns give the same id.

    The MD5 of the namespace and the key parts is laid out as 8-4-4-4-12 hex digits.
    """
    h = F.md5(F.concat_ws("\u0001", F.lit(namespace), *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
