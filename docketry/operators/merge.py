"""Merge operators for tables without MERGE support: insert-ignore, upsert,
insert-if-absent and update-else-insert, expressed as joins.

Keys follow SQL conflict rules: a NULL key part never matches anything, so such
rows are never de-duplicated against the table or the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_cols(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def with_key(df: DataFrame, keys: Sequence[str | Column], name: str = "_key") -> DataFrame:
    """Add a struct column of the key parts (NULL when any part is NULL)."""
    parts = _key_cols(keys)
    any_null = None
    for p in parts:
        any_null = p.isNull() if any_null is None else (any_null | p.isNull())
    return df.withColumn(name, F.when(~any_null, F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])))


def first_per_key(rows: DataFrame, keys: Sequence[str | Column], order: Column) -> DataFrame:
    """One row per non-NULL key: the row with the smallest ``order`` (ties open).

    A ``min_by`` aggregate combines map-side, so a key held by a third of the rows
    is reduced in every task before the shuffle. NULL-key rows pass through.
    """
    keyed = with_key(rows, keys)
    cols = [c for c in rows.columns]
    best = (
        keyed.filter(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.min_by(F.struct(*cols), order).alias("_row"))
        .select("_row.*")
    )
    return best.unionByName(keyed.filter(F.col("_key").isNull()).select(*cols))


def insert_ignore(target: DataFrame | None, rows: DataFrame, keys: Sequence[str | Column], order: Column) -> DataFrame:
    """Rows whose key is new to the target and first in the batch; the target is never changed.

    Returns the rows to insert. NULL keys are inserted as they come.
    """
    batch = first_per_key(rows, keys, order)
    if target is None:
        return batch
    t = with_key(target, keys, "_tkey").select("_tkey").filter(F.col("_tkey").isNotNull()).distinct()
    b = with_key(batch, keys)
    return b.join(t, b["_key"] == t["_tkey"], "left_anti").drop("_key")


def insert_if_absent(target: DataFrame | None, rows: DataFrame, match: Sequence[str]) -> DataFrame:
    """Rows with no equal (non-NULL) match in the target; duplicates within the batch survive."""
    if target is None:
        return rows
    cond = None
    for c in match:
        e = rows[c] == target[c]
        cond = e if cond is None else (cond & e)
    return rows.join(target.select(*match), cond, "left_anti")


def upsert(
    target: DataFrame | None,
    rows: DataFrame,
    key: str,
    update_cols: Iterable[str],
    touched_col: str | None = None,
    touched_value: Column | None = None,
) -> DataFrame:
    """The target after inserting new keys and overwriting ``update_cols`` of matched keys.

    ``rows`` must hold one row per key. Matched rows keep every other column
    (their id, creation time and protected fields); an incoming NULL overwrites.
    ``touched_col`` is set to ``touched_value`` on every inserted or updated row.
    """
    upd = list(update_cols)
    if target is None:
        out = rows
        if touched_col:
            out = out.withColumn(touched_col, touched_value)
        return out
    cols = target.columns
    t = target.alias("t")
    r = rows.alias("r")
    j = t.join(r, F.col(f"t.{key}") == F.col(f"r.{key}"), "full")
    matched_r = F.col(f"r.{key}").isNotNull()
    exists_t = F.col(f"t.{key}").isNotNull()
    out = []
    for c in cols:
        if c == key:
            out.append(F.coalesce(F.col(f"t.{key}"), F.col(f"r.{key}")).alias(c))
        elif touched_col and c == touched_col:
            out.append(F.when(matched_r, touched_value).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in upd:
            out.append(F.when(matched_r, F.col(f"r.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in rows.columns:
            out.append(F.when(exists_t, F.col(f"t.{c}")).otherwise(F.col(f"r.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)
