"""Deleting rows together with everything beneath them, along foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """``child.column`` holds keys of ``parent``. Deleting a parent row deletes the child row, or clears the column."""

    child: str
    column: str
    parent: str
    cascade: bool = True


def delete_order(references: Sequence[Reference], start: str) -> list[str]:
    """Tables that a delete in ``start`` can reach, each after all tables it depends on.

    References that are only cleared pass no delete on, so circles through them are fine.
    A circle of cascading references has no such order and raises ``graphlib.CycleError``.
    """
    reached = [start]
    for table in reached:
        reached += {r.child for r in references if r.cascade and r.parent == table} - set(reached)
    parents = {table: {r.parent for r in references if r.cascade and r.child == table and r.parent in reached} for table in reached}
    return list(TopologicalSorter(parents).static_order())


def delete_cascade(tables: Mapping[str, DataFrame], keys: Mapping[str, str], references: Sequence[Reference], start: str, gone: DataFrame) -> dict[str, DataFrame]:
    """The tables without the ``start`` rows whose key is in ``gone``, and without all rows that depend on them.

    ``keys`` names the key column of each table. NULL references depend on nothing. Only keys
    of deleted rows are kept between levels.
    """
    deleted: dict[str, DataFrame] = {}
    for table in (t for t in delete_order(references, start) if t in tables):
        key = keys[table]
        hits = [tables[table].join(gone.select(key), key, "left_semi").select(key)] if table == start else []
        for r in references:
            if r.child == table and r.cascade and r.parent in deleted:
                parents = deleted[r.parent].select(F.col(keys[r.parent]).alias(r.column))
                hits.append(tables[table].join(parents, r.column, "left_semi").select(key))
        if hits:
            deleted[table] = reduce(DataFrame.unionByName, hits).distinct().checkpoint()
    left = {name: df.join(deleted[name], keys[name], "left_anti").select(df.columns) if name in deleted else df for name, df in tables.items()}
    for r in references:
        if not r.cascade and r.child in left and r.parent in deleted:
            cleared = deleted[r.parent].select(F.col(keys[r.parent]).alias(r.column), F.lit(True).alias("_cleared"))
            columns = [F.when(F.col("_cleared").isNull(), F.col(c)).alias(c) if c == r.column else c for c in left[r.child].columns]
            left[r.child] = left[r.child].join(cleared, r.column, "left").select(columns)
    return left
