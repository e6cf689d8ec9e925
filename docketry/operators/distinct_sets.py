"""Sets of ids as bitmaps: exact distinct counts that can be merged over days or groups.

Ids are non-negative integers. A set is kept as one bitmap for each stretch of ids that it
touches, so it suits ids that are given out in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_sets(rows: DataFrame, groups: tuple[str, ...], *id_cols: str) -> DataFrame:
    """The sets of ids in each group: ``groups``, ``kind`` (which id column), ``stretch`` and ``members``."""
    ids = rows.select(*groups, F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).cast("long").alias("id")) for c in id_cols])).alias("i"))
    ids = ids.select(*groups, "i.*").filter("id IS NOT NULL")
    return ids.groupBy(*groups, "kind", F.bitmap_bucket_number("id").alias("stretch")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("members"))


def merge_sets(sets: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """The unions of sets over coarser groups."""
    return sets.groupBy(*groups, "kind", "stretch").agg(F.bitmap_or_agg("members").alias("members"))


def count_sets(sets: DataFrame, groups: tuple[str, ...], names: dict[str, str]) -> DataFrame:
    """How many ids each group's sets hold, as one column for each kind in ``names``. The sets must be merged to ``groups``."""
    size = F.bitmap_count("members")
    return sets.groupBy(*groups).agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, size)), F.lit(0)).alias(name) for kind, name in names.items()])
