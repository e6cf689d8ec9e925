"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.workspace import RunFolder


def _hook(edges: DataFrame, keep: F.Column) -> DataFrame:
    """Point the neighbours of every node that ``keep`` selects at its smallest neighbour, itself included."""
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(smallest, "u").filter(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame, run: RunFolder, name: str) -> DataFrame:
    """The smallest node that every node of ``edges`` (``a``, ``b``) reaches, as ``id`` and ``component``.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until each
    component is a star around its smallest node. A step sends as many rows as
    there are edges, however large a component is, and each is written to the
    shared folder.
    """
    stars = edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    stars = run.save(stars, f"{name}-0")
    step, before = 0, None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hook(both, F.col("v") > F.col("u")).filter("u <> v").distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        small = _hook(down, F.lit(True)).unionByName(down.groupBy("u").agg(F.min("v").alias("v"))).filter("u <> v").distinct()
        step += 1
        stars = run.save(small, f"{name}-{step}")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = stars.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.unionByName(stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
