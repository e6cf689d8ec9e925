"""Reachability over an edge table: transitive closure with shortest hop counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.sources.store import TableStore
from docketry.sources.workspace import new_run_dir

DOWNSTREAM = "downstream"
UPSTREAM = "upstream"
PAIRS = "pairs"
# Up to this distance a round goes one edge further, which costs least where hubs reach
# most nodes in a few edges. Paths longer than this double in length with every round.
SINGLE_STEPS = 16


def transitive_closure(edges: DataFrame, src: str = "upstream", dst: str = "downstream", direction: str = DOWNSTREAM) -> DataFrame:
    """Every (root, node) with node reachable from root by one or more edges and the
    fewest edges on any path (``hops``). Safe on cycles and self-loops.

    A shortest path passes a node at every distance below its own length. So the pairs
    at the largest distance found so far, continued by pairs already found, give all
    pairs of the next distances, and there are none once no pair has the largest one.
    Every round adds its pairs to one table in the session's shared folder, which keeps
    plans short and survives lost executors. ``direction='upstream'`` walks edges backwards.
    """
    a, b = (src, dst) if direction == DOWNSTREAM else (dst, src)
    spark = edges.sparkSession
    store = TableStore(new_run_dir(spark, "closure"))
    pairs = edges.select(F.col(a).alias("root"), F.col(b).alias("node"), F.lit(1).alias("hops"))
    store.append(pairs.filter("root IS NOT NULL AND node IS NOT NULL").distinct(), PAIRS)
    longest = 1
    while True:
        found = store.read(spark, PAIRS)
        farthest = found.filter(F.col("hops") == longest)
        if farthest.isEmpty():
            return found
        step = 1 if longest < SINGLE_STEPS else longest
        onward = found.filter(F.col("hops") <= step).select(F.col("root").alias("via"), F.col("node").alias("next"), F.col("hops").alias("more"))
        reached = farthest.join(onward, F.col("node") == F.col("via")).groupBy("root", F.col("next").alias("node")).agg(F.min(F.col("hops") + F.col("more")).alias("hops"))
        store.append(reached.join(found.select("root", "node"), ["root", "node"], "left_anti"), PAIRS)
        longest += step
