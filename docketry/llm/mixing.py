"""Mixing the sources of a corpus to target weights by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight, so better
documents tend to come first (Efraimidis and Spirakis). A source that needs more
words than it has repeats all its documents for as many whole epochs as fit its
target; the rest of the target is filled with documents in key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.workspace import RunFolder

WORD = r"[^\x20\x09-\x0D]+"
# Keys are summed in this many bins per source, so that only the documents of
# the one bin that a budget ends in need a running total.
KEY_BINS = 4096


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_epochs: int, share: float) -> DataFrame:
    """Adds ``target``, in words, to a table of ``source`` and ``source_size``.

    Sources in code-point order, NULL last, take the weights in turn and share
    ``share`` of all words. No target exceeds ``max_epochs`` times its source;
    what is above is shared out again by weight among the others.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    # If the sources before one in this order are at their caps, `level` is what
    # each unit of weight gets of the rest. The largest level is the one that
    # uses up all words.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(order), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(order), F.lit(0.0)))
    levels = weighed.withColumn("level", level)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    quality_weight: DataFrame | None = None,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_epochs: int = 3,
    share: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_col``, ``size`` (words), ``source_size``, ``target``, ``copies``
    and ``taken`` (``size`` times ``copies``), one row for each input row.
    ``quality_weight`` has ``id_col`` and a positive ``weight``; documents it
    lacks weigh 1. A NULL text has no words, a NULL source is a source of its
    own, and documents without words take whole epochs only. Keys depend on
    ``seed``, id and text alone, so a rerun takes the same documents.
    """
    run = RunFolder(docs.sparkSession, "mixing")
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"),
    )
    weight = F.lit(1.0)
    if quality_weight is not None:
        best = quality_weight.groupBy(F.col(id_col).alias("id")).agg(F.max("weight").alias("quality_weight"))
        sized = sized.join(best, "id", "left")
        weight = F.coalesce("quality_weight", F.lit(1.0))
    uniform = (F.shiftrightunsigned("draw", 11) + F.lit(0.5)) / F.lit(2.0**53)
    sized = sized.withColumn("key", -F.log(uniform) / weight)
    bin_of_key = F.floor((1 - F.exp(-F.col("key"))) * KEY_BINS)
    sized = run.save(sized.select("id", "source", "size", "draw", "key", bin_of_key.alias("bin")), "sized")

    bins = run.save(sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")), "bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, max_epochs, share)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long"))
    targets = run.save(targets.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "targets")

    before = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("bin_size")
    placed = bins.withColumn("before_bin", before).withColumnRenamed("source", "s")
    placed = placed.join(targets.withColumnRenamed("source", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t")
    placed = run.save(placed.withColumnRenamed("bin", "b"), "placed-bins")
    rows = sized.join(placed, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b"))).drop("s", "b")
    whole = F.col("before_bin") + F.col("bin_size") <= F.col("budget")
    ends_here = ~whole & (F.col("before_bin") < F.col("budget"))
    # The document that crosses the budget is taken if that ends nearer to it.
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key", "draw").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = F.col("before_bin") + running - F.col("size") / 2 <= F.col("budget")
    taken_once = rows.filter(~ends_here).withColumn("extra", whole.cast("long"))
    taken_once = taken_once.unionByName(rows.filter(ends_here).withColumn("extra", (inside & (F.col("size") > 0)).cast("long")))
    copies = F.col("epochs") + F.when(F.col("size") > 0, F.col("extra")).otherwise(0)
    return taken_once.select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )
