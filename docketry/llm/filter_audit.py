"""What each of several document filters removes, in every order in which they can run.

Every document becomes a mask with a bit for each filter that it fails, and equal masks
are counted together. A recursive query then extends orders of filters letter by letter
over these masks, so its size depends on the number of filters and not on that of documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.workspace import RunFolder

SPACE = r"[\x20\x09-\x0D]+"

# A step of an order: the letters so far, their bits, and what the last one does to the documents of a mask.
STEPS_SQL = """
WITH RECURSIVE steps AS (
  SELECT mask, '' AS letters, 0 AS applied, 0 AS bit, 0 AS step, false AS was_removed FROM {masks}
  UNION ALL
  SELECT mask, concat(letters, next.letter), applied | next.bit, next.bit, step + 1, (mask & applied) <> 0
  FROM (SELECT mask, letters, applied, step, explode({filters}) AS next FROM steps WHERE step < {n})
  WHERE (applied & next.bit) = 0
)
SELECT mask, letters, step, bit, (mask & applied) = 0 AS is_kept, was_removed, (mask & bit) <> 0 AS fails, mask = bit AS fails_only
FROM steps WHERE step > 0
"""


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: few words (A), repetitive (B), many capitals (C), symbols (D)."""
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def mask_cells(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], part_col: str, copies_bit: int) -> DataFrame:
    """Documents for each part and mask: all, good and toxic ones.

    ``docs`` has ``doc_id`` and ``text``. A document also fails ``copies_bit`` if a smaller id has the
    same text. Copies share the outcome of all other filters, so they are counted by the hash
    of their text, and only the group with the smallest id has one document that isn't a copy.
    """
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values())]
    read = docs.select("doc_id", F.coalesce(part_col, F.lit("")).alias("part"), F.sha2("text", 256).alias("same"), sum(bits, F.lit(0)).alias("mask"))
    marks = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    good, toxic = (F.coalesce(F.col(name) == 1, F.lit(False)) for name in ("quality", "toxic"))
    groups = read.join(marks, "doc_id", "left").groupBy("same", "mask", "part", good.alias("good"), toxic.alias("toxic")).agg(F.count("*").alias("docs"), F.min("doc_id").alias("first_id"))
    is_first = F.row_number().over(Window.partitionBy("same").orderBy(F.col("first_id").asc_nulls_last(), "part", "good", "toxic")) == 1
    split = groups.withColumn("first", is_first.cast("long")).select(
        "part", "good", "toxic", F.explode(F.array(F.struct(F.col("mask"), F.col("first").alias("docs")), F.struct((F.col("mask") + copies_bit).alias("mask"), (F.col("docs") - F.col("first")).alias("docs")))).alias("cell")
    )
    n = F.col("cell.docs")
    return split.groupBy("part", "cell.mask").agg(F.sum(n).alias("docs"), F.sum(F.when(F.col("good"), n).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), n).otherwise(0)).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, run: RunFolder, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per part, order of all filters and step, with what its filter removes there.

    The filters are those of ``text_filters`` and E, which removes copies of a text with a
    smaller id anywhere in the table. A NULL text is an empty one and a NULL part an empty
    string; parts without documents have no rows. Of rows that repeat an id and text, one is
    no copy. Labels other than 1 and missing ones are neither good nor toxic.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(part_col).alias("part"))
    filters = text_filters(F.col("text"))
    letters = [*filters, "E"]
    cells = run.save(mask_cells(texts, labels, filters, "part", 1 << len(filters)), "cells")

    structs = ", ".join(f"named_struct('letter', '{letter}', 'bit', {1 << k})" for k, letter in enumerate(letters))
    steps = docs.sparkSession.sql(STEPS_SQL.replace("{filters}", f"array({structs})").replace("{n}", str(len(letters))), masks=cells.select("mask").distinct())
    count = {name: lambda when, of=name: F.sum(F.when(when, F.col(of)).otherwise(0)) for name in ("docs", "good", "toxic")}
    removed = F.col("fails") & ~F.col("was_removed")
    metrics = cells.join(F.broadcast(steps), "mask").groupBy("part", "letters", "step", "bit").agg(  # at most 2**5 masks in 325 steps
        count["docs"](F.col("is_kept")).alias("kept"), count["docs"](removed).alias("removed"), count["docs"](F.col("fails") & F.col("was_removed")).alias("redundant"),
        count["docs"](F.col("fails_only")).alias("unique_fails"), count["good"](removed).alias("good_lost"), count["toxic"](removed).alias("toxic_lost"),
    )
    orders = steps.filter(F.col("step") == len(letters)).select(F.col("letters").alias("filter_order")).distinct()
    each = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("at")).withColumn("letters", F.expr("left(filter_order, at)"))
    shapley = F.sum("removed").over(Window.partitionBy("part", "bit"))
    return metrics.join(F.broadcast(each), "letters").select(
        "part", "filter_order", F.col("step").cast("int").alias("step"), "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", shapley.alias("shapley")
    )
