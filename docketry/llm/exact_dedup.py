"""Exact de-duplication over an extendible-hash index of the distinct texts.

A directory over the leading bits of the text hash is built from the distinct
hashes; a bucket that holds too many is split by one more bit, which doubles the
directory. Every text then goes to the bucket that the directory names, and is
compared by its bytes with those of the same bucket and hash. So the index has one
entry for each distinct text, and two texts whose hashes collide keep separate
entries, chained under that hash. Buckets are written in key order to shared files,
and documents are looked up by bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.workspace import RunFolder

# The directory has at most 2**MAX_DEPTH cells, so it stays small at any corpus size.
MAX_DEPTH = 16


def _cell(hash_col: str, depth: int) -> F.Column:
    """The leading ``depth`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(hash_col, 64 - depth) if depth else F.lit(0).cast("long")


def bucket_directory(entries: DataFrame, bucket_rows: int, run: RunFolder) -> DataFrame:
    """The bucket of every cell: ``cell`` (leading MAX_DEPTH bits), ``bucket`` and its ``depth``.

    Starts with one bucket for all entries. Each doubling adds a bit and splits
    only the buckets that hold more than ``bucket_rows`` entries. A bucket that
    is still too full at MAX_DEPTH stays whole.
    """
    cells = run.save(entries.groupBy(_cell("hash", MAX_DEPTH).alias("cell")).agg(F.count("*").alias("entries")), "cells")
    cells = cells.withColumn("depth", F.lit(None).cast("int"))
    for depth in range(MAX_DEPTH + 1):
        prefix = F.shiftrightunsigned("cell", MAX_DEPTH - depth)
        held = F.sum("entries").over(Window.partitionBy(prefix))
        fits = F.lit(True) if depth == MAX_DEPTH else held <= bucket_rows
        cells = run.save(cells.withColumn("depth", F.coalesce("depth", F.when(fits, F.lit(depth)))), f"directory-{depth}")
        if cells.filter("depth IS NULL").isEmpty():
            break
    bucket = F.expr(f"shiftleft(shiftrightunsigned(cell, {MAX_DEPTH} - depth), {MAX_DEPTH} - depth)")
    return cells.select("cell", bucket.alias("bucket"), "depth")


def place(texts: DataFrame, directory: DataFrame) -> DataFrame:
    """Adds ``hash`` and the ``bucket`` that the directory names for it."""
    hashed = texts.withColumn("hash", F.xxhash64("text")).withColumn("cell", _cell("hash", MAX_DEPTH))
    return hashed.join(F.broadcast(directory.select("cell", "bucket")), "cell").drop("cell")  # 2**MAX_DEPTH rows at most


def text_index(placed: DataFrame, run: RunFolder) -> DataFrame:
    """The index over placed texts: one entry for each distinct text, in bucket files.

    Columns: ``bucket``, ``hash``, ``digest`` (SHA-256 of the text), ``keep_id``
    (largest id) and ``group_size``. Copies are combined before the shuffle, so
    a text that fills a third of the corpus sends one row from each task.
    """
    entries = (
        placed.groupBy("bucket", "hash", "text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("bucket", "hash", F.sha2("text", 256).alias("digest"), "keep_id", "group_size")
    )
    entries = run.save(entries, "entries")
    return run.save(entries.repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash", "digest"), "index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 100_000) -> DataFrame:
    """For every document, the one that stays of all documents with the same text.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row for each input row. The largest id of a group
    stays. A NULL text counts as empty. NULL ids come last: one stays only where
    its whole group has no id. Rows that repeat both id and text are all marked
    kept, being one document. An empty table gives an empty result.
    """
    run = RunFolder(docs.sparkSession, "exact-dedup")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    directory = bucket_directory(texts.select(F.xxhash64("text").alias("hash")).distinct(), bucket_rows, run)
    placed = place(texts, directory)
    index = text_index(placed, run)
    keys = placed.select("id", "bucket", "hash", F.sha2("text", 256).alias("digest"))
    return keys.join(index, ["bucket", "hash", "digest"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )
