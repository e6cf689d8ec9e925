"""Labelled documents to learn from, as a bounded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_per_label: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``max_per_label`` documents of each label, 0 and 1, as ``id``, ``text`` and ``label``.

    They are those with the smallest hashes of their ids, so a rerun takes the same.
    Rows without an id, or with any other label, teach nothing.
    """
    ids = labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")).filter("id IS NOT NULL")
    chosen = [ids.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(max_per_label) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")


def proportional_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int, max_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``max_docs`` labelled documents of ``max_chars`` in all, as ``id``, ``text`` and ``label``.

    Both labels are drawn at one rate, so they keep their true ratio however many there are.
    The hashes of the ids decide, so a rerun takes the same. Rows without an id, or with
    a label other than 0 and 1, teach nothing.
    """
    ids = labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")).filter("id IS NOT NULL")
    chosen = ids.orderBy(F.xxhash64("id"), "id").limit(max_docs)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sizes = texts.select("id", F.length("text").alias("chars")).join(F.broadcast(chosen), "id")
    in_order = Window.orderBy(F.xxhash64("id"), "id", "chars")  # over max_docs rows without their texts
    fitting = sizes.withColumn("chars", F.sum("chars").over(in_order)).filter(F.col("chars") <= max_chars).select("id", "label").distinct()
    return texts.join(F.broadcast(fitting), "id")


def learnable(labels: DataFrame, folds: int, held_out_fold: int, id_col: str = "doc_id") -> DataFrame:
    """The labels outside the held-out fold."""
    return labels.filter(~in_fold(F.col(id_col), folds, held_out_fold))


def in_fold(doc_id: F.Column, folds: int, fold: int) -> F.Column:
    """Whether a document is in a fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
