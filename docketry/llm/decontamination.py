"""Finding benchmark passages in a corpus by winnowing.

The hash of every few consecutive words is a gram. Of each stretch of grams that
fills one benchmark window, the smallest is kept as a fingerprint (Schleimer et
al., 2003), so a document that shares a whole window with a benchmark item also
shares a fingerprint with it. At every place where a fingerprint agrees, the hit is
extended to the windows around it, and those are looked up among the items' windows.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.workspace import RunFolder

GRAM_WORDS = 5
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: F.Column) -> F.Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    parts = F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), NOT_IN_WORDS)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def _ahead(column: str, step: int) -> str:
    return f"get({column}, i + {step})"


def with_grams(df: DataFrame, size: int) -> DataFrame:
    """Adds ``grams``: the hash of the ``size`` words from each place in ``words``."""
    hashed = df.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    following = ", ".join(["x", *(_ahead("hashes", k) for k in range(1, size))])
    grams = hashed.withColumn("grams", F.expr(f"transform(hashes, (x, i) -> xxhash64({following}))")).drop("hashes")
    return grams.withColumn("grams", first("grams", size))


def first(column: str, size: int) -> F.Column:
    """Those values of an array over ``words`` that stand for ``size`` whole words."""
    return F.slice(column, F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(0)))


def with_fingerprints(df: DataFrame, window: int) -> DataFrame:
    """Adds ``fingerprints``: the smallest gram of each ``window`` consecutive words."""
    size = min(GRAM_WORDS, window)
    df = with_grams(df, size).withColumnRenamed("grams", "least")
    covered, grams = 1, window - size + 1
    while covered < grams:  # each step doubles the stretch that one value is the least of
        step = min(covered, grams - covered)
        df = df.withColumn("least", F.expr(f"transform(least, (x, i) -> least(x, {_ahead('least', step)}))"))
        covered += step
    return df.withColumn("fingerprints", F.array_distinct(first("least", window))).drop("least")


def window_text(start: F.Column, length: F.Column) -> F.Column:
    """``length`` of the ``words`` from ``start``, as text. Words hold no blanks, so different windows differ."""
    return F.array_join(F.slice("words", start + 1, length), " ")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, run: RunFolder, window: int = 13) -> tuple[DataFrame, DataFrame]:
    """Every window of a benchmark item in every document.

    ``docs`` has ``key``, unique to each distinct text, and ``text``; ``benchmark``
    has ``item_id`` and ``text``. An item with fewer words than ``window`` is one
    window; one without words has none. Returns ``key`` with ``n_words`` for every
    document, and the hits: ``key``, ``item_id``, ``start`` (first word, from 0) and
    ``length``.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).filter("size(words) > 0").distinct()
    items = run.save(items.withColumn("length", F.least(F.size("words"), F.lit(window))), "items")
    lengths = sorted(row.length for row in items.select("length").distinct().collect())  # `window` rows at most

    corpus = docs.select("key", words(F.col("text")).alias("words"))
    marked, marks = corpus, []
    for length in lengths:
        marks.append(f"marks_{length}")
        marked = with_fingerprints(marked, length).withColumnRenamed("fingerprints", marks[-1])
    marked = run.save(marked.select("key", F.size("words").alias("n_words"), F.concat(F.array().cast("array<bigint>"), *marks).alias("marks")), "fingerprints")

    if not lengths:
        return marked.select("key", "n_words"), run.spark.createDataFrame([], "key long, item_id long, start int, length int")
    grams = []
    for length in lengths:
        same = with_fingerprints(items.filter(F.col("length") == length), length).select("fingerprints", "length")
        # Written first: a filter on nested array functions would otherwise be pushed into all of them.
        same = run.save(same, f"item-grams-{length}")
        grams.append(same.select(F.explode("fingerprints").alias("gram"), "length"))
    grams = run.save(reduce(DataFrame.unionByName, grams).distinct(), "item-fingerprints")
    placed = items.select("item_id", "words", "length", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("start"))
    windows = run.save(placed.select("item_id", window_text(F.col("start"), F.col("length")).alias("window")).distinct(), "item-windows")

    found = marked.select("key", F.explode("marks").alias("gram")).join(grams.select("gram").distinct(), "gram", "left_semi")
    suspects = run.save(found.select("key").distinct(), "suspects")
    suspects = run.save(corpus.join(suspects, "key", "left_semi").dropDuplicates(["key"]), "suspect-words")
    starts = []
    for size in sorted({min(GRAM_WORDS, length) for length in lengths}):
        placed = run.save(with_grams(suspects, size), f"suspect-grams-{size}").select("key", F.posexplode("grams").alias("at", "gram"))
        agreeing = placed.join(grams.filter(F.least("length", F.lit(GRAM_WORDS)) == size), "gram")
        around = F.sequence(F.greatest(F.col("at") + size - F.col("length"), F.lit(0)), F.col("at"))
        starts.append(agreeing.select("key", "length", F.explode(around).alias("start")))
    # A word that repeats often in a document and in an item has many places here, but one window there.
    extended = reduce(DataFrame.unionByName, starts).distinct().join(suspects, "key").filter("start + length <= size(words)")
    extended = extended.select("key", "start", "length", window_text(F.col("start"), F.col("length")).alias("window"))
    hits = extended.join(windows, "window").select("key", "item_id", "start", "length")
    return marked.select("key", "n_words"), run.save(hits, "hits")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13, least_share: int = 20) -> DataFrame:
    """How much of each document is benchmark text.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside any benchmark window),
    ``item_ids`` (sorted as text) and ``contaminated``: whether at least one in
    ``least_share`` words is hit. One row for each input row; a NULL text has no
    words. Items without words or with a NULL text match nothing.
    """
    run = RunFolder(docs.sparkSession, "decontamination")
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
    sizes, hits = benchmark_hits(keyed.select("key", "text"), benchmark, run, window)
    end = F.col("start") + F.col("length")
    before = F.max(end).over(Window.partitionBy("key").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    spans = hits.select("key", "start", "length").distinct()
    spans = spans.withColumn("added", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(before, F.lit(0)))))
    covered = spans.groupBy("key").agg(F.sum("added").alias("n_hit"))
    named = hits.groupBy("key").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    measured = run.save(sizes.distinct(), "sizes").join(run.save(covered.join(named, "key"), "covered"), "key", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return keyed.select("id", "key").join(measured, "key").select(
        F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * least_share >= F.col("n_words"))).alias("contaminated"),
    )
