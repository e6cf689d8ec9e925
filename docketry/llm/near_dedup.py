"""Near-duplicate documents by one-permutation MinHash and exact confirmation.

A document's word shingles are hashed once and dealt into bins; the smallest hash
of each bin makes the signature, and empty bins copy a full one by optimal
densification (Shrivastava, 2017). Documents that agree on a whole band of bins
meet in a bucket. A bucket links its members to one centre, so it gives one
candidate for each member and never all pairs. Every candidate is confirmed on
the full shingle sets.

Two members of a bucket can be similar though neither is similar to the centre.
So members that are still apart from most of their bucket after that are compared
with all of it, in blocks, and only the links found leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.components import connected_components
from docketry.llm.workspace import RunFolder

# At a similarity of 0.8 a pair shares no band with a probability of 2 in a million.
BANDS, BAND_BINS = 44, 6
BINS = BANDS * BAND_BINS
PROBES = 1024
# Bucket members that a task compares with as many others at a time.
BLOCK = 512


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a whole text.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A text with fewer words than a shingle has one shingle of all its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(words_per_shingle, len(words))
    if not size:
        return hashes
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


@cache
def _bin_tables() -> tuple[np.ndarray, np.ndarray]:
    """Where each bin begins among all hashes, and the bins that each one tries when empty."""
    starts = np.array([(k << 64) // BINS for k in range(BINS)], np.uint64)
    return starts, np.random.default_rng(20140614).integers(0, BINS, (PROBES, BINS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle hash of each bin, empty bins filled from others."""
    starts, probes = _bin_tables()
    first = np.searchsorted(shingles, starts)
    full = first < np.append(first[1:], len(shingles))
    smallest = shingles[np.minimum(first, len(shingles) - 1)]
    source = np.arange(BINS)
    empty = np.flatnonzero(~full)
    for probe in probes:
        if not len(empty):
            break
        found = full[probe[empty]]
        source[empty[found]] = probe[empty[found]]
        empty = empty[~found]
    source[empty] = np.argmax(full)
    return smallest[source]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of the signature; the band's number is part of it."""
    rows = signature(shingles).reshape(BANDS, BAND_BINS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_BINS):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + rows[:, k]
    return (keys ^ (keys >> np.uint64(32))).view(np.int64)


def sketch_documents(texts: DataFrame, words_per_shingle: int) -> DataFrame:
    """``n`` (size of the set), ``set_hash`` (128 bits) and band keys for every ``id`` and ``text``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, keys = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words_per_shingle)
                sizes.append(len(shingles))
                hashes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                keys.append(band_keys(shingles) if len(shingles) else np.empty(0, np.int64))
            bands = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(np.concatenate(keys) if keys else [], pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), bands], names=["id", "n", "set_hash", "bands"])

    return texts.mapInArrow(sketch, "id long, n long, set_hash binary, bands array<long>")


def shingle_sets(texts: DataFrame, words_per_shingle: int) -> DataFrame:
    """The whole shingle set of every ``id``, as the bytes of its sorted hashes, and those of its band keys."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words_per_shingle) for text in batch.column(1)]
            columns = [pa.array([f(x).tobytes() for x in sets], pa.binary()) for f in (np.asarray, band_keys)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "shingles", "bands"])

    return texts.mapInArrow(collect, "id long, shingles binary, bands binary")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose sets share at least ``percent`` percent of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = len(one) + len(two) - len(np.unique(np.concatenate([one, two])))
                linked.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    sided = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    sided = sided.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    return sided.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def links_apart(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between bucket members that are still in different components.

    In each bucket the largest component is at home; every other member is a stray
    and is compared with all members outside its component. Strays and members
    are dealt into blocks, so a task holds two blocks at a time however large the
    bucket is, and only confirmed links leave it. A pair that meets in several
    buckets is compared in the first.
    """
    placed = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = placed.groupBy("key", "component").agg(F.count("*").alias("size"))
    apart = groups.groupBy("key").agg(F.max_by("component", F.struct("size", "component")).alias("home"), F.max("size").alias("at_home"), F.sum("size").alias("size"))
    apart = apart.filter("at_home < size").select(
        "key", "home", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"), F.ceil((F.col("size") - F.col("at_home")) / BLOCK).cast("int").alias("stray_blocks"),
    )
    placed = placed.join(apart, "key").join(sets, "id")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    columns = ["key", "id", "component", "shingles", "bands"]
    others = placed.select(*columns, F.lit(False).alias("stray"), own("blocks").alias("block"), every("stray_blocks").alias("stray_block"))
    strays = placed.filter("component <> home").select(*columns, F.lit(True).alias("stray"), every("blocks").alias("block"), own("stray_blocks").alias("stray_block"))

    def compare(table: pa.Table) -> pa.Table:
        key, stray = table["key"][0].as_py(), table["stray"].to_numpy()
        ids, components = table["id"].to_numpy(), table["component"].to_numpy()
        shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        sizes = np.array([len(x) for x in shingles])
        bands = np.stack([np.frombuffer(x.as_buffer(), np.int64) for x in table["bands"]])
        band = int(np.argmax(bands[0] == key))
        links = []
        for one in np.flatnonzero(stray):
            alike = 100 * np.minimum(sizes, sizes[one]) >= percent * np.maximum(sizes, sizes[one])
            there = np.flatnonzero(~stray & alike & (components != components[one]))
            there = there[np.argmax(bands[there] == bands[one], axis=1) == band]
            if len(there):
                flat = np.concatenate([shingles[k] for k in there])
                found = shingles[one][np.minimum(np.searchsorted(shingles[one], flat), sizes[one] - 1)] == flat
                both = np.add.reduceat(found, np.cumsum([0, *sizes[there[:-1]]]), dtype=np.int64)
                linked = there[100 * both >= percent * (sizes[there] + sizes[one] - both)]
                linked = linked[np.unique(components[linked], return_index=True)[1]]  # one link joins two components
                links += [(ids[one], ids[k]) for k in linked]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return others.unionByName(strays).groupBy("key", "block", "stray_block").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document is in.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to, itself included) and ``kept`` (whether that is its own), one
    row for each input row. NULL, empty and blank texts have no shingles and are
    linked with nothing. Rows that repeat an id share one component. Rows without an id are kept, with a
    NULL ``component_id``, and link nothing.
    """
    run = RunFolder(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = run.save(sketch_documents(texts, words_per_shingle), "sketches")

    # Documents with equal sets need no comparison: the smallest id stands for all.
    worded = sketches.filter("n > 0 AND id IS NOT NULL")
    classes = run.save(worded.groupBy("set_hash").agg(F.min("id").alias("first"), F.max("n").alias("n")), "classes")
    firsts = worded.join(classes.select(F.col("first").alias("id"), "set_hash"), ["id", "set_hash"]).select("id", F.explode("bands").alias("key"))
    centres = firsts.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("last")).filter("centre < last").drop("last")
    members = run.save(firsts.select("id", "key").join(centres, "key"), "bucket-members")

    wanted = members.select("id").distinct()
    sets = run.save(shingle_sets(texts.join(wanted, "id", "left_semi"), words_per_shingle).dropDuplicates(["id"]), "sets")
    stars = members.filter("id <> centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    components = connected_components(run.save(confirm(stars, sets, percent), "star-links"), run, "stars")
    apart = run.save(links_apart(members.select("key", "id"), components, sets, percent), "links-apart")
    known = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
    components = connected_components(known.unionByName(apart), run, "components")

    of_class = classes.join(components.withColumnRenamed("id", "first"), "first", "left").select("set_hash", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    placed = sketches.select("id", "n", "set_hash").join(of_class, "set_hash", "left").withColumn("component", F.when(F.col("id").isNotNull(), component))
    return placed.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))
