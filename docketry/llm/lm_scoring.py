"""Choosing documents near a target domain by cross-entropy difference (Moore and Lewis, 2010).

Words and word pairs are counted in the target documents and in the whole corpus,
over one vocabulary that holds all of them. Documents are dealt into blocks. A
block asks once for each word or pair that it has, however many of its documents
share it, and is told how often the target and the corpus have it. So neither the
vocabulary nor a very common word has to fit one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.shared_files import attempt_name, map_file, open_output
from docketry.llm.toxicity import pair_hashes
from docketry.llm.workspace import RunFolder

# Scripts written without blanks, of which each character counts as a word.
UNSPACED = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\x00-\x2f\x3a-\x60\x7b-\xa0\s -⁯　-〿＀-／{UNSPACED}]+")
# Bytes of text in a block, and for each range of hashes that is counted at a time.
BLOCK_BYTES, RANGE_BYTES = 6 << 20, 8 << 20


def n_grams(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a whole text, then of each word with the one before it."""
    words = WORD.findall((text or "").lower())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, ("", *words)), np.uint64, len(words) + 1)
    return np.concatenate([hashes[1:], pair_hashes(hashes)])


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers as all their first bytes, then all their second ones and so on, which compresses well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel() for x in column])


def write_blocks(texts: DataFrame, run: RunFolder) -> DataFrame:
    """Files of about BLOCK_BYTES of whole documents: ``block`` (file name), ``bytes`` and the ``ids`` in it."""
    folder = f"{run.path}/text-blocks"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> pa.RecordBatch:
            name = attempt_name("block", ".parquet")
            docs = pa.Table.from_batches(held).combine_chunks()
            with open_output(folder, name) as file:
                pq.write_table(docs, file, compression="zstd")
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size], pa.int64()), pa.array([docs["id"].to_pylist()], pa.list_(pa.int64()))], names=["block", "bytes", "ids"])

        held, size = [], 0
        for batch in batches:
            for k in range(len(batch)):
                held.append(batch.slice(k, 1))
                size += held[-1].column("text").nbytes
                if size >= BLOCK_BYTES:
                    yield close()
                    held, size = [], 0
        if held:
            yield close()

    return run.save(texts.mapInArrow(write, "block string, bytes long, ids array<long>"), "blocks")


def mark_targets(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """Each block with the places of its target documents. Only ids are shuffled for it, no texts."""
    found = blocks.select("block", F.posexplode("ids").alias("place", "id")).join(targets, "id", "left_semi")
    return blocks.select("block").join(found.groupBy("block").agg(F.collect_list("place").alias("near")), "block", "left")


def block_counts(folder: str, blocks: DataFrame, bits: int) -> DataFrame:
    """What each block has in each of ``2**bits`` ranges of hashes.

    ``grams`` are distinct and sorted; ``everything`` and ``target`` say how often
    all documents of the block and its target documents have each one. The first row of
    a block passes on ``near``, the places of its target documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, places in ((x["block"], x["near"] or []) for batch in batches for x in batch.to_pylist()):
            docs = pq.read_table(pa.BufferReader(map_file(folder, name)))
            found = [n_grams(text.as_py()) for text in docs["text"]]
            grams, everything = np.unique(np.concatenate(found), return_counts=True)
            near, times = np.unique(np.concatenate([found[k] for k in places] or [grams[:0]]), return_counts=True)
            target = np.zeros(len(grams), np.int64)
            target[np.searchsorted(grams, near)] = times
            cuts = np.searchsorted(grams, np.array([k << (64 - bits) for k in range(1, 1 << bits)], np.uint64))
            for k, parts in enumerate(zip(*(np.split(x, cuts) for x in (grams, everything, target)), strict=True)):
                if k == 0 or len(parts[0]):
                    near_places = pa.array([places if k == 0 else None], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([name]), near_places, *(pa.array([pack(x)], pa.binary()) for x in parts)], names=["range", "block", "near", "grams", "everything", "target"])

    return blocks.select("block", "near").mapInArrow(count, "range int, block string, near array<int>, grams binary, everything binary, target binary")


def add_up(counts: pa.Table) -> pa.Table:
    """For one range, the counts of all blocks together, told to each block in the order of its own grams.

    The first row also has the sums over the range, and how many different grams the target has.
    """
    grams, at = np.unique(unpack(counts["grams"]), return_inverse=True)
    everything, target = (np.bincount(at, unpack(counts[c]), len(grams)).astype(np.int64) for c in ("everything", "target"))
    cuts = np.cumsum([len(x.as_buffer()) // 8 for x in counts["grams"]])[:-1]
    told = [pa.array([pack(x[part]) for part in np.split(at, cuts)], pa.binary()) for x in (everything, target)]
    sums = [pa.array([int(x), *[0] * (len(counts) - 1)], pa.int64()) for x in (everything.sum(), target.sum(), np.count_nonzero(target))]
    return pa.table([counts["range"], counts["block"], counts["near"], *told, *sums], names=["range", "block", "near", "everything", "target", "n_everything", "n_target", "n_kinds"])


def target_share(n_target: int, n_kinds: int) -> float:
    """How far the target's own frequencies are believed, by how often it still shows new grams (Witten and Bell, 1991)."""
    return n_target / (n_target + n_kinds) if n_target else 0.0


def domain_scores(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much more each document is like the target documents than like the corpus.

    ``target_ids`` has the ids of the target documents. Returns ``id_col``,
    ``n_words``, ``target_loss`` and ``corpus_loss`` (nats per word or pair) and
    ``score``, the second loss less the first: above 0 for documents nearer to the
    target. A target document is held against the other target documents, so that
    it does not score high for being its own model. A text without words has losses
    and a score of 0.
    """
    run = RunFolder(docs.sparkSession, "domain-scores")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = write_blocks(texts, run)
    marked = run.save(mark_targets(blocks, target_ids.select(F.col(id_col).cast("long").alias("id"))), "marked-blocks")
    folder = f"{run.path}/text-blocks"
    n_blocks, size = blocks.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    counts = block_counts(folder, marked.repartition(max(1, n_blocks)), max(1, (size // RANGE_BYTES).bit_length()))
    told = run.save(counts.groupBy("range").applyInArrow(add_up, "range int, block string, near array<int>, everything binary, target binary, n_everything long, n_target long, n_kinds long"), "counts")
    n_everything, n_target, n_kinds = (x or 0 for x in told.agg(F.sum("n_everything"), F.sum("n_target"), F.sum("n_kinds")).first())
    believed = target_share(n_target, n_kinds)

    def score(answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("range")
        docs = pq.read_table(pa.BufferReader(map_file(folder, answers["block"][0].as_py())))
        found = [n_grams(text.as_py()) for text in docs["text"]]
        sizes = np.array([len(x) for x in found])
        at = np.unique(np.concatenate(found), return_inverse=True)[1]
        del found
        is_target = np.isin(np.arange(len(sizes)), answers["near"][0].as_py() or [])
        far, near = unpack(answers["everything"]) / max(1, n_everything), unpack(answers["target"]).astype(float)
        losses = np.zeros((2, len(sizes)))
        for k, grams in enumerate(np.split(at, np.cumsum(sizes)[:-1])):
            if len(grams):
                kinds, times = np.unique(grams, return_counts=True)
                own = times if is_target[k] else 0
                others = n_target - np.sum(own)
                share = believed if others else 0.0
                p = share * (near[kinds] - own) / max(1, others) + (1 - share) * far[kinds]
                losses[:, k] = -(times @ np.log(p)) / len(grams), -(times @ np.log(far[kinds])) / len(grams)
        return pa.table([docs["id"], pa.array(sizes // 2, pa.int64()), *map(pa.array, losses), pa.array(losses[1] - losses[0])], names=[id_col, "n_words", "target_loss", "corpus_loss", "score"])

    return told.select("range", "block", "near", "everything", "target").groupBy("block").applyInArrow(score, f"`{id_col}` long, n_words long, target_loss double, corpus_loss double, score double")
