"""Token-id files for training: flat unsigned integers with 64-bit document offsets.

A corpus is written as shards in ascending order of document id. Each shard has

* ``tokens``: the ids of its documents end to end, little-endian, 16 bits wide
  where the vocabulary fits and 32 otherwise;
* ``offsets``: where each document starts in the whole corpus, and after them
  where the shard ends, as 64-bit integers;
* ``ids``: the document ids, as 64-bit integers.

Readers map the files into memory and never parse them.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.pieces import PieceEncoder
from docketry.llm.shared_files import attempt_name, map_array, open_output
from docketry.llm.workspace import RunFolder

SHARD = "shard int, tokens string, ids string, lengths string, docs long, shard_tokens long, dtype string"
ARROW_SHARD = pa.schema([("shard", pa.int32()), *((k, pa.string()) for k in ("tokens", "ids", "lengths")), ("docs", pa.int64()), ("shard_tokens", pa.int64()), ("dtype", pa.string())])
# Texts are encoded so many bytes at a time: more find more words repeated, but need more memory.
BYTES_AT_ONCE = 8 << 20
NO_ID = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, run: RunFolder, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document and write the shards; returns the table of shards.

    ``tokenizer_json`` is the content of a tokenizer file; ``end_id`` is appended
    to each document. A NULL text is encoded as empty. Documents without an id
    come first; equal ids are ordered by text.
    """
    folder = f"{run.path}/token-files"
    dtype = "<u2" if max(vocabulary_size(tokenizer_json) - 1, end_id) < 2**16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = PieceEncoder.of(tokenizer_json, dtype), np.array([end_id], dtype).tobytes()
        shard = TaskContext.get().partitionId()
        names = [attempt_name(f"{kind}-{shard:06d}", ".bin") for kind in ("tokens", "ids", "lengths")]
        docs_written = tokens_written = 0
        with open_output(folder, names[0]) as tokens, open_output(folder, names[1]) as ids, open_output(folder, names[2]) as lengths:
            for batch in batches:
                counts = []
                for texts in in_slices(batch.column(1)):
                    for encoded in encoder.encode(text or "" for text in texts.to_pylist()):
                        tokens.write(encoded)
                        tokens.write(end)
                        counts.append((len(encoded) + len(end)) // len(end))
                ids.write(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                lengths.write(np.array(counts, "<i8").tobytes())
                docs_written, tokens_written = docs_written + len(counts), tokens_written + sum(counts)
        if docs_written:
            row = [shard, *names, docs_written, tokens_written, dtype]
            yield pa.RecordBatch.from_pylist([dict(zip(ARROW_SHARD.names, row, strict=True))], ARROW_SHARD)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    shards = run.save(ordered.mapInArrow(write_shard, SHARD), "written-shards")
    # A shard starts where all shards before it end.
    base = F.sum("shard_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("shard_tokens")
    based = spread(shards.withColumn("base", base))

    def write_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = []
            for row in batch.to_pylist():
                ends = row["base"] + np.cumsum(map_array(folder, row["lengths"], "<i8"))
                names.append(attempt_name(f"offsets-{row['shard']:06d}", ".bin"))
                with open_output(folder, names[-1]) as offsets:
                    offsets.write(np.concatenate([[row["base"]], ends]).astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array([folder] * len(names), pa.string())], names=[*batch.schema.names, "offsets", "folder"])

    return run.save(based.mapInArrow(write_offsets, f"{SHARD}, base long, offsets string, folder string"), "shards")


def in_slices(texts: pa.Array, size: int = BYTES_AT_ONCE) -> Iterator[pa.Array]:
    """The texts in order, in slices of about ``size`` bytes or one longer text."""
    read = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    ends = 1 + np.flatnonzero(np.diff(read // size, append=-1))
    for start, end in zip([0, *ends], ends):
        yield texts[start:end]


def spread(shards: DataFrame) -> DataFrame:
    """A task for each shard."""
    return shards.repartition(max(1, shards.count()))


def vocabulary_size(tokenizer_json: str) -> int:
    """One more than the largest id that a tokenizer file can give."""
    spec = json.loads(tokenizer_json)
    vocab = spec["model"]["vocab"]
    ids = vocab.values() if isinstance(vocab, dict) else [len(vocab) - 1]
    return 1 + max([*ids, *(token["id"] for token in spec.get("added_tokens", []))])


def read_token_files(shards: DataFrame) -> DataFrame:
    """What the written files hold, one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, offsets, ids = (map_array(row["folder"], row[k], t) for k, t in (("tokens", row["dtype"]), ("offsets", "<i8"), ("ids", "<i8")))
                local = offsets - offsets[0]
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(local, local[1:])]
                doc_ids = pa.array(ids, mask=ids == NO_ID)
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(offsets[:-1]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return spread(shards).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
