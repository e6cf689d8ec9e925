"""Documents rearranged so that a model learns to fill in the middle of a text.

A text is cut in three at two places drawn from its id. The parts are written as
prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``), each after its
mark. Some texts stay ``plain``: a given share, empty ones, and those that hold a mark,
so the original can always be restored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm.rank_index import RankIndex

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]


@dataclass(frozen=True)
class Shares:
    """How many of 100 texts are rearranged, how many of 100 such texts put the suffix first, and the seed of all draws."""

    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers of 32 bits from the hash of the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12)]


def rearrange(text: bytes, doc_id: int | None, shares: Shares) -> tuple[int, str, int | None, int | None, bytes]:
    """Characters in all, the form, characters of prefix and middle, and the rearranged text."""
    index = RankIndex(text)
    first, second, keep, order = draws(shares.seed, doc_id)
    if not text or keep % 100 >= shares.rearranged or any(mark in text for mark in MARKS):
        return index.n, "plain", None, None, text
    start, end = sorted((first % (index.n + 1), second % (index.n + 1)))
    at, to = index.offset(start), index.offset(end)
    prefix, suffix, middle = (mark + part for mark, part in zip(MARKS, (text[:at], text[to:], text[at:to])))
    if order % 100 < shares.suffix_first:
        return index.n, "spm", start, end - start, suffix + prefix + middle
    return index.n, "psm", start, end - start, prefix + suffix + middle


def fill_in_middle(docs: DataFrame, shares: Shares = Shares(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n`` characters, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output`` of every whole text, beside ``id_col``.

    NULL counts as empty, and empty texts are plain. Rows that repeat an id draw the same
    cuts, and a NULL id draws as an empty one. Other columns are not read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            rows = [rearrange(text.as_py() or b"", doc_id.as_py(), shares) for doc_id, text in zip(batch.column(0), texts)]
            n, form, prefix, middle, output = zip(*rows) if rows else ([],) * 5
            arrays = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=[id_col, "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"`{id_col}` long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text. Every mark occurs once in a rearranged one, so it can be taken apart there."""
    before_middle, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(first: str, second: str) -> tuple[Column, Column]:
        return F.substring(F.substring_index(before_middle, second, 1), len(first) + 1, 2**31 - 1), F.substring_index(before_middle, second, -1)

    prefix, suffix = parts(PREFIX, SUFFIX)
    last_suffix, last_prefix = parts(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(last_prefix, middle, last_suffix)).otherwise(output)
