"""Document quality by attention over passages.

A document is a bag of passages under one label (multiple-instance learning). Each
passage is encoded, gated attention (Ilse et al., 2018) says how much each one
counts, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.labelled import labelled_sample

PASSAGE_WORDS = 64
HIDDEN, GATES = 16, 8
# Kinds of bytes whose shares describe a passage; all others are one kind more.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b".!?", b",;:", b"|", b"<>{}[]()=/\\_", bytes(range(128, 256)))
KIND = np.full(256, len(KINDS), np.uint8)
for _kind, _bytes in enumerate(KINDS):
    KIND[list(_bytes)] = _kind
FEATURES = len(KINDS) + 1 + 5


def encode_passages(text: str) -> np.ndarray:
    """One row of features for each passage of a whole text; an empty text has one of zeros."""
    words = text.encode("utf-8", "surrogatepass").split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), np.float32)
    for row, start in zip(rows, range(0, len(words), PASSAGE_WORDS)):
        passage = words[start : start + PASSAGE_WORDS]
        joined = b" ".join(passage)
        row[: len(KINDS) + 1] = np.bincount(KIND[np.frombuffer(joined, np.uint8)], minlength=len(KINDS) + 1) / len(joined)
        n = len(passage)
        row[len(KINDS) + 1 :] = len(set(passage)) / n, sum(map(eq, passage, passage[1:])) / n, min(len(joined) / n, 40) / 10, n / PASSAGE_WORDS, np.log1p(len(words)) / 10
    return rows


class AttentionModel:
    """Gated attention over passages, with its parameters in ``p``."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        shapes = {"W": (FEATURES, HIDDEN), "b": (HIDDEN,), "V": (HIDDEN, GATES), "U": (HIDDEN, GATES), "w": (GATES,), "c": (HIDDEN,), "d": (1,)}
        self.p = {k: draw(0, 0.3, s) if len(s) > 1 or k in "wc" else np.zeros(s) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        """Scores of the bags that start at ``starts`` among the passages ``x``, with what training needs."""
        p, sizes = self.p, np.diff(np.append(starts, len(x)))
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["W"] + p["b"])
        t, s = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        e = np.exp(np.clip((t * s) @ p["w"], -30, 30))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return 1 / (1 + np.exp(-(z @ p["c"] + p["d"][0]))), (x, h, t, s, a, z, sizes)

    def gradients(self, starts: np.ndarray, error: np.ndarray, seen: tuple) -> dict[str, np.ndarray]:
        x, h, t, s, a, z, sizes = seen
        p = self.p
        of_z = np.repeat(error[:, None] * p["c"], sizes, axis=0)
        of_a = (of_z * h).sum(1)
        of_e = a * (of_a - np.repeat(np.add.reduceat(a * of_a, starts), sizes))
        of_t, of_s = of_e[:, None] * p["w"] * s * (1 - t**2), of_e[:, None] * p["w"] * t * s * (1 - s)
        of_h = (a[:, None] * of_z + of_t @ p["V"].T + of_s @ p["U"].T) * (1 - h**2)
        return {"W": x.T @ of_h, "b": of_h.sum(0), "V": h.T @ of_t, "U": h.T @ of_s, "w": (t * s).T @ of_e, "c": z.T @ error, "d": error.sum(keepdims=True)}

    def fit(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, share_of_ones: float, steps: int = 400, rate: float = 0.02) -> AttentionModel:
        """Adam on the cross-entropy, with documents weighed so that label 1 has its share among all labels."""
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        weight = np.where(labels == 1, share_of_ones / max(1, labels.sum()), (1 - share_of_ones) / max(1, (1 - labels).sum()))
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            scores, seen = self.forward(x, starts)
            for k, g in self.gradients(starts, weight * (scores - labels), seen).items():
                g = g + 1e-4 * self.p[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                self.p[k] = self.p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_per_label: int = 2000) -> AttentionModel:
    """Learn from at most ``max_per_label`` documents of each label; without any, all scores are 0.5."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([encode_passages(t.as_py()).tobytes() for t in batch.column("text")], pa.binary()), batch.column("label")], names=["passages", "label"])

    bags = labelled_sample(docs, labels, label_col, max_per_label).mapInArrow(encode, "passages binary, label int").collect()
    share = labels.agg(F.avg(F.when(F.col(label_col).isin(0, 1), F.col(label_col)))).first()[0]
    model = AttentionModel()
    if not bags:
        model.p["c"] = np.zeros(HIDDEN)
        return model
    encoded = [np.frombuffer(bag.passages, np.float32).reshape(-1, FEATURES) for bag in bags]
    starts = np.cumsum([0, *map(len, encoded[:-1])])
    return model.fit(np.concatenate(encoded).astype(float), starts, np.array([bag.label for bag in bags], float), float(share))


def score_quality(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score``, from 0 to 1, of every whole text, beside ``id_col``. NULL counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(model.forward(encode_passages(text.as_py() or ""), np.zeros(1, int))[0][0]) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[id_col, "score"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(score, f"`{id_col}` long, score double")
