"""Toxic documents by class-conditional Kneser-Ney models.

One bigram model is learned from toxic and one from ordinary documents. Each backs
off to the word pairs of both classes together, then to its own word frequencies,
and from there to continuation counts that both share: in how many contexts a word
occurs in either class. So a rare word or pair is weak evidence, and one that tells
nothing about the class gets nearly the same likelihood from both.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.labelled import proportional_sample

DISCOUNT = 0.9
# The words whose evidence is looked at beside the whole document's.
PEAK = 3
TEXTS_AT_ONCE = 200
# A-Z become lower case, and all ASCII but letters and digits blanks.
FOLD = bytes(ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits or b > 127 else 32 for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a whole text, after a mark for its beginning."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, (b"", *words)), np.uint64, len(words) + 1)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    return (words[:-1] ^ (words[:-1] >> np.uint64(31))) * MIX + words[1:]


class HashedTable:
    """Rows of values under 64-bit hashes, found for many hashes at once.

    The keys are sorted, and the first bits of a hash say where to start looking, so most are
    found at the first or second try.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: list[float]):
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(keys >> self.shift, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.values = np.vstack([values, missing]).astype(np.float32)

    def get(self, wanted: np.ndarray) -> np.ndarray:
        at = self.starts[wanted >> self.shift]
        behind = np.flatnonzero(self.keys[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < wanted[behind]]
        at[self.keys[at] != wanted] = len(self.keys) - 1
        return self.values[at]


def spread(keys: np.ndarray, values: np.ndarray, over: np.ndarray, missing: float | np.ndarray) -> np.ndarray:
    """Values of sorted ``keys``, laid out over the sorted ``over`` that holds them all."""
    result = np.full(len(over), missing, float)
    result[np.searchsorted(over, keys)] = values
    return result


class KneserNey:
    """Discounted shares of the words and word pairs of some texts.

    An expression counts once for each document, so that one that repeats a name
    does not outweigh others. The discount takes most from rare expressions, and
    what it takes, ``word_rest`` and ``context_rest``, goes to the next level.
    """

    def __init__(self, texts: list[np.ndarray]):
        none = [np.empty(0, np.uint64)]
        self.words, counts = np.unique(np.concatenate([np.unique(t[1:]) for t in texts] or none), return_counts=True)
        self.word_p = (counts - DISCOUNT) / max(1, counts.sum())
        self.word_rest = 1 - self.word_p.sum()
        hashed = [np.unique(pair_hashes(t), return_index=True) for t in texts]
        context = np.concatenate([t[places] for t, (_, places) in zip(texts, hashed, strict=True)] or none)
        self.pairs, first, n = np.unique(np.concatenate([pairs for pairs, _ in hashed] or none), return_index=True, return_counts=True)
        self.contexts, seen = np.unique(context, return_counts=True)
        place = np.searchsorted(self.contexts, context[first])
        self.pair_p = (n - DISCOUNT) / seen[place] if len(n) else np.empty(0)
        self.context_rest = 1 - np.bincount(place, self.pair_p, len(self.contexts))


class ToxicityModel:
    """The models of both classes, and how their evidence turns into a probability.

    All that a word or pair means to either class lies in one row, so every word
    of a text needs two lookups.
    """

    def __init__(self, toxic: list[np.ndarray], ordinary: list[np.ndarray]):
        both, classes = KneserNey(toxic + ordinary), [KneserNey(toxic), KneserNey(ordinary)]
        first = np.unique(np.concatenate([pair_hashes(t) for t in toxic + ordinary] or [np.empty(0, np.uint64)]), return_index=True)[1]
        words, contexts = np.unique(np.concatenate([t[1:] for t in toxic + ordinary] or [np.empty(0, np.uint64)])[first], return_counts=True)
        total = contexts.sum() + 1
        keys = np.union1d(words, both.contexts)
        continuation = spread(words, contexts / total, keys, 1 / total)
        word_p = [spread(c.words, c.word_p, keys, 0) + c.word_rest * continuation for c in classes]
        levels = [both, *classes]
        rests = [spread(level.contexts, level.context_rest, keys, 1) for level in levels]
        self.words = HashedTable(keys, np.stack(word_p + rests, 1), [c.word_rest / total for c in classes] + [1] * 3)
        self.pairs = HashedTable(both.pairs, np.stack([spread(level.pairs, level.pair_p, both.pairs, 0) for level in levels], 1), [0] * 3)
        self.weights = np.zeros(3)

    def likelihoods(self, words: np.ndarray) -> np.ndarray:
        """How likely each word but the first is after the one before it, in toxic and in ordinary texts."""
        of_word, of_pair = self.words.get(words), self.pairs.get(pair_hashes(words))
        shared = of_pair[:, :1] + of_word[:-1, 2:3] * of_word[1:, :2]
        return of_pair[:, 1:] + of_word[:-1, 3:] * shared

    def evidence(self, texts: list[np.ndarray]) -> np.ndarray:
        """For each text the log-likelihood ratios per word: of all, and of its PEAK most toxic words."""
        rows = np.zeros((len(texts), 3))
        rows[:, 0] = 1
        if not texts:
            return rows
        p = self.likelihoods(np.concatenate(texts))
        ratios = np.log(p[:, 0] / p[:, 1])
        start = 0
        for row, text in zip(rows, texts):
            ratio = ratios[start : start + len(text) - 1]  # the pair over the end of a text belongs to none
            start += len(text)
            if len(ratio):
                top = np.partition(ratio, -PEAK)[-PEAK:] if len(ratio) > PEAK else ratio
                row[1:] = ratio.mean(), np.maximum(top, 0).sum() / PEAK
        return rows

    def calibrate(self, toxic: list[np.ndarray], ordinary: list[np.ndarray]) -> ToxicityModel:
        """Logistic regression on texts that the models have not seen."""
        x = self.evidence(toxic + ordinary)
        y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
        for _ in range(50):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (y - p) / len(y) - 1e-4 * self.weights
            self.weights = self.weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + 1e-4 * np.eye(3), slope)
        return self

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.weights, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_docs: int = 5000, max_chars: int = 20_000_000) -> ToxicityModel:
    """Learn from at most ``max_docs`` labelled documents with ``max_chars`` characters, drawn from both labels at one rate.

    Two thirds train the models and the others calibrate them. Without labels of
    both kinds all scores are 0.5.
    """

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([word_hashes(t.as_py()).tobytes() for t in batch.column("text")], pa.binary()), batch.column("label")], names=["words", "label"])

    sample = proportional_sample(docs, labels, label_col, max_docs, max_chars).orderBy(F.xxhash64("id", "text"))
    rows = sample.select("text", "label").mapInArrow(hash_words, "words binary, label int").collect()
    texts = [[np.frombuffer(row.words, np.uint64) for row in rows if row.label == label] for label in (1, 0)]
    model = ToxicityModel(*([t[k] for k in range(len(t)) if k % 3] for t in texts))
    return model.calibrate(*(t[::3] for t in texts)) if all(texts) else model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score``, the probability of being toxic, of every whole text, beside ``id_col``.

    NULL counts as empty. Every row gives one row, also where ids are NULL or repeat;
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample it was learned from

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                scores.append(shared.value.scores([word_hashes(text.as_py()) for text in batch.column(1).slice(start, TEXTS_AT_ONCE)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores or [[]]), pa.float64())], names=[id_col, "score"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(score, f"`{id_col}` long, score double")
