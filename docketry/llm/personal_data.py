"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Patterns find the usual forms. A linear-chain conditional random field over the shapes
of words finds others: numbers without a country code, addresses that are spelled out,
cards between other numbers. What it finds is kept where it passes the same test of its
digits and overlaps nothing that a pattern found.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.crf import LinearChainCrf, Sequences

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


def passes_luhn(digits: str) -> bool:
    odd, even = (np.frombuffer(digits[::-1].encode()[k::2], np.uint8).astype(int) - 48 for k in (0, 1))
    return int(odd.sum() + (even * 2 - 9 * (even > 4)).sum()) % 10 == 0


def is_plausible(kind: str, text: str) -> bool:
    """Whether the digits of a match can be what it looks like."""
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in parts)
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def email_spans(text: str) -> Iterator[Span]:
    """Addresses around each at sign, in time proportional to the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind: the leftmost matches that don't overlap, less the implausible ones."""
    found = list(email_spans(text))
    for kind, pattern in PATTERNS.items():
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if is_plausible(kind, m[0])]
    return found


# ---------------------------------------------------------------- words and their shapes

# A text is read around digits, at signs and spelled-out addresses; elsewhere none of the kinds can be.
TRIGGER = re.compile(r"[0-9@]+|[(\[]at[)\]]|(?<=[ (\[])dot(?=[ )\]])")
AROUND = 30
WORD = re.compile(r"[0-9]+|[^\W\d_]+|\S")
DIGIT_STEPS = (1, 2, 3, 4, 6, 9, 13, 19)


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text that lie around triggers; neighbouring ones are joined."""
    start = end = None
    for trigger in TRIGGER.finditer(text):
        if end is not None and trigger.start() - AROUND > end:
            yield start, end
            start = None
        start = max(0, trigger.start() - AROUND) if start is None else start
        end = min(len(text), trigger.end() + AROUND)
    if end is not None:
        yield start, end


def shape(word: str) -> str:
    """The length of a number, the case of a word, or the mark itself."""
    if word[0] in string.digits:
        return "9" + str(next((n for n in DIGIT_STEPS if len(word) <= n), "+"))
    if not word[0].isalpha():
        return word
    return ("a" if word.islower() else "A" if word.isupper() else "Aa" if word.istitle() else "aA") + ("1" if len(word) == 1 else "")


class Recognizer:
    """Labels words as outside, or as the begin or inside of a span of some kind."""

    def __init__(self, examples: Iterable[tuple[str, list[Span]]]):
        sequences, states = [], []
        for text, spans in examples:
            for start, end in stretches(text):
                words = list(WORD.finditer(text, start, end))
                sequences.append(words)
                states += [next((1 + 2 * KINDS.index(k) + (w.start() > a) for k, a, b in spans if a <= w.start() < b), 0) for w in words]
        # Number 0 stands for what the examples don't hold, and for what lies outside a stretch.
        self.shapes = {s: k for k, s in enumerate(sorted({shape(w[0]) for words in sequences for w in words}), 1)}
        self.words = {s: k for k, s in enumerate(sorted({w[0].lower() for words in sequences for w in words if w[0].isalpha()}), 1)}
        kinds = np.arange(1 + 2 * len(KINDS))
        begins, inside = kinds % 2 == 1, (kinds % 2 == 0) & (kinds > 0)
        allowed = ~inside[None, :] | (kinds[:, None] == kinds - 1) | (kinds[:, None] == kinds)
        allowed[0, inside] = False
        s, w = len(self.shapes) + 1, len(self.words) + 1
        self.sizes = [s] * 5 + [s * s * 2] * 2 + [w] * 3
        self.crf = LinearChainCrf(sum(self.sizes), allowed, begins | (kinds == 0))
        if sequences:
            self.crf.fit(*self.features(sequences), np.array(states))

    def features(self, sequences: list[list[re.Match]]) -> tuple[list[np.ndarray], Sequences]:
        """One feature of each slot for every word: shapes and words here and nearby, and shapes of neighbours with the gap between them."""
        lengths = np.array([len(words) for words in sequences])
        shapes, words, gaps = [0, 0], [0, 0], [0, 0]
        for sequence in sequences:
            end = -1
            for match in sequence:
                shapes.append(self.shapes.get(shape(match[0]), 0))
                words.append(self.words.get(match[0].lower(), 0))
                gaps.append(int(match.start() > end))
                end = match.end()
            shapes += 0, 0
            words += 0, 0
            gaps += 0, 0
        shape_ids, word_ids, gap = np.array(shapes), np.array(words), np.array(gaps)
        at = np.arange(lengths.sum()) + 2 + 2 * np.repeat(np.arange(len(lengths)), lengths)
        n = len(self.shapes) + 1
        slots = [shape_ids[at + k] for k in (-2, -1, 0, 1, 2)]
        slots += [(shape_ids[at + k - 1] * n + shape_ids[at + k]) * 2 + gap[at + k] for k in (0, 1)]
        slots += [word_ids[at + k] for k in (-1, 0, 1)]
        return [slot + offset for slot, offset in zip(slots, np.cumsum([0, *self.sizes[:-1]]))], Sequences(lengths)

    def find(self, texts: list[str], words_at_once: int = 200_000) -> list[list[Span]]:
        """The spans of each whole text; stretches of many texts are labelled together."""
        found: list[list[Span]] = [[] for _ in texts]
        owners, sequences, size = [], [], 0

        def label() -> None:
            states = self.crf.decode(*self.features(sequences))
            words = [(owner, word) for owner, sequence in zip(owners, sequences) for word in sequence]
            for k in np.flatnonzero(states):
                owner, word = words[k]
                if states[k] % 2:
                    found[owner].append((KINDS[(states[k] - 1) // 2], word.start(), word.end()))
                else:
                    kind, start, _ = found[owner].pop()
                    found[owner].append((kind, start, word.end()))

        for owner, text in enumerate(texts):
            for start, end in stretches(text):
                sequences.append(list(WORD.finditer(text, start, end)))
                owners.append(owner)
                size += len(sequences[-1])
                if size > words_at_once:
                    label()
                    owners, sequences, size = [], [], 0
        if sequences:
            label()
        return found


# ---------------------------------------------------------------- on tables


def fit_recognizer(labelled: DataFrame, max_rows: int = 5000) -> Recognizer:
    """Learn from at most ``max_rows`` texts and their ``spans``; without any, only the patterns find something."""
    rows = labelled.select("text", "spans").orderBy(F.xxhash64("text"), "text").limit(max_rows).collect()
    return Recognizer((row.text or "", [tuple(span) for span in row.spans or []]) for row in rows)


def merged(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def personal_spans(texts: list[str], recognizer: Recognizer) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text by start and kind, with whether a pattern found them."""
    result = []
    for text, learned in zip(texts, recognizer.find(texts)):
        base = pattern_spans(text)
        starts, ends = merged([(start, end) for _, start, end in base])
        spans = [(*span, True) for span in base]
        for kind, start, end in learned:
            before = bisect_left(starts, end)  # the pattern's stretches that begin before this span ends
            if is_plausible(kind, text[start:end]) and not (before and ends[before - 1] > start):
                spans.append((kind, start, end, False))
        result.append(sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))))
    return result


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))


def find_personal_data(docs: DataFrame, recognizer: Recognizer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spans`` of personal data in every whole text, beside ``id_col``.

    Positions are code points, ends exclusive. NULL and empty texts have no spans.
    Every row gives one row, also where ids are NULL or repeat; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(recognizer)  # bounded by the examples it was learned from

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = personal_spans([text or "" for text in batch.column(1).to_pylist()], shared.value)
            rows = [[dict(zip(("kind", "start", "end", "by_pattern"), span)) for span in found] for found in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, SPANS)], names=[id_col, "spans"])

    schema = f"`{id_col}` long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(find, schema)
