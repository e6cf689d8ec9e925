"""Encoding whole texts with a tokenizer file, keeping the ids of pieces that return.

A byte-level tokenizer of the GPT-2 kind never joins bytes across a space that a
visible character follows: such a space begins the next token. Cutting a text
before those spaces and encoding the pieces apart therefore gives exactly the
ids of the whole text, and each distinct piece needs to be encoded once only.
Pieces not seen before are encoded many at a time, joined by spaces again. Texts of
any other tokenizer are encoded whole, and so are texts that hold one of its added tokens.

Words are looked up as Arrow arrays, since a Python object for each word of a corpus
costs more than its encoding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Memory for the pieces of one generation and their ids.
GENERATION_BYTES = 48 << 20
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
UNEVEN_SPACE = re.compile(r" (?:\s|\Z)")


class PieceEncoder:
    """Encodes texts, and remembers the ids of pieces that follow a space.

    When the pieces fill their memory, a new generation starts with those of the latest texts.
    The ids of piece ``k`` are ``piece_ids[bounds[k]:bounds[k + 1]]``.
    """

    _made: dict = {}

    @classmethod
    def of(cls, tokenizer_json: str, dtype: str) -> PieceEncoder:
        """The encoder of this worker process, which keeps its pieces from task to task."""
        key = (hash(tokenizer_json), dtype)
        if key not in cls._made:
            cls._made[key] = cls(tokenizer_json, dtype)
        return cls._made[key]

    def __init__(self, tokenizer_json: str, dtype: str, generation_bytes: int = GENERATION_BYTES):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype, self.generation_bytes = dtype, generation_bytes
        self.pieces = pa.array([], pa.string())
        self.piece_ids, self.bounds = np.empty(0, dtype), np.zeros(1, np.int64)
        spec = json.loads(tokenizer_json)
        splitter = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            spec.get("normalizer") is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
        )
        self.added = re.compile("|".join(re.escape(token["content"]) for token in spec.get("added_tokens", [])) or r"(?!)")
        space = "Ġ"  # how such a vocabulary writes a space
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(1 + max(vocabulary.values(), default=0), bool)
        self.after_space[[k for token, k in vocabulary.items() if token.startswith(space)]] = True

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def learn(self, pieces: pa.Array) -> None:
        """Encode new pieces together where they can be told apart again, which is where none holds a space."""
        spaced = pc.match_substring(pieces, " ")
        even, uneven = pieces.filter(pc.invert(spaced)), pieces.filter(spaced).to_pylist()
        ids = self.ids(f" {' '.join(even.to_pylist())}") if len(even) else np.empty(0, self.dtype)
        starts = np.flatnonzero(self.after_space[ids])
        if len(starts) != len(even):
            even, uneven, ids, starts = pieces[:0], pieces.to_pylist(), ids[:0], starts[:0]
        apart = [self.ids(f" {piece}") for piece in uneven]
        lengths = np.concatenate([np.diff(starts, append=len(ids)), [len(part) for part in apart]]).astype(np.int64)
        self.pieces = pa.concat_arrays([self.pieces, even, pa.array(uneven, pa.string())])
        self.piece_ids = np.concatenate([self.piece_ids, ids, *apart])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])

    def places(self, pieces: pa.Array) -> np.ndarray:
        """Where distinct pieces lie among the remembered ones, new ones included."""
        places = pc.index_in(pieces, self.pieces)
        if places.null_count:
            known = len(self.pieces)
            self.learn(pieces.filter(places.is_null()))
            places = pc.coalesce(places, pc.add(pc.index_in(pieces, self.pieces[known:]), pa.scalar(known, pa.int32())))
        return places.to_numpy()

    def joined(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces end to end, and where each piece starts in them, with the end after the last."""
        lengths = self.bounds[places + 1] - self.bounds[places]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        moved = np.repeat(self.bounds[places] - starts[:-1], lengths)
        moved += np.arange(len(moved))
        return self.piece_ids[moved], starts

    def cut(self, texts: list[str]) -> pa.ListArray:
        """Each text's pieces. The first one has no space before it."""
        whole = [not self.by_piece or bool(self.added.search(text)) for text in texts]
        even = np.array([not (alone or UNEVEN_SPACE.search(text)) for alone, text in zip(whole, texts)], bool)
        others = [[text] if alone else SPACE_BEFORE_WORD.split(text) for alone, text, simple in zip(whole, texts, even) if not simple]
        simple = pc.split_pattern(pa.array(texts, pa.string()).filter(pa.array(even)), " ")
        order = np.argsort(np.concatenate([np.flatnonzero(even), np.flatnonzero(~even)]))
        return pa.concat_arrays([simple, pa.array(others, simple.type)]).take(pa.array(order))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each whole text, as bytes of ``dtype``."""
        cut = self.cut(list(texts))
        pieces, firsts = cut.flatten(), np.cumsum(cut.value_lengths().to_numpy()) - cut.value_lengths().to_numpy()
        follows = np.ones(len(pieces), bool)
        follows[firsts] = False
        coded = pieces.filter(pa.array(follows)).dictionary_encode()
        places = self.places(coded.dictionary)
        ids, starts = self.joined(places[coded.indices.to_numpy()])
        if self.pieces.nbytes + self.piece_ids.nbytes + self.bounds.nbytes > self.generation_bytes:
            self.piece_ids, self.bounds = self.joined(places)
            self.pieces = coded.dictionary
        # As many pieces before a text's own have no space as there are texts before it.
        ends = starts[np.append(firsts, len(pieces)) - np.arange(len(firsts) + 1)]
        return [self.ids(first).tobytes() + ids[a:b].tobytes() for first, a, b in zip(pieces.take(pa.array(firsts)).to_pylist(), ends, ends[1:])]
