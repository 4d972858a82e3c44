"""Encoding and decoding texts with a sentencepiece model whose pieces come from merges.

Such a model joins neighbouring characters again and again, best score first.  The same
pieces can be found from left to right: a split is the model's own if, for every two
neighbouring pieces, merging their joint text gives just these two.  An Aho-Corasick
automaton lists the longest piece at each place.  If a piece doesn't fit the one before
it, the next shorter one is tried; if none fits, the one before is taken back, and a bit
per place remembers that no split goes on from there.  So long words take linear time.

Words repeat, so each process remembers the ids of those it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from shelftrack.llm.arrow_rows import map_rows
from shelftrack.tables import read_table

WORD_MARK = "▁"
NO_PIECE = -float("inf")
LONG_WORD = 40


class Remembered(dict):
    """Results of ``compute`` by key.  Forgets all once it holds ``most``; long keys aren't kept."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self._compute, self._most = compute, most

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= LONG_WORD:
            if len(self) >= self._most:
                self.clear()
            self[key] = value
        return value


class PieceEncoder:
    """Encodes texts that ``model`` normalized.

    The model must have pieces for the 256 bytes; they spell characters that it doesn't know.
    """

    def __init__(self, model, max_entries: int = 300_000):
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self._ids = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not any(f(i) for f in special)}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self._bytes)):
            raise ValueError("the model has no byte pieces")
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._fits = Remembered(self._pair_fits, max_entries)
        self._word_ids = Remembered(self._encode_word, max_entries)
        # Forwards, the automaton finds the longest pieces one after the other.  Backwards,
        # the matches that end at a place are all the pieces that start there.
        self._next, self._starts = ahocorasick.Automaton(), ahocorasick.Automaton()
        whole = {piece for piece in self._ids if len(self.merge(piece)) == 1}
        for piece in whole:
            self._next.add_word(piece, piece)
            self._starts.add_word(piece[::-1], len(piece))
        self._next.make_automaton()
        self._starts.make_automaton()
        self._shorter = {piece: next((n for n in range(len(piece) - 1, 1, -1) if piece[:n] in whole), 1)
                         for piece in whole}
        self._words = re.compile(self._word_pattern())

    def _word_pattern(self) -> str:
        """Matches stretches of text that no piece reaches beyond."""
        if any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in self._ids):
            return r"(?s).+"
        # Most vocabularies never join letters and punctuation.  What shares a piece stays together.
        signs, size = {c for c in map(chr, range(128)) if not c.isalpha()}, 0
        while len(signs) > size:
            size = len(signs)
            for piece in self._ids:
                chars = set(piece) - {WORD_MARK}
                if not signs.isdisjoint(chars):
                    signs |= chars
        signs = "".join(map(re.escape, sorted(signs)))
        return f"{WORD_MARK}*[^{WORD_MARK}{signs}]+|{WORD_MARK}*[{signs}]+|{WORD_MARK}+"

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by the model's own rule: best score first, then leftmost."""
        score = self._scores.get
        parts = list(text)
        joined = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) != NO_PIECE:
            at = joined.index(best)
            del joined[at]
            parts[at] += parts.pop(at + 1)
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], NO_PIECE)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], NO_PIECE)
        return parts

    def _pair_fits(self, pair: tuple[str, str]) -> bool:
        """Whether merging the text of both pieces gives them back; the first piece follows no text."""
        return not pair[0] or self.merge(pair[0] + pair[1]) == [*pair]

    def split(self, word: str) -> list[str]:
        """The pieces and single unknown characters of ``word``."""
        size, fits = len(word), self._fits
        pieces = [piece for _, piece in self._next.iter_long(word)]
        if sum(map(len, pieces)) == size and all(map(fits.__getitem__, zip(["", *pieces], pieces))):
            return pieces  # the longest piece was right everywhere
        longest = array("i", [1]) * (size + 1) if size > LONG_WORD else [1] * (size + 1)
        for last, length in self._starts.iter(word[::-1]):
            if length > longest[size - 1 - last]:
                longest[size - 1 - last] = length
        failed = bytearray(size // 8 + 1)
        pieces = []
        before, start, length = "", 0, longest[0]
        while start < size:
            end = start + length
            piece = word[start:end]
            if not failed[end >> 3] >> (end & 7) & 1 and fits[before, piece]:
                pieces.append(piece)
                before, start, length = piece, end, longest[end]
            elif length > 1:
                length = self._shorter[piece]
            else:
                failed[start >> 3] |= 1 << (start & 7)
                length = len(pieces.pop())
                start -= length
                before = pieces[-1] if pieces else ""
        return pieces

    def _encode_word(self, word: str) -> bytes:
        """The word's ids as 32-bit integers."""
        return array("i", chain.from_iterable(
            (self._ids[piece],) if piece in self._ids else (self._bytes[b] for b in piece.encode())
            for piece in self.split(word))).tobytes()

    def encode(self, normalized: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._word_ids.__getitem__, self._words.findall(normalized))), np.intc)


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, piece ``ids`` of every row's ``text``, and the text ``decoded`` from them.

    An empty or null text has no ids.  Repeated rows are encoded again.  Other columns are left out.
    """
    def make_mapper():
        model, encoder = _model(model_file)

        def mapper(doc_id, text):
            ids = encoder.encode(model.normalize(text)) if text else np.empty(0, np.intc)
            yield doc_id, ids, model.decode(ids.tolist()) if text else ""
        return mapper

    return map_rows(documents.select("doc_id", "text"), make_mapper, "doc_id long, ids array<int>, decoded string")


_loaded: dict[str, tuple] = {}


def _model(model_file: str) -> tuple:
    """The model and its encoder, loaded once per Python process."""
    if model_file not in _loaded:
        model = SentencePieceProcessor(model_file=model_file)
        _loaded[model_file] = model, PieceEncoder(model)
    return _loaded[model_file]


def run_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids under the 32k piece vocabulary, and of the text decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, data_dir, "documents"), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
