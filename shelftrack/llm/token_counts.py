"""Counting the tokens of a unigram tokenizer without producing them.

An Aho-Corasick automaton over the vocabulary lists every piece that occurs in a
word.  A dynamic programme over the word's characters keeps, for each end, the best
score of a segmentation and how many pieces it has, and nothing else.  Words repeat,
so each is counted once and remembered, together with the spaces before it.

Ties follow the public ``tokenizers`` library: among equal scores the longest last
piece stays; a character without a piece of its own may be an unknown token, ten
below the lowest score.  It counts as its UTF-8 bytes if the vocabulary has pieces for
them; else neighbouring unknown tokens are one.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from shelftrack.llm.arrow_rows import map_rows
from shelftrack.tables import read_table

WORD_MARK = "▁"
UNKNOWN_PENALTY = 10.0


def load_vocabulary(model) -> dict[str, float]:
    """Pieces of a sentencepiece ``model`` with log-probabilities.

    Unigram models store these.  Models built by merging store only ranks, from
    which Zipf's law gives an estimate.  Control and byte pieces are left out.
    """
    pieces = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranks = all(model.get_score(i) == int(model.get_score(i)) for i in pieces)
    return {model.id_to_piece(i): -math.log(2.0 - model.get_score(i)) if ranks else model.get_score(i)
            for i in pieces}


def load_bytes(model) -> frozenset[int]:
    """The bytes that have pieces of their own, written like ``<0x0A>``."""
    return frozenset(int(model.id_to_piece(i)[3:5], 16) for i in range(model.get_piece_size()) if model.is_byte(i))


class PieceCounter(dict):
    """Number of tokens per word with the word marks before it, filled as words are met."""

    def __init__(self, vocabulary: dict[str, float], byte_pieces: frozenset[int] = frozenset(),
                 max_entries: int = 800_000):
        super().__init__()
        self._bytes = byte_pieces
        # No piece has a word mark after another character, or a line feed or tab that is always a byte.
        alone = "".join(c for c in "\n\t" if ord(c) in byte_pieces and not any(c in p for p in vocabulary))
        self._words = re.compile(f"{WORD_MARK}+[^{WORD_MARK}{alone}]*|[^{WORD_MARK}{alone}]+" + (f"|[{alone}]+" if alone else ""))
        self._matches = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self._max_entries = max_entries

    def count_pieces(self, word: str) -> int:
        size = len(word)
        # Per end, from 0: best score, pieces, and whether the last is unknown.
        best = [0.0] + [None] * size
        pieces, unknown = [0] * (size + 1), [False] * (size + 1)
        done = 0

        def close(end: int, has_single: bool) -> None:
            if not has_single:
                score = best[end - 1] + self._unknown
                if best[end] is None or score > best[end]:
                    utf8 = word[end - 1].encode()
                    in_bytes = self._bytes.issuperset(utf8)
                    best[end], unknown[end] = score, not in_bytes
                    pieces[end] = pieces[end - 1] + (len(utf8) if in_bytes else not unknown[end - 1])

        single = False
        for last, (length, score) in self._matches.iter(word):
            end = last + 1
            while done + 1 < end:  # the end before this one has no more matches
                done += 1
                close(done, single)
                single = False
            start = end - length
            score += best[start]
            if best[end] is None or score > best[end]:
                best[end], pieces[end] = score, pieces[start] + 1
            single = single or length == 1
        while done < size:
            done += 1
            close(done, single)
            single = False
        return pieces[size]

    def __missing__(self, word: str) -> int:
        n = self.count_pieces(word)
        if len(self) >= self._max_entries:
            self.clear()
        self[word] = n
        return n

    def count_text(self, text: str) -> int:
        """Tokens of a text in which word marks stand for spaces."""
        return sum(map(self.__getitem__, self._words.findall(text)))


_counters: dict[str, Callable[[str], int]] = {}


def token_counter(model_file: str) -> Callable[[str], int]:
    """Counts the tokens of a text, normalized as ``model_file`` says; one for this Python process."""
    if model_file not in _counters:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        counter = PieceCounter(load_vocabulary(model), load_bytes(model))
        _counters[model_file] = lambda text: counter.count_text(model.normalize(text))
    return _counters[model_file]


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row; a null text has none.

    Words are what white space separates.  White space counts as the model encodes it.
    """
    def make_mapper():
        count = token_counter(model_file)

        def mapper(doc_id, text):
            yield doc_id, len((text or "").split()), count(text or "")
        return mapper

    return map_rows(documents.select("doc_id", "text"), make_mapper,
                    "doc_id long, n_words long, n_tokens long")


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model_file)
