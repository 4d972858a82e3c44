"""Rearranging documents so that a language model learns to fill in the middle.

Two cuts between tokens part a document into prefix, middle and suffix, and the middle
moves to the end.  A skip list over the tokens finds the cuts: its express lanes carry,
for each hop, how many tokens and how many code points it passes, so adding up the hops
on the way down turns the rank of a cut into its place in the text.

A run of the letters A-Z and a-z is one token, every other character is one by itself.
Cuts and form follow from a hash of the document's id alone, so every run gives the same.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelftrack.llm.arrow_rows import map_rows
from shelftrack.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, SUFFIX_LAST, SUFFIX_FIRST = "plain", "psm", "spm"


def token_ends(text: str) -> np.ndarray:
    """Code points before each token of ``text``, and their number in all."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (points | 32) - np.uint32(ord("a")) < 26
    inside = letter[1:] & letter[:-1]
    return np.concatenate([[0], np.flatnonzero(~inside) + 1, [len(points)]]) if len(points) else np.zeros(1, int)


class TokenLanes:
    """An indexable skip list over the places where a text can be cut.

    The lowest lane stops at every place.  Each stop is also one of the next lane with a
    chance of one in four.  A lane holds, per hop, the tokens and code points passed, and
    per stop, where the lane below has it.
    """

    def __init__(self, places: np.ndarray):
        self.n_tokens = len(places) - 1
        heights = np.random.default_rng(len(places)).geometric(0.75, len(places))
        heights[0] = heights.max()  # all lanes begin at the start of the text
        self.lanes = []
        ranks = np.arange(len(places))
        below = ranks
        for height in range(1, heights[0] + 1):
            self.lanes.append((np.diff(ranks), np.diff(places[ranks]), below))
            stays = np.flatnonzero(heights[ranks] > height)
            ranks, below = ranks[stays], stays

    def place(self, rank: int) -> int:
        """Code points before the cut that has ``rank`` tokens before it."""
        stop = tokens = chars = 0
        for token_widths, char_widths, below in reversed(self.lanes):
            while stop < len(token_widths) and tokens + token_widths[stop] <= rank:
                tokens += int(token_widths[stop])
                chars += int(char_widths[stop])
                stop += 1
            stop = int(below[stop])
        return chars


def rearrange(doc_id: int | None, text: str, seed: int, plain_percent: int, suffix_first_percent: int) -> tuple:
    """Tokens, form, length of prefix and of middle, and the rearranged text."""
    lanes = TokenLanes(token_ends(text))
    n = lanes.n_tokens
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, shape, order = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or shape % 100 >= 100 - plain_percent:
        return n, PLAIN, None, None, text
    start, end = (lanes.place(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first_percent:
        return n, SUFFIX_FIRST, start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, SUFFIX_LAST, start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Rearranged ``output`` of every row of ``documents``, from its ``doc_id`` and ``text``.

    ``form`` is ``psm``, ``spm`` (suffix first) or ``plain`` for a text left as it is: one in
    ``plain_percent``, and all that are empty or null or contain a mark.  ``n`` counts tokens;
    ``prefix_chars`` and ``middle_chars`` are null for plain texts.  Repeated rows give the
    same output again, and rows without an id share one hash.  Other columns are left out.
    """
    def make_mapper():
        def mapper(doc_id, text):
            yield doc_id, *rearrange(doc_id, text or "", seed, plain_percent, suffix_first_percent)
        return mapper

    return map_rows(documents.select("doc_id", "text"), make_mapper,
                    "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from.  Only its marks spell a mark."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring(output, F.lit(len(start) + 1), F.length(output)), end, 1)

    def after(mark: str) -> Column:
        return F.substring_index(output, mark, -1)

    suffix_last = F.concat(between(PREFIX, SUFFIX), after(MIDDLE), F.substring_index(after(SUFFIX), MIDDLE, 1))
    suffix_first = F.concat(F.substring_index(after(PREFIX), MIDDLE, 1), after(MIDDLE), between(SUFFIX, PREFIX))
    return F.when(form == SUFFIX_LAST, suffix_last).when(form == SUFFIX_FIRST, suffix_first).otherwise(output)


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's rearranged text, and of the text restored from it."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
