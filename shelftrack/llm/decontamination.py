"""Finding benchmark passages in documents by a prefix-filtered set join.

An item's windows are its runs of ``window`` words.  A document holds a window
only if it holds all of its words, so the rarest one is enough to find candidates:
words are ordered by how many documents have them, and each window is indexed
under its rarest.  A match is checked by laying the item beside the document at
that word: both must agree over a whole window, which needs enough words on either
side.  Agreement is followed to its full length, so overlapping windows cost one check.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelftrack.llm.arrow_rows import map_rows
from shelftrack.session import checkpoint_root
from shelftrack.tables import read_table

#: Byte by byte: A-Z become a-z, other ASCII characters that are no letter or digit a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256))


def text_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, lower-cased in ASCII."""
    return (text or b"").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class WindowIndex:
    """``items`` as (item id, words); ``anchors`` maps a word to the (item, position)
    pairs where it is the rarest word of some window."""
    items: list[tuple[int | None, list[bytes]]]
    anchors: dict[bytes, list[tuple[int, int]]]
    window: int


def build_index(items: list[tuple[int | None, list[bytes]]], frequency: dict[bytes, int],
                window: int) -> WindowIndex:
    anchors: dict[bytes, set[tuple[int, int]]] = {}
    for k, (_, words) in enumerate(items):
        rarity = [(frequency.get(w, 0), w, at) for at, w in enumerate(words)]
        for start in range(max(1, len(words) - window + 1)):
            _, word, at = min(rarity[start:start + window])
            anchors.setdefault(word, set()).add((k, at))
    return WindowIndex(items, {w: sorted(found) for w, found in anchors.items()}, window)


def find_passages(words: list[bytes], index: WindowIndex) -> tuple[list[tuple[int, int]], set]:
    """Word ranges covered by occurring windows, and the ids of their items."""
    anchors, found, item_ids = index.anchors, [], set()
    if anchors.keys().isdisjoint(words):
        return found, item_ids
    n = len(words)
    checked: dict[tuple[int, int], int] = {}
    for at, word in enumerate(words):
        for k, position in anchors.get(word, ()):
            shift = at - position
            if at < checked.get((k, shift), 0):
                continue
            item_id, item = index.items[k]
            first = at
            while first > 0 and first > shift and words[first - 1] == item[first - 1 - shift]:
                first -= 1
            end, stop = at + 1, min(n, shift + len(item))
            while end < stop and words[end] == item[end - shift]:
                end += 1
            checked[k, shift] = end
            if end - first >= min(index.window, len(item)):
                found.append((first, end))
                item_ids.add(item_id)
    return found, item_ids


def _document_frequency(documents: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each of ``words``, over all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(words)

    def make_mapper():
        counts: Counter[bytes] = Counter()

        def mapper(text):
            counts.update(shared.value.intersection(text_words(text)))
            return ()
        mapper.finish = lambda: list(counts.items())
        return mapper

    counted = map_rows(documents.select(F.col("text").cast("binary")), make_mapper,
                       "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                       least_share: float = 0.05, block_words: int = 1_000_000) -> DataFrame:
    """Per document row: words, words inside benchmark windows, and the items these belong to.

    An item of fewer than ``window`` words is one window; one without words has none.
    A document is contaminated if its hit words are at least ``least_share`` of all.
    The benchmark is searched in blocks of about ``block_words`` words, so that what
    each task holds is bounded; the documents are read once for each block.  Null
    texts have no words; items without an id count as hits but are not listed.
    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.
    """
    spark = documents.sparkSession
    # A word takes two bytes at least, with the space after it.
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / 2 / block_words))
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"),
                            F.lit(None).cast("array<int>").alias("hits"),
                            F.lit(None).cast("array<string>").alias("item_ids"))
    for block in range(n_blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        items = [(r.item_id, text_words(r.text.encode()))
                 for r in part.select("item_id", "text").where("text is not null").distinct().collect()]
        items = [(i, words) for i, words in items if words]
        if not items and n_blocks > 1:
            continue
        vocabulary = {w for _, words in items for w in words}
        frequency = _document_frequency(documents, vocabulary) if items else {}
        index = spark.sparkContext.broadcast(build_index(items, frequency, window))
        rows = map_rows(rows, _scanner(index), "doc_id long, text binary, hits array<int>, "
                        "item_ids array<string>") if n_blocks > 1 else map_rows(
            rows, _counter(index), "doc_id long, n_words long, n_hit long, item_ids array<string>")
        if n_blocks > 1:
            checkpoint_root(spark)
            rows = rows.checkpoint()
    if n_blocks > 1:
        rows = map_rows(rows, _counter(None), "doc_id long, n_words long, n_hit long, "
                        "item_ids array<string>")
    return rows.withColumn("contaminated", F.expr(f"n_hit > 0 and n_hit >= {least_share} * n_words"))


def _scan(index, text, hits, item_ids):
    """The words of a text; ``hits`` (starts and ends in turn) and ``item_ids`` with this block's."""
    words = text_words(text)
    found, ids = find_passages(words, index.value) if index else ([], set())
    return (words, (hits or []) + [x for span in found for x in span],
            (item_ids or []) + [str(i) for i in ids if i is not None])


def _scanner(index):
    def make_mapper():
        def mapper(doc_id, text, hits, item_ids):
            _, hits, item_ids = _scan(index, text, hits, item_ids)
            yield doc_id, text, hits, item_ids
        return mapper
    return make_mapper


def _counter(index):
    def make_mapper():
        def mapper(doc_id, text, hits, item_ids):
            words, hits, item_ids = _scan(index, text, hits, item_ids)
            n_hit, covered = 0, 0
            for first, end in sorted(zip(hits[::2], hits[1::2])):
                n_hit += max(0, end - max(first, covered))
                covered = max(covered, end)
            yield doc_id, len(words), n_hit, sorted(set(item_ids))
        return mapper
    return make_mapper


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 13 words in every document, with a digest of the items found."""
    found = find_contamination(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"))
