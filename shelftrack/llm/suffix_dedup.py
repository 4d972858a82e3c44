"""Removing long byte strings that repeat, with suffix arrays over shards of the texts.

Every string of 100 bytes has a fingerprint: the smallest hash of the 32-byte strings in
it.  Equal strings have equal fingerprints, so texts are cut into regions of one
fingerprint each, and only fingerprints that occur more than once go on.  Copies of whole
texts go first: nothing is left of them, and only the first of them is cut.  All regions
of a fingerprint meet in one shard, equal ones as a single row.  A fingerprint with too
many different regions for one shard, such as those at the edges of a passage that many
texts share, is split: its strings go on one by one, each under its own hash.

A shard sorts all its suffixes by induced sorting.  Suffixes are classed by whether they
are smaller than the next one; the leftmost of each smaller run are sorted first, and
one pass up and one down through the buckets of first bytes place all others.  Equal
strings are then neighbours, and the earliest place of each is known.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shelftrack.llm.arrow_rows import map_rows
from shelftrack.llm.repeats import is_repeated, repeated_map
from shelftrack.llm.stored import discard, stored
from shelftrack.tables import read_table

GRAM = 32
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Starts in one region at most; longer ones are cut.  All strings of 100 bytes over one place of a
#: fingerprint are 69, so that only texts that repeat within themselves have longer ones.
REGION_STARTS = 69
#: Bytes of regions in one suffix array.
SHARD_BYTES = 2_000_000

#: ``again`` tells that the text holds the fingerprint at several places, so that a region may repeat itself.
REGION_COLUMNS = ("doc_id long, text_id long, start long, size int, print long, again boolean, region_id long, "
                  "region binary")

_power_tables: dict[str, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    table = _power_tables.get(str(base))
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 17), base)
        table[0] = 1
        _power_tables[str(base)] = table = np.multiply.accumulate(table)
    return table[:n]


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the ``length`` bytes from each start."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, n), out=sums[1:])
    x = (sums[length:] - sums[:n + 1 - length]) * _powers(INVERSE, n + 1 - length)
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    left = width - reach
    return pick(values[:-left], values[left:]) if left else values


def fingerprints(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of the string from each start, and the hashes chosen, once per place."""
    if len(text) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = string_hashes(np.frombuffer(text, np.uint8), GRAM)
    width = length - GRAM + 1
    smallest = _sliding(grams, width, np.minimum)
    padded = np.concatenate((np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)))
    return smallest, grams[grams == _sliding(padded, width, np.maximum)]


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Suffix array from the sorted ``leftmost`` starts of smaller runs."""
    placed: list[list[np.ndarray]] = [[] for _ in range(257)]

    def spread(starts: np.ndarray, to_smaller: bool, own: int) -> np.ndarray:
        """Put the suffixes before ``starts`` into their buckets; return those of bucket ``own``."""
        before = starts[starts > 0] - 1
        before = before[smaller[before] == to_smaller]
        symbols = text[before]
        mine = before[symbols == own]
        before, symbols = before[symbols != own], symbols[symbols != own]
        if len(before):
            order = np.argsort(symbols, kind="stable")
            cuts = np.flatnonzero(np.diff(symbols[order])) + 1
            for group in np.split(before[order], cuts):
                placed[text[group[0]]].append(group)
        return mine

    seeds = np.split(leftmost, np.searchsorted(text[leftmost], np.arange(1, 257)))
    larger: list[np.ndarray] = []
    for symbol in range(257):
        wave, bucket = np.concatenate(placed[symbol] or [leftmost[:0]]), []
        while len(wave):
            bucket.append(wave)
            wave = spread(wave, False, symbol)
        larger.append(np.concatenate(bucket or [leftmost[:0]]))
        spread(seeds[symbol], False, -1)
    placed = [[] for _ in range(257)]
    placed[0].append(np.array([len(text) - 1]))
    result: list[np.ndarray] = []
    for symbol in range(256, -1, -1):  # from the largest down, all in reverse
        wave, bucket = np.concatenate(placed[symbol] or [leftmost[:0]]), []
        while len(wave):
            bucket.append(wave)
            wave = spread(wave, True, symbol)
        last = larger[symbol][::-1]
        spread(last, True, -1)
        result += [*bucket, last]
    return np.concatenate(result)[::-1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` in order; symbols are 0 to 256, and the last one is
    0 and occurs nowhere else."""
    n = len(text)
    place = np.arange(n)
    # A suffix compares to the next as the first unequal pair of neighbours does.
    unequal = np.where(np.append(text[1:] != text[:-1], True), place, n - 1)
    decides = np.minimum.accumulate(unequal[::-1])[::-1]
    smaller = np.append(text[:-1] < text[1:], True)[decides]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # Inducing from an order by first symbol alone sorts the strings between leftmost starts.
        rough = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
        is_leftmost = np.zeros(n, bool)
        is_leftmost[leftmost] = True
        order = np.searchsorted(leftmost, rough[is_leftmost[rough]])
        ends = np.append(leftmost[1:], n - 1) + 1
        sums = np.concatenate(([np.uint64(0)], np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers(BASE, n))))
        content = (sums[ends] - sums[leftmost]) * _powers(INVERSE, n)[leftmost]
        size = ends - leftmost
        new = (content[order][1:] != content[order][:-1]) | (size[order][1:] != size[order][:-1])
        names = np.empty(len(order), np.int64)
        names[order] = np.concatenate(([0], np.cumsum(new)))
        # The names form a shorter text; its suffixes are ranked by doubling.
        step = 1
        while names.max() < len(names) - 1:
            second = np.append(names[step:] + 1, np.zeros(min(step, len(names)), np.int64))
            keys = names * (len(names) + 1) + second
            _, names = np.unique(keys, return_inverse=True)
            step *= 2
        leftmost = leftmost[np.argsort(names)]
    return _induce(text, smaller, leftmost)


def earliest_places(regions: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """For each region, rows ``(first, last, doc, start)``: its strings from ``first`` to ``last``
    occur earliest in ``doc``, from ``start`` on."""
    sizes = np.array([len(r) for r in regions])
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(begins[-1] + sizes[-1]) + 2, np.int16)  # short numbers sort in linear time
    text[:-1] = np.frombuffer(b"\xff".join(regions) + b"\xff", np.uint8)  # UTF-8 has no such byte
    text[:-1] += 1
    array = suffix_array(text)
    region = np.repeat(np.arange(len(regions)), sizes + 1)
    offset = np.arange(len(region)) - begins[region]
    array = array[array < len(region)]
    array = array[offset[array] <= sizes[region[array]] - length]
    prints = string_hashes(text[:-1], length)[array]
    cluster = np.concatenate(([0], np.cumsum(prints[1:] != prints[:-1])))
    doc, start = docs[region[array]], starts[region[array]] + offset[array]
    order = np.lexsort((start, doc, cluster))
    first = order[np.concatenate(([True], np.diff(cluster[order]) > 0))][cluster]
    back = np.argsort(array)  # in text order again
    region, offset = region[array][back], offset[array][back]
    doc, start = doc[first][back], start[first][back]
    breaks = np.concatenate(([True], (np.diff(region) != 0) | (np.diff(doc) != 0) | (np.diff(start) != 1)))
    at = np.flatnonzero(breaks)
    last = np.append(at[1:], len(region)) - 1
    rows = np.stack([offset[at], offset[last], doc[at], start[at]], axis=1)
    return np.split(rows, np.searchsorted(region[at], np.arange(1, len(regions))))


def _later_copies(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_id`` and bytes of texts that a document with a smaller id has as well."""
    long_texts = texts.select("doc_id", "text_id", F.octet_length("text").cast("long").alias("n")).where(
        F.col("n") >= length)
    first = long_texts.groupBy("text_id", "n").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
        "first < last")
    return long_texts.join(first, ["text_id", "n"]).where("doc_id > first").select("doc_id", "text_id", "n").distinct()


def _repeated_map(documents: DataFrame, length: int) -> np.ndarray:
    """A bit for each fingerprint that occurs more than once (and for a few others)."""
    def choose():
        def mapper(text):
            yield (fingerprints(text or b"", length)[1].view(np.int64),)
        return mapper

    chosen = map_rows(documents.select(F.col("text").cast("binary")), choose, "prints array<long>")
    return repeated_map(chosen.select(F.explode("prints")))


def _region_id(region: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(region, digest_size=8).digest(), "little", signed=True)


def _regions(documents: DataFrame, repeated: np.ndarray, length: int) -> DataFrame:
    """Regions whose fingerprint repeats: place, number of bytes, and text with its hash."""
    shared = documents.sparkSession.sparkContext.broadcast(repeated)

    def make_mapper():

        def mapper(doc_id, text_id, text):
            prints, chosen = fingerprints(text or b"", length)
            if not len(prints):
                return
            begins = np.flatnonzero(np.concatenate(([True], prints[1:] != prints[:-1])))
            held = is_repeated(shared.value, prints[begins])
            chosen = np.sort(chosen)
            again = np.isin(prints[begins], chosen[1:][chosen[1:] == chosen[:-1]])
            ends = np.append(begins[1:], len(prints))
            for k in np.flatnonzero(held):
                for at in range(begins[k], ends[k], REGION_STARTS):
                    region = text[at:min(at + REGION_STARTS, int(ends[k])) - 1 + length]
                    yield (doc_id, text_id, at, len(region), int(prints[begins[k]].view(np.int64)),
                           bool(again[k]), _region_id(region), region)
        return mapper

    return map_rows(documents.select("doc_id", "text_id", F.col("text").cast("binary")), make_mapper,
                    REGION_COLUMNS)


def _with_text(regions: DataFrame, documents: DataFrame) -> DataFrame:
    """``regions`` with their text as ``region``; repeated document rows repeat them."""
    texts = documents.select("doc_id", "text_id", F.col("text").cast("binary").alias("text"))
    return regions.join(texts, ["doc_id", "text_id"]).select(
        *regions.columns, F.expr("substring(text, cast(start as int) + 1, size)").alias("region"))


def _split_common(regions: DataFrame, length: int, shard_bytes: int,
                  documents: DataFrame | None = None, steps: list[DataFrame] | None = None) -> DataFrame:
    """``regions``, with single strings in place of those whose fingerprint would outgrow a shard.

    Equal strings have equal hashes, which take the place of the fingerprint.  Strings that
    occur once are left out, as they repeat nothing.  Texts of regions without a column for
    them are cut from ``documents``.  Stored results that the rows are read from are added to ``steps``.
    """
    n_bytes = F.count_distinct("region_id") * (REGION_STARTS - 1 + length)
    # Each has more than ``shard_bytes`` of text, so that there are few.
    common = stored(regions.groupBy("print").agg(n_bytes.alias("n")).where(F.col("n") > shard_bytes).select("print"))
    steps = [] if steps is None else steps
    steps.append(common)
    if common.isEmpty():
        return regions
    large = regions.join(F.broadcast(common), "print", "left_semi").drop("print", "region_id")
    texts = []
    if documents is not None:
        large = stored(_with_text(large.distinct(), documents))
        texts = [large]
    large = large.select("doc_id", "text_id", "start", "region")

    def make_hasher():
        def mapper(region):
            yield (string_hashes(np.frombuffer(region, np.uint8), length).view(np.int64),)
        return mapper

    hashes = map_rows(large.select("region"), make_hasher, "prints array<long>")
    shared = regions.sparkSession.sparkContext.broadcast(repeated_map(hashes.select(F.explode("prints"))))

    def make_splitter():
        def mapper(doc_id, text_id, start, region):
            prints = string_hashes(np.frombuffer(region, np.uint8), length)
            for k in np.flatnonzero(is_repeated(shared.value, prints)).tolist():
                string = region[k:k + length]
                yield (doc_id, text_id, start + k, length, int(prints[k].view(np.int64)), False,
                       _region_id(string), string)
        return mapper

    strings = stored(map_rows(large, make_splitter, REGION_COLUMNS).select(*regions.columns))
    discard(*texts)
    steps.append(strings)
    return regions.join(F.broadcast(common), "print", "left_anti").unionByName(strings)


def _different_regions(regions: DataFrame, documents: DataFrame) -> DataFrame:
    """Each different region once, with its text and earliest place; repeated document rows repeat them.

    Regions that are alone with their fingerprint, and hold it once, repeat nothing and are left out.
    """
    places = regions.groupBy("print", "region_id").agg(
        F.min(F.struct("doc_id", "start", "text_id", "size")).alias("place"), F.count("*").alias("n"),
        F.max("again").alias("again"))
    first = stored(places.withColumn("n", F.sum("n").over(Window.partitionBy("print"))).where("n > 1 or again").select(
        "print", "region_id", "place.*"))
    different = stored(_with_text(first, documents).select("print", "region_id", "region", "doc_id", "start"))
    discard(first)
    return different


def _earliest(different: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """``region_id`` with the earliest places of its strings, from one suffix array per shard."""
    def make_mapper():
        held: list[tuple] = []
        size, last = 0, (None, None)

        def flush():
            nonlocal size
            if held:
                ids, texts, docs, starts = zip(*held)
                for region_id, rows in zip(ids, earliest_places(list(texts), np.array(docs), np.array(starts), length)):
                    for first, end, doc, start in rows.tolist():
                        yield region_id, first, end, doc, start
            held.clear()
            size = 0

        def mapper(print_, region_id, region, doc_id, start):
            nonlocal size, last
            if (print_, region_id) == last:  # from a repeated document row
                return
            if size >= shard_bytes and print_ != last[0]:
                yield from flush()
            held.append((region_id, region, doc_id, start))
            size, last = size + len(region), (print_, region_id)
        mapper.finish = flush
        return mapper

    ordered = different.repartition("print").sortWithinPartitions("print", "region_id")
    return map_rows(ordered, make_mapper, "region_id long, first long, last long, from_doc long, from_start long")


def remove_repeats(documents: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each document row without the bytes of strings that start earlier as well.

    A byte goes if any ``length``-byte string over it also starts in a document with a
    smaller ``doc_id``, or further ahead in the same one.  All strings are judged on the
    texts as given.  Null texts count as empty, and a null id as the largest.  Returns
    ``doc_id``, the kept bytes as ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.
    """
    texts = documents.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "text",
                             F.xxhash64("text").alias("text_id"))
    copies = stored(_later_copies(texts, length))
    originals = texts.join(copies, ["doc_id", "text_id"], "left_anti")
    found = stored(_regions(originals, _repeated_map(originals, length), length).drop("region"))
    steps = [found]
    regions = _split_common(found, length, shard_bytes, originals, steps)
    different = _different_regions(regions, originals)
    earliest = stored(_earliest(different, length, shard_bytes))
    discard(different)
    places = regions.drop("size", "print", "again").join(earliest, "region_id")
    earlier = F.expr("from_doc < doc_id or from_doc = doc_id and from_start < start + first")
    repeats = places.where(earlier).select(
        "doc_id", "text_id", (F.col("start") + F.col("first")).alias("a"),
        (F.col("start") + F.col("last") + length).alias("b"))
    whole = copies.select("doc_id", "text_id", F.lit(0).cast("long").alias("a"), F.col("n").alias("b"))
    spans = stored(repeats.unionByName(whole).groupBy("doc_id", "text_id").agg(
        F.collect_set(F.struct("a", "b")).alias("spans")))
    discard(earliest, copies, *steps)
    joined = texts.join(spans, ["doc_id", "text_id"], "left").select(
        "doc_id", F.col("text").cast("binary"), F.col("spans.a"), F.col("spans.b"))

    def make_mapper():
        def mapper(doc_id, text, a, b):
            text, kept, at, n_spans = text or b"", [], 0, 0
            until = -1
            for begin, end in sorted(zip(a or (), b or ())):
                if begin > until:
                    n_spans += 1
                    kept.append(text[at:begin])
                until = max(until, end)
                at = until
            kept.append(text[at:])
            rest = b"".join(kept)
            yield None if doc_id == 2**63 - 1 else doc_id, rest, len(text), len(text) - len(rest), n_spans
        return mapper

    return map_rows(joined, make_mapper, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves of every document, as a digest."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
