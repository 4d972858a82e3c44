"""Near-duplicate documents by an exact Jaccard join of their word shingles.

A document is its set of distinct five-word shingles.  Two sets as similar as asked
must share a shingle among the first few of each, if all are ordered alike; rare ones
come first, so that few sets meet.  Documents with the same first shingles and the
same size form one group, and only groups look for partners.  Their members are then
compared in full.

Only the links needed to tell components apart are looked for: where many sets share a
shingle, a few of them are compared with all others first, and then only those that
are still apart.  So a large group of copies costs rows in proportion to its size,
and no two different texts that are similar end up in different components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from shelftrack.llm.arrow_rows import map_rows
from shelftrack.llm.components import connected_components
from shelftrack.llm.repeats import is_repeated, repeated_map
from shelftrack.llm.stored import discard, stored
from shelftrack.tables import read_table

#: Counters for how often shingles occur, and the parts in which they are added up.
SKETCH_BITS, SKETCH_PARTS = 20, 64
#: Bits of the map that picks the texts whose sets are compared in full.
PICK_BITS = 24
#: Bits of a set's parity map: two sets differ in at least as many shingles as their maps in bits.
PARITY_BITS = 1024
#: Sets per shingle that all others are compared with before the last round, which leaves none
#: out.  They join most of a large group, so that few of its sets are apart by then.
HUBS = (4, 32)
#: Bytes of text hashed at once.
BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[bytes], size: int = 5) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles of each UTF-8 text.

    Words are lower-cased in ASCII and split at ASCII white space.  Fewer than ``size``
    words make one shingle, none make an empty set.  All words of the texts are hashed
    together: a word's hash is a difference of running sums over its bytes.
    """
    joined = np.frombuffer(b" ".join(texts).lower() + b" ", np.uint8)
    power = _powers(BASE, len(joined) + 1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(joined * power[:-1])))
    space = np.concatenate(([True], IS_SPACE[joined]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    inverse = _powers(np.uint64(pow(int(BASE), -1, 1 << 64)), len(joined) + 1)
    words = _scramble((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    until = np.searchsorted(starts, text_ends)
    if len(words) >= size:
        shingles = words[:len(words) - size + 1].copy()
        for k in range(1, size):
            shingles = _scramble(shingles * BASE + words[k:len(words) - size + 1 + k])
    first = 0
    for last in until:
        n = last - first
        if n >= size:
            found = np.sort(shingles[first:last - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif n:
            yield np.frombuffer(hashlib.blake2b(words[first:last].tobytes(), digest_size=8).digest(), np.uint64)
        else:
            yield np.zeros(0, np.uint64)
        first = last


def _parity_map(found: np.ndarray, n_bits: int) -> np.ndarray:
    """Bits that tell for each remainder by ``n_bits`` whether an odd number of hashes has it."""
    odd = np.bincount((found % np.uint64(n_bits)).astype(np.int64), minlength=n_bits) & 1
    return np.packbits(odd.astype(bool))


def most_shared(total: int, x: bytes, y: bytes) -> int:
    """How many elements two sets of ``total`` elements together can share at most, by their parity maps.

    The longer map is folded to the length of the other.
    """
    a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    n = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(m.reshape(-1, n), axis=0) for m in (a, b))
    return (total - int(np.bitwise_count(a ^ b).sum())) // 2


def _map_sets(rows: DataFrame, make_mapper, schema: str, wanted=None) -> DataFrame:
    """Like ``map_rows`` over an id and a text, with the text's shingle set in its place."""
    def make():
        mapper = make_mapper()
        ids, texts, held = [], [], 0

        def flush():
            nonlocal held
            if ids:
                for key, found in zip(ids, shingle_sets(texts)):
                    yield from mapper(key, found)
            ids.clear()
            texts.clear()
            held = 0

        def add(key, text):
            nonlocal held
            if wanted is None or wanted(key):
                ids.append(key)
                texts.append(text or b"")
                held += len(texts[-1])
                if held >= BLOCK_BYTES:
                    yield from flush()

        def finish():
            yield from flush()
            yield from getattr(mapper, "finish", tuple)()
        add.finish = finish
        return add
    return map_rows(rows, make, schema)


def _set_id(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe_sets(documents: DataFrame) -> DataFrame:
    """One row per document with the size and id of its set, and rows (``part``, ``counts``)
    with how often shingles fall on each counter."""
    def make_mapper():
        counters = np.zeros(1 << SKETCH_BITS, np.int64)
        mask = np.uint64((1 << SKETCH_BITS) - 1)

        def mapper(key, found):
            np.add.at(counters, (found & mask).astype(np.int64), 1)
            yield key["doc_id"], key["row_hash"], len(found), _set_id(found) if len(found) else None, None, None

        def finish():
            for part, counts in enumerate(np.split(counters, SKETCH_PARTS)):
                yield None, None, None, None, part, np.minimum(counts, 65535).astype(np.uint16).tobytes()
        mapper.finish = finish
        return mapper

    rows = documents.select(F.struct("doc_id", F.xxhash64("doc_id", "text").alias("row_hash")),
                            F.col("text").cast("binary"))
    return _map_sets(rows, make_mapper, "doc_id long, row_hash long, n_shingles long, set_id long, "
                     "part int, counts binary")


def _shingle_counts(described: DataFrame) -> np.ndarray:
    """All counters added up; their number is fixed."""
    def make_mapper():
        sums: dict[int, np.ndarray] = {}

        def mapper(part, counts):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
            return ()
        mapper.finish = lambda: [(p, np.minimum(s, 2**32 - 1).astype(np.uint32).tobytes())
                                 for p, s in sums.items()]
        return mapper

    parts = described.where("part is not null").select("part", "counts").repartition(SKETCH_PARTS, "part")
    counts = np.zeros((SKETCH_PARTS, (1 << SKETCH_BITS) // SKETCH_PARTS), np.uint32)
    for row in map_rows(parts, make_mapper, "part int, counts binary").collect():
        counts[row.part] = np.frombuffer(row.counts, np.uint32)
    return counts.ravel()


def _prefixes(documents: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """``set_id``, ``size``, ``group_id``, ``prefix`` and ``parity`` of each document with shingles.

    Large sets, which fill their parity map, have a longer one as ``fine``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def make_mapper():
        counts, mask = shared.value, np.uint64((1 << SKETCH_BITS) - 1)

        def mapper(_, found):
            n = len(found)
            if n:
                length = n - -(-percent * n // 100) + 1
                common = counts[(found & mask).astype(np.int64)].astype(np.uint64)
                # By count, and by hash where counts are equal; both orders are the same everywhere.
                prefix = found[np.lexsort((found, common))[:length]]
                fine = _parity_map(found, 1 << (2 * n - 1).bit_length()).tobytes() if 2 * n > PARITY_BITS else None
                yield (_set_id(found), n, _set_id(np.append(prefix, np.uint64(n))), prefix.view(np.int64),
                       _parity_map(found, PARITY_BITS).view(np.int64), fine)
        return mapper

    return _map_sets(documents.select("doc_id", F.col("text").cast("binary")), make_mapper,
                     "set_id long, size int, group_id long, prefix array<long>, parity array<long>, fine binary")


def _shared_tokens(prefixes: DataFrame) -> DataFrame:
    """``token``, ``group_id`` and ``at`` of first shingles that several groups have, and ``holders``,
    which is the same for shingles of the very same groups.

    Most shingles occur once.  A map of the others keeps them out of the shuffle.
    """
    shared = prefixes.sparkSession.sparkContext.broadcast(
        repeated_map(prefixes.select(F.explode("prefix"))))

    def make_mapper():
        seen = set()

        def mapper(group_id, prefix):
            if group_id in seen:
                return
            seen.add(group_id)
            tokens = np.array(prefix, np.int64)
            for at in np.flatnonzero(is_repeated(shared.value, tokens.view(np.uint64))).tolist():
                yield int(tokens[at]), group_id, at
        return mapper

    tokens = map_rows(prefixes.select("group_id", "prefix"), make_mapper, "token long, group_id long, at int")
    by_token = Window.partitionBy("token")
    n = F.count("*").over(by_token)
    holders = F.xxhash64(n, F.bit_xor(F.xxhash64("group_id")).over(by_token),
                         F.bit_xor(F.xxhash64("group_id", F.lit(1))).over(by_token))
    return (tokens.repartition("token").distinct().select("*", n.alias("n"), holders.alias("holders"))
            .where("n > 1").drop("n"))


def _shared_shingles(tokens: DataFrame, sets: DataFrame) -> DataFrame:
    """``token``, ``set_id``, ``size``, ``parity`` and ``at`` of the sets of groups that share a first
    shingle, which is the set's number ``at`` in the order of all shingles.

    Of shingles that the very same groups share, the first is enough.
    """
    kept = stored(tokens.groupBy("holders").agg(F.min_by("token", "at").alias("token")).select("token"))
    met = tokens.join(kept, "token", "left_semi")
    members = sets.select("group_id", "set_id", "size", "parity")
    by_group = Window.partitionBy("group_id")
    together = (members.withColumn("n", F.count("*").over(by_group)).where("n > 1")
                .select(F.col("group_id").alias("token"), "set_id", "size", "parity", F.lit(0).alias("at")))
    shared = stored(met.join(members, "group_id").select("token", "set_id", "size", "parity", "at").union(together))
    discard(kept)
    return shared


def _similar(percent: int):
    """Whether sets of ``total`` shingles together are similar enough if they share ``shared``."""
    return F.expr(f"100L * shared >= {percent}L * (total - shared)")


def _open_pairs(entries: DataFrame, percent: int, hubs: int | None) -> DataFrame:
    """Pairs ``a`` and ``b`` that share a token, may be similar and lie in different components,
    with the ``total`` of their sizes and a bound of what they have ``shared``.

    Per token, the sets outside its largest component are compared with all sets of other
    components.  With ``hubs``, only that many sets, of the largest component first, are
    compared with the others; they are always ``a``.  The first token that two sets share
    leaves them no more to share than what follows it in either, so pairs for which that is
    too little are left out there.  Parity maps bound it for all others.
    """
    sizes = entries.groupBy("token", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("token").agg(F.count("*").alias("components"),
                                         F.max(F.struct("n", "component"))["component"].alias("largest"))
    open_ = entries.join(largest.where("components > 1"), "token")
    apart = F.col("component") != F.col("largest")
    if hubs:
        order = Window.partitionBy("token").orderBy(apart, F.xxhash64("set_id"), "set_id")
        some = open_.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= hubs)
    else:
        some = open_.where(apart)
    left = some.select("token", F.col("set_id").alias("x"), F.col("size").alias("x_size"),
                        F.col("at").alias("x_at"), F.col("parity").alias("x_parity"),
                        F.col("component").alias("x_component"))
    rest = F.least(F.col("size") - F.col("at"), F.col("x_size") - F.col("x_at"))
    total = F.col("size") + F.col("x_size")
    differ = sum((F.bit_count(F.get("parity", F.lit(k)).bitwiseXOR(F.get("x_parity", F.lit(k))))
                  for k in range(PARITY_BITS // 64)), F.lit(0))
    first = F.lit(True) if hubs else F.col("x") < F.col("set_id")
    return (open_.join(left, "token")
            .where((F.col("component") != F.col("x_component")) & (rest * (100 + percent) >= total * percent))
            .select(F.when(first, F.col("x")).otherwise(F.col("set_id")).alias("a"),
                    F.when(first, F.col("set_id")).otherwise(F.col("x")).alias("b"),
                    total.alias("total"), ((total - differ) / 2).alias("shared"))
            .where(_similar(percent)).distinct())


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be similar enough by the longer parity maps of large sets as well."""
    x = sets.where("fine is not null").select(F.col("set_id").alias("a"), F.col("fine").alias("x"))
    y = x.toDF("b", "y")

    def make_mapper():
        def mapper(a, b, total, x, y):
            if x and y:
                shared = most_shared(total, x, y)
                if 100 * shared < percent * (total - shared):
                    return
            yield a, b, total
        return mapper

    joined = pairs.select("a", "b", "total").join(x, "a", "left").join(y, "b", "left")
    return map_rows(joined.select("a", "b", "total", "x", "y"), make_mapper, "a long, b long, total int")


def _full_sets(documents: DataFrame, described: DataFrame, wanted_sets: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of ``wanted_sets``, read again from one document of each.

    A bitmap of fixed size picks these documents from all, and a few others, so that some
    sets may come twice.
    """
    texts = described.join(wanted_sets, "set_id").groupBy("set_id").agg(F.min("row_hash").alias("row_hash"))
    word = F.pmod(F.col("row_hash"), F.lit(1 << PICK_BITS))
    bits = (texts.groupBy(F.shiftright(word, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(row_hash, {1 << PICK_BITS}) & 63 as int))"))
                 .alias("bits")).collect())
    picked = np.zeros(1 << PICK_BITS - 6, np.int64)
    for row in bits:
        picked[row.word] = row.bits
    shared = documents.sparkSession.sparkContext.broadcast(picked.view(np.uint8))

    def wanted(row_hash):
        slot = row_hash % (1 << PICK_BITS)
        return shared.value[slot >> 3] >> (slot & 7) & 1

    def make_mapper():
        def mapper(_, found):
            if len(found):
                yield _set_id(found), found.view(np.int64)
        return mapper

    rows = documents.select(F.xxhash64("doc_id", "text"), F.col("text").cast("binary"))
    return _map_sets(rows, make_mapper, "set_id long, shingles array<long>", wanted)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are as similar as asked."""
    a = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    return (pairs.select("a", "b", "total").join(b, "b")
            .join(a.join(pairs.select("a").distinct(), "a", "left_semi"), "a")
            .select("a", "b", "total", F.size(F.array_intersect("x", "y")).alias("shared"))
            .where(_similar(percent)).select("a", "b"))


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document row.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` hundredths; ``component_id`` is the smallest ``doc_id`` that links lead to.
    Texts without words, or null, are linked with nothing and keep their own id.
    """
    described = stored(_describe_sets(documents))
    prefixes = stored(_prefixes(documents, _shingle_counts(described), percent))
    tokens = stored(_shared_tokens(prefixes))
    sets = stored(prefixes.select("set_id", "size", "group_id", "parity", "fine").distinct())
    discard(prefixes)
    shared = _shared_shingles(tokens, sets)
    discard(tokens)
    described = described.where("part is null").drop("part", "counts")
    links, components = None, None
    for hubs in (*HUBS, None):
        if components is None:
            entries = shared.withColumn("component", F.col("set_id"))
        else:
            entries = shared.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
                "component", F.coalesce("component", "set_id"))
        pairs = _open_pairs(entries, percent, hubs)
        if hubs:  # the likeliest partner of each set will do for now
            pairs = pairs.groupBy("b").agg(F.max_by(F.struct("a", "total"), F.struct(F.col("shared") / F.col("total"), "a"))
                                           .alias("best")).select("best.a", "b", "best.total")
        likely = stored(pairs)
        pairs = stored(_possible(likely, sets, percent))
        wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        full = stored(_full_sets(documents, described, wanted))
        found = _verified(pairs, full, percent)
        before, links = links, stored(found if links is None else links.union(found))
        discard(likely, pairs, full, *([] if before is None else [before]))
        components = connected_components(links)
    discard(sets, shared, links)
    nodes = described.join(components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = nodes.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return nodes.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
