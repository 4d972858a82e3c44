"""A map of fixed size that tells which hashes occur more than once in a column."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from shelftrack.llm.arrow_rows import map_rows
from shelftrack.llm.stored import short_lived_shuffles

#: Bits of the map, and the parts it is built in.
MAP_BITS, MAP_PARTS = 26, 64


def repeated_map(hashes: DataFrame) -> np.ndarray:
    """Packed bits, one set for each hash that occurs twice or more in the only column.

    Other hashes that share a bit with one of these are taken for repeated too.
    """
    def make_mapper():
        parts: dict[int, np.ndarray] = {}

        def mapper(part, value):
            if part not in parts:
                parts[part] = np.zeros((1 << MAP_BITS) // MAP_PARTS, bool)
            parts[part][(value % (1 << MAP_BITS)) // MAP_PARTS] = True
            return ()
        mapper.finish = lambda: [(p, np.packbits(bits).tobytes()) for p, bits in parts.items()]
        return mapper

    with short_lived_shuffles(hashes.sparkSession):
        repeated = hashes.toDF("hash").groupBy("hash").count().where("count > 1")
        by_part = repeated.select(F.pmod("hash", F.lit(MAP_PARTS)).cast("int").alias("part"), "hash").repartition(
            MAP_PARTS, "part")
        rows = map_rows(by_part, make_mapper, "part int, bits binary").collect()
    found = np.zeros(((1 << MAP_BITS) // MAP_PARTS, MAP_PARTS // 8), np.uint8)
    for row in rows:
        found[:, row.part // 8] |= np.unpackbits(np.frombuffer(row.bits, np.uint8)) << np.uint8(7 - row.part % 8)
    return found.ravel()


def is_repeated(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash is set in the map."""
    slots = hashes & np.uint64((1 << MAP_BITS) - 1)
    return (bits[(slots >> np.uint64(3)).astype(np.int64)] >> (7 - (slots & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
