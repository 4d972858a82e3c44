"""Packing tokenized documents into training sequences along a space-filling curve.

Every document becomes a vector of hashed token counts, projected to three
dimensions.  Its position on a Hilbert curve through that space is the sort key,
so documents with similar words lie next to each other.  Sequences a document can
fill alone are cut off first; what is left of it joins its neighbours' remainders,
in curve order, cut wherever a sequence is full.  Only the last sequence of each
range of the curve is padded.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelftrack.llm.arrow_rows import map_rows
from shelftrack.llm.stored import stored
from shelftrack.tables import read_table

HASH_BUCKETS = 1024
DIMENSIONS = 3
CURVE_BITS = 10

#: A space followed by white space other than one more plain word.
LOOSE_SPACE = re.compile(r" (?=[\s\x1c-\x1f\x85])")
WORD_START = re.compile(r" (?=[^\s\x1c-\x1f\x85])")


#: How byte-level BPE splits a text before it merges bytes.
BYTE_LEVEL_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_level_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary with byte strings as keys.  Tokenizer files write each byte as a
    printable character: itself if it is one in Latin-1, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}


class TokenIds(dict):
    """Token ids (little-endian 32-bit) of pieces of text, kept as they are met.

    Byte-level BPE never joins what a space before a word separates, so a text's
    ids are those of its pieces in a row.  New pieces are encoded by ``tiktoken`` from
    the tokenizer's own vocabulary, which gives the same ids sooner; pieces with a
    special token go to the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str, max_entries: int = 1_000_000):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = {t: i for t, i in self._tokenizer.get_vocab().items() if t not in self._special}
        self._encode = tiktoken.Encoding("pieces", pat_str=BYTE_LEVEL_SPLIT, special_tokens={},
                                         mergeable_ranks=byte_level_ranks(vocabulary)).encode_ordinary
        self._max_entries = max_entries

    def __missing__(self, piece: str) -> bytes:
        if any(s in piece for s in self._special):
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        else:
            ids = self._encode(piece)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= self._max_entries:
            self.clear()
        self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        pieces = (WORD_START if LOOSE_SPACE.search(text) else re.compile(" ")).split(text)
        return self[pieces[0]] + b"".join(map(self.__getitem__, [" " + p for p in pieces[1:]]))


_token_ids: dict[str, TokenIds] = {}


def token_ids(tokenizer_file: str) -> TokenIds:
    """The cache of this Python process for ``tokenizer_file``."""
    if tokenizer_file not in _token_ids:
        _token_ids[tokenizer_file] = TokenIds(tokenizer_file)
    return _token_ids[tokenizer_file]


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of integer points (one per row, ``bits`` bits a coordinate).

    Works from the highest bit down: each step undoes the rotation and reflection
    of the sub-cube that the point lies in, then the coordinates' bits, read as a
    Gray code, give the position.
    """
    x = [points[:, d].astype(np.int64) for d in range(points.shape[1])]
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for d in range(len(x)):
            set_ = (x[d] & bit) != 0
            swap = np.where(set_, 0, (x[0] ^ x[d]) & low)
            x[0] = x[0] ^ np.where(set_, low, swap)
            x[d] = x[d] ^ swap
        bit >>= 1
    for d in range(1, len(x)):
        x[d] = x[d] ^ x[d - 1]
    flip = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip = np.where(x[-1] & bit, flip ^ (bit - 1), flip)
        bit >>= 1
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for d in range(len(x)):
            key = (key << 1) | (((x[d] ^ flip) >> b) & 1)
    return key


def tokenize(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """All ids of each document as ``ids``, in 16 bits each where they fit, else in 32.

    ``n_tokens`` counts them with the closing ``end_id``, and ``x0 .. x2`` place the
    document in the projected space.
    """
    projection = np.random.default_rng(7).choice([-1.0, 1.0], size=(HASH_BUCKETS, DIMENSIONS))
    end = np.array([end_id], dtype="<u4").tobytes()

    def make_mapper():
        encode = token_ids(tokenizer_file).encode

        def mapper(doc_id, text):
            packed = encode(text or "") + end
            ids = np.frombuffer(packed, dtype="<u4")
            counts = np.bincount(ids % HASH_BUCKETS, minlength=HASH_BUCKETS)
            x = counts @ projection / len(ids)
            narrow = ids.astype("<u2") if ids.max() < 65536 else ids
            yield doc_id, len(ids), narrow.tobytes(), *map(float, x)
        return mapper

    return map_rows(documents.select("doc_id", "text"), make_mapper,
                    "doc_id long, n_tokens long, ids binary, x0 double, x1 double, x2 double")


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = 1024,
                   end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of ``length`` ids; one row per piece of a document.

    A null text counts as empty and is still closed by ``end_id``.  Repeated rows
    are packed as often as they occur.  Returns ``doc_id``, ``start`` and ``length``
    of the piece in its document, its ``ids`` (little-endian, 32 bits each), ``doc_tokens``,
    and the piece's ``sequence_id`` and ``offset`` there.
    """
    tokens = stored(tokenize(documents, tokenizer_file, end_id))
    axes = [f"x{d}" for d in range(DIMENSIONS)]
    spread = tokens.agg(*[F.avg(c).alias(f"{c}_mean") for c in axes],
                        *[F.stddev(c).alias(f"{c}_sd") for c in axes]).first()
    centre = [(spread[f"{c}_mean"] or 0.0, spread[f"{c}_sd"] or 1.0) for c in axes]

    @F.pandas_udf("long")
    def curve_key(x0: pd.Series, x1: pd.Series, x2: pd.Series) -> pd.Series:
        cells = [np.clip((x.to_numpy() - mean) / sd * (1 << CURVE_BITS) / 6 + (1 << CURVE_BITS) / 2,
                         0, (1 << CURVE_BITS) - 1) for x, (mean, sd) in zip((x0, x1, x2), centre)]
        return pd.Series(hilbert_key(np.stack(cells, axis=1).astype(np.int64), CURVE_BITS))

    def make_packer():
        next_id = TaskContext.get().partitionId() << 40
        open_id, filled = -1, 0

        def packer(doc_id, n_tokens, packed):
            nonlocal next_id, open_id, filled
            ids = np.frombuffer(packed, dtype="<u2" if len(packed) == 2 * n_tokens else "<u4").astype("<u4")
            at = 0
            while n_tokens - at >= length:
                yield doc_id, at, length, ids[at:at + length].tobytes(), n_tokens, next_id, 0
                at, next_id = at + length, next_id + 1
            while at < n_tokens:
                if open_id < 0:
                    open_id, filled, next_id = next_id, 0, next_id + 1
                take = min(n_tokens - at, length - filled)
                yield doc_id, at, take, ids[at:at + take].tobytes(), n_tokens, open_id, filled
                at, filled = at + take, filled + take
                if filled == length:
                    open_id = -1
        return packer

    # The hash of the id splits copies, which share one place on the curve, over several tasks.
    keyed = (tokens.withColumn("curve_key", curve_key(*axes))
             .withColumn("tie", F.xxhash64("doc_id")).drop(*axes))
    ranged = keyed.repartitionByRange("curve_key", "tie").sortWithinPartitions("curve_key", "tie")
    return map_rows(ranged.select("doc_id", "n_tokens", "ids"), make_packer,
                    "doc_id long, start long, length long, ids binary, doc_tokens long, "
                    "sequence_id long, offset long")


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids, with a checksum for the ids of each piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
