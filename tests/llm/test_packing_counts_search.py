"""Packing, token counts and vector search against plain versions."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from shelftrack.llm import curve_packing, token_counts, vector_search
from shelftrack.tables import read_table

TEXTS = ["The cat sat on the mat.\nIt  purred, didn't it?", "", None, " lead  and trail \n\n x\u00a0y  ", "été déjà vu " * 900,
         "a <|endoftext|> b", "\t\ttabs\t and\r\nlines", "same words here", "same words here", "日本語 テキスト ok", "x" * 5000]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = curve_packing.hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_id_once(spark, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = curve_packing.pack_documents(docs, file, length=64).collect()
    plain = Tokenizer.from_file(file)
    sequences = {}
    for k, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        at = 0
        for r in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start):
            piece = np.array(ids[r.start:r.start + r.length], "<u4")
            assert (r.start, r.doc_tokens, bytes(r.ids)) == (at, len(ids), piece.tobytes())
            at += r.length
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(sum(n for _, n in p) < 64 for p in sequences.values()) <= 8  # one per range at most


def test_packed_sequences_have_the_checksum_of_their_ids(spark, data_root):
    found = curve_packing.run_packed_sequences(spark, f"{data_root}/sf0.001").where("doc_id is not null")
    texts = {r.doc_id: r.text for r in read_table(spark, f"{data_root}/sf0.001", "documents").collect()}
    plain = Tokenizer.from_file(curve_packing.default_tokenizer_file())
    for r in found.limit(50).collect():
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())


def test_packing_an_empty_table(spark, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, curve_key string")
    assert curve_packing.pack_documents(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).count() == 0


def test_token_counts_match_the_unigram_tokenizer():
    rng = np.random.default_rng(3)
    vocabulary = {"▁": -2.0, "a": -3.0, "b": -3.0, "ab": -6.0, "ba": -5.0, "▁a": -5.0, "aba": -8.0, "bab": -9.0,
                  "c": -4.0, "▁ab": -8.0, "cc": -8.0, "abc": -10.0}
    plain = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.items()], unk_id=0))
    lowest = min(vocabulary.values())
    counter = token_counts.PieceCounter(vocabulary)
    assert counter._unknown == lowest - 10
    for _ in range(3000):
        word = "".join(rng.choice(list("abcxé"), size=rng.integers(1, 12)))
        assert counter["▁" + word] == len(plain.encode("▁" + word).ids), word


def test_token_counts_of_odd_texts(spark, tokenizer_dir):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "one two"), (None, "one")], "doc_id long, text string")
    found = token_counts.count_tokens(docs, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).collect()
    assert [(r.doc_id, r.n_words) for r in found] == [(1, 0), (2, 0), (3, 2), (None, 1)]
    assert found[0].n_tokens == 0 and found[2].n_tokens >= 2


def test_token_counts_include_white_space_and_bytes(spark, tokenizer_dir):
    texts = {"a b": 2, "a\nb": 3, "a\tb": 3, "a  b": 3, "a\n\nb": 4, "\u9f98\u9750\u9f49": 10}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = token_counts.count_tokens(docs, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).collect()
    assert {list(texts)[r.doc_id]: r.n_tokens for r in found} == texts


def test_vector_search_matches_all_products(spark):
    rng = np.random.default_rng(5)
    points = np.round(rng.normal(size=(700, 6)), 1)
    points[100:160] = points[7]  # ties
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    rows += [(700, None), (701, [None] * 6), (702, [float("nan")] * 6), (703, [float("inf")] * 6), (None, [1.0] * 6)]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), shard_points=150, query_block=5)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    whole = np.floor(points.astype(np.float32).astype(float) * 256).astype(int)
    expected = {}
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        best = sorted((-s, k) for k, s in enumerate(scores) if k != q)[:5]
        expected |= {(q, n + 1): (k, -s) for n, (s, k) in enumerate(best)}
    assert got == expected


def test_vector_search_with_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in vector_search.top_inner_products(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 2)]
    empty = vectors.where("false")
    assert vector_search.top_inner_products(empty, empty).count() == 0
