"""Whitening against NumPy, piece encoding against its library, and texts rearranged and restored."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shelftrack.llm.fill_in_middle import TokenLanes, fill_in_middle, restored_text, run_fill_in_middle, token_ends
from shelftrack.llm.piece_encoding import PieceEncoder, encode_texts
from shelftrack.llm.whitening import (characteristic_polynomial, components, exact_sums, identity_error, integer_rows,
                                      largest_roots, whiten)

ODD_TEXTS = [None, "", " ", "\n", "  a \t b\r\n", "é漢字🙂\u0000", "▁<0x0A></s>", "x" * 5000, "1" * 300, "<P> mark",
             "a<b <S", "one two", "one two"]


def _whitened(spark, vectors, k=8):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, n string")
    return whiten(integer_rows(table), k)


def test_whitened_vectors_match_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))
    vectors = [*vectors, vectors[0], None, [float("nan")] * 6, [None] * 6, [float("inf")] * 6, []]
    out = _whitened(spark, vectors, 4)
    got = out.orderBy("vec_id").collect()
    x = np.floor(1024 * np.array(vectors[:201]).astype(np.float32).astype(float)).astype(np.int64)
    assert [r.vec_id for r in got] == list(range(201)) and {r.n for r in got} == {201}
    assert [int(r.deviation) for r in got] == ((201 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(want), atol=1e-9)
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum())
    assert identity_error(out, 4) < 1e-9


@pytest.mark.parametrize("vectors, n_components", [([], 0), ([None], 0), ([[1, 2]] * 3, 0), ([[1, 2, 3], [2, 4, 6]], 1),
                                                   ([[1, 0, 0], [0, 1, 0], [0, 0, 1]], 2)])
def test_components_without_variance_are_left_out(spark, vectors, n_components):
    out = _whitened(spark, vectors)
    got = out.collect()
    assert len(got) == sum(v is not None for v in vectors)
    assert all(len(r.whitened) == len(r.explained) == n_components for r in got)
    assert not got or identity_error(out, n_components) < 1e-9


def test_polynomial_roots_and_components_are_exact(spark):
    matrix = np.diag(np.array([5, 5, 3, 0], object))
    assert characteristic_polynomial(spark, matrix) == [0, -75, 55, -13, 1]
    assert largest_roots([0, -75, 55, -13, 1], 4, 13) == [5, 5, 3, 0]
    values, directions = components(spark, matrix, 4)
    assert values.tolist() == [5, 5, 3] and np.allclose(directions @ directions.T, np.eye(3))
    large = np.array([[2 ** 70, 2 ** 69], [2 ** 69, 2 ** 70]], object)
    assert characteristic_polynomial(spark, large) == [3 * 2 ** 138, -2 ** 71, 1]


def test_sums_of_large_entries_are_exact(spark):
    rows = spark.createDataFrame([(1, [2 ** 40, 3]), (2, [2 ** 40 + 1, -5])], "vec_id long, vector array<long>")
    n, sums, products = exact_sums(rows)
    assert (n, sums) == (2, [2 ** 41 + 1, -2])
    assert products.tolist() == [[2 ** 80 + (2 ** 40 + 1) ** 2, -2 * 2 ** 40 - 5], [-2 * 2 ** 40 - 5, 34]]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_those_of_the_library(model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoder = PieceEncoder(model, max_entries=200)  # forgets often
    rng = random.Random(4)
    pieces = [model.id_to_piece(i) for i in range(300, 32_000)]
    texts = [t for t in ODD_TEXTS if t]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 8))) for _ in range(2000)]
    texts += ["".join(rng.choices("eationsrh  \n\té.,0 ▁漢", k=rng.randint(1, 40))) for _ in range(2000)]
    for text in texts:
        assert encoder.encode(model.normalize(text)).tolist() == model.encode(text), text


def test_encoded_rows_decode_to_their_texts(spark, model_file):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", 1)],
                                 "doc_id long, text string, ids int")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    got = {r.doc_id: r for r in encode_texts(docs, model_file).collect()}
    for i, text in [*enumerate(ODD_TEXTS), (None, "no id")]:
        assert got[i].ids == model.encode(text or "") and got[i].decoded == model.decode(got[i].ids)
    assert encode_texts(docs.limit(0), model_file).count() == 0


def test_every_cut_is_found_by_its_rank():
    rng = random.Random(7)
    for _ in range(200):
        text = "".join(rng.choices("abC 1é🙂\n_", k=rng.randint(0, 60)))
        tokens = re.findall(r"(?s)[A-Za-z]+|[^A-Za-z]", text)
        ends = [len("".join(tokens[:i])) for i in range(len(tokens) + 1)]
        lanes = TokenLanes(token_ends(text))
        assert lanes.n_tokens == len(tokens)
        assert [lanes.place(rank) for rank in range(len(ends))] == ends


def _by_hand(doc_id, text):
    tokens = re.findall(r"(?s)[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h[2] % 100 >= 90:
        return len(tokens), "plain", text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_follow_the_rule_and_are_restored(spark):
    rng = random.Random(9)
    texts = ODD_TEXTS + ["".join(rng.choices("ab <>PSM é", k=rng.randint(1, 50))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")],
                                 "doc_id long, text string, form string")
    out = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    got = {r.doc_id: r for r in out.collect()}
    for i, text in enumerate(texts):
        assert (got[i].n, got[i].form, got[i].output) == _by_hand(i, text or ""), text
        assert got[i].restored == (text or "")
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"} and got[None].restored == "no id"
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_all_documents_are_restored(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("want"))
    got = run_fill_in_middle(spark, f"{data_root}/sf0.001")
    assert got.join(docs, "doc_id").where("restored_sha256 = want").count() == docs.count()
