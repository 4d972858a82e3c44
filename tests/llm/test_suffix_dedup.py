"""Suffix arrays and repeated strings against brute force."""

import time
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from shelftrack.llm import suffix_dedup
from shelftrack.llm.stored import stored
from shelftrack.session import checkpoint_root


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(8)
    for letters in (1, 2, 4, 200):
        for n in (1, 2, 9, 300):
            text = np.append(rng.integers(1, letters + 1, n), 0)
            expected = sorted(range(n + 1), key=lambda k: text[k:].tolist())
            assert suffix_dedup.suffix_array(text).tolist() == expected


def without_repeats(texts):
    """By document id (three times the place in ``texts``): what is left, and the numbers of bytes, removed bytes and spans."""
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        runs = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if len(data) else 0
        rest = bytes(b for b, g in zip(data, gone) if not g)
        expected[k * 3] = (rest, len(data), int(gone.sum()), runs)
    return expected


def test_repeated_strings_match_brute_force(spark):
    rng = np.random.default_rng(9)

    def noise(n):
        return "".join(rng.choice(list("abcdefgh é"), n))
    shared, other = noise(260), noise(130)
    texts = [None, "", "short", noise(300), shared, noise(50) + shared + noise(50), shared[20:200] + other, "ab" * 200,
             noise(40) + "ab" * 70 + noise(9), shared[:99] + "Z" + shared[99:], "x" * 117, other + other, noise(99)]
    texts += [texts[5]] * 4 + [other[5:110] + shared[100:230]]
    docs = spark.createDataFrame([(k * 3, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, region string")
    found = suffix_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == without_repeats(texts)


def test_passage_shared_by_many_texts_is_split_over_shards(spark):
    rng = np.random.default_rng(10)

    def noise(n):
        return "".join(rng.choice(list("abcdefgh"), n))
    shared = noise(300)
    texts = [noise(80) + shared + noise(80) for _ in range(120)] + [noise(90) + "ab" * 80 + noise(5)] * 2
    docs = spark.createDataFrame([(k * 3, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = suffix_dedup.remove_repeats(docs, shard_bytes=4000).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == without_repeats(texts)

    rows = docs.withColumn("text_id", F.col("doc_id"))
    regions = suffix_dedup._regions(rows, suffix_dedup._repeated_map(rows, 100), 100)

    def largest(regions):
        sizes = regions.select("print", "region").distinct().groupBy("print").agg(F.sum(F.length("region")).alias("n"))
        return sizes.agg(F.max("n")).first()[0]
    assert largest(regions) > 4000 >= largest(suffix_dedup._split_common(regions, 100, 4000))


def test_only_first_copies_are_cut_into_regions(spark, monkeypatch):
    rng = np.random.default_rng(12)
    texts = ["".join(rng.choice(list("abcdefgh"), 300)) for _ in range(3)]
    texts = [texts[0], "short", texts[1], texts[0], "short", texts[0], texts[2][:150] + texts[1][:150]]
    docs = spark.createDataFrame([(k * 3, t) for k, t in enumerate(texts)], "doc_id long, text string")
    cut, regions = [], suffix_dedup._regions

    def noted(documents, *others):
        cut.extend(r.doc_id for r in documents.select("doc_id").collect())
        return regions(documents, *others)
    monkeypatch.setattr(suffix_dedup, "_regions", noted)
    found = suffix_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == without_repeats(texts)
    assert sorted(cut) == [0, 3, 6, 12, 18]


def test_regions_without_a_partner_send_no_text(spark):
    rng = np.random.default_rng(13)
    rows = spark.createDataFrame([(k, k, "".join(rng.choice(list("abcdefgh"), 300))) for k in range(4)]
                                 + [(4, 4, "x" * 117)], "doc_id long, text_id long, text string")
    everything = np.full_like(suffix_dedup._repeated_map(rows, 100), 255)
    regions = suffix_dedup._regions(rows, everything, 100).drop("region")
    assert regions.select("doc_id").distinct().count() == 5
    assert [r.doc_id for r in suffix_dedup._different_regions(regions, rows).collect()] == [4]


def test_removing_repeats_keeps_no_finished_steps(spark):
    rng = np.random.default_rng(11)
    shared = "".join(rng.choice(list("abcdefgh"), 300))
    docs = spark.createDataFrame([(k, f"{k} {shared}") for k in range(30)], "doc_id long, text string")
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(folder.glob("stored-*"))
    found = suffix_dedup.remove_repeats(docs)
    left = set(folder.glob("stored-*")) - before
    assert [spark.read.parquet(str(path)).columns for path in left] == [["doc_id", "text_id", "spans"]]
    assert found.where("n_removed > 0").count() == 29


def test_stored_results_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        return {files.apply(k).getName() for k in range(files.size()) if files.apply(k).getName().startswith("shuffle_")}
    before = shuffle_files()
    assert stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()).count() == 7
    for _ in range(50):  # they are deleted in the background
        left = {f for f in shuffle_files() - before if f.endswith(".data")}
        if len(left) <= 1:  # the count's own
            break
        time.sleep(0.1)
    assert len(left) <= 1
