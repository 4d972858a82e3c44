"""Trends, nested profiles, NULL keys and repeated or broken-off writes on small tables."""

import statistics
from collections import defaultdict
from datetime import datetime

import pytest

from pyspark.sql import functions as F
from shelftrack.operators.profile import payload_key_profile, payload_key_search
from shelftrack.plans import catalog, trends
from shelftrack.plans.marts import dim_products
from shelftrack.streaming.pages import PageFlattenStream


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/raw_products.parquet").cache()


def observed(raw, value, better):
    """The value of each product and time, from the row loaded last."""
    best = {}
    for r in raw.select("product_id", "scraped_at", "_loaded_at", "_source_file", value).collect():
        rank = (r["_loaded_at"], r["_source_file"], better(r[value]))
        key = r.product_id, r.scraped_at
        if key not in best or rank > best[key][0]:
            best[key] = rank, r[value]
    products = defaultdict(list)
    for (product, at), (_, v) in sorted(best.items(), key=lambda x: x[0]):
        if v is not None:
            products[product].append((at, v))
    return products


def test_price_changes_match_brute_force(raw):
    expected = set()
    for product, seen in observed(raw, "price_min", lambda v: (v is not None, -(v or 0))).items():
        for (before, old), (at, new) in zip(seen, seen[1:]):
            if old != new:
                expected.add((product, at, before, round(old, 4), round(new, 4)))
    rows = trends.price_change_events(raw).collect()
    assert {(r.product_id, r.scraped_at, r.previous_scraped_at, round(float(r.old_price), 4),
             round(float(r.new_price), 4)) for r in rows} == expected
    assert len(rows) == len(expected) > 0


def test_outages_match_brute_force(raw):
    expected = set()
    for product, seen in observed(raw, "in_stock", lambda v: -1 if v is None else int(v)).items():
        since = None
        for at, stocked in seen:
            if not stocked and since is None:
                since = at
            elif stocked and since is not None:
                expected.add((product, since, at))
                since = None
        if since is not None:
            expected.add((product, since, None))
    rows = trends.stock_outage_intervals(raw).collect()
    assert {(r.product_id, r.out_since, r.back_at) for r in rows} == expected
    assert len(rows) == len(expected) > 0


def test_category_index_matches_brute_force(raw):
    best = {}
    for r in raw.collect():
        key = r.category_slug, r.scraped_at.date(), r.product_id
        rank = (r.scraped_at, r["_loaded_at"], r["_source_file"], r.price_min is not None, -(r.price_min or 0))
        if key not in best or rank > best[key][0]:
            best[key] = rank, r.price_min
    groups = defaultdict(list)
    for (category, day, _), (_, price) in best.items():
        if price is not None:
            groups[category, day].append(price)
    rows = trends.category_price_index(raw.union(raw)).collect()
    assert len(rows) == len(groups)
    for r in rows:
        prices = groups[r.category_slug, r.scrape_date]
        assert r.products == len(prices)
        assert r.median_price == pytest.approx(statistics.median(prices))
        assert r.mean_price == pytest.approx(statistics.mean(prices))


def test_profile_reaches_what_one_page_has_as_text(spark):
    pages = spark.createDataFrame([('{"a":{"b":{"page":[1,"}"]}}}',), ('{"a":"none {{{{"}',)], "body string")
    paths = {(r.path, r.kind) for r in payload_key_profile(pages).collect()}
    assert {("a.b", "object"), ("a.b.page", "array"), ("a.b.page[]", "number"), ("a", "string")} <= paths
    assert ("page", "root.a.b.page") in {(r.keyword, r.path) for r in payload_key_search(pages).collect()}


def test_profile_counts_values_and_pages_at_any_depth(spark):
    deep = '{"next":' * 500 + "[true, null, [1.5, 2]]" + "}" * 500
    pages = spark.createDataFrame([(deep,), (deep,), ('{"a": [], "A": [{"Page": "x"}, 1]}',), ("{",), (None,)], "body string")
    got = {(r.path, r.kind): (r.n_values, r.n_pages, r.max_length) for r in payload_key_profile(pages).collect()}
    path = ".".join(["next"] * 500)
    assert got[path, "array"] == (2, 2, 3) and got[f"{path}[][]", "number"] == (4, 2, None)
    assert {k: v for k, v in got.items() if "next" not in k[0]} == {
        ("", "object"): (3, 3, None), ("a", "array"): (1, 1, 0), ("A", "array"): (1, 1, 2), ("A[]", "object"): (1, 1, None),
        ("A[].Page", "string"): (1, 1, None), ("A[]", "number"): (1, 1, None)}
    found = payload_key_search(pages, ["page", "PREVIOUS"]).collect()
    assert [(r.keyword, r.path, r.n_pages) for r in found] == [("page", "root.A[0].Page", 1)]


def test_dimension_keeps_products_without_category(raw):
    keys = ["product_id", "category_slug"]
    missing = raw.where("category_slug is null").select("product_id").distinct().count()
    found = dim_products(raw, keys).where("category_slug is null").select("product_id").distinct().count()
    assert found == missing > 0


def test_export_keeps_empty_text_and_null_apart(spark, scratch):
    table = spark.createDataFrame([(1, ""), (2, None), (3, "x")], "k int, v string")
    catalog.export_table_csv(spark, table, f"{scratch}/csv")
    back = {r.k: r.v for r in catalog.read_exported_csv(spark, f"{scratch}/csv").collect()}
    assert back == {"1": "", "2": None, "3": "x"}


def test_repeated_page_batches_change_nothing(spark, data_root, scratch):
    pages = spark.read.parquet(f"{data_root}/sf0.001/search_pages.parquet")
    stream = PageFlattenStream(spark, scratch)
    stream.process_batch(pages, 0)
    once = stream.snapshots().count()
    stream.process_batch(pages, 0)
    assert stream.snapshots().count() == once > 0
    stream.flush()
    flushed = stream.snapshots().count()
    stream.flush()
    assert stream.snapshots().count() == flushed >= once


def test_a_differing_copy_of_a_page_withdraws_its_run(spark, data_root, scratch):
    pages = spark.read.parquet(f"{data_root}/sf0.001/search_pages.parquet")
    stream = PageFlattenStream(spark, scratch)
    stream.process_batch(pages, 0)
    run = stream.snapshots().first().run_id
    others = stream.snapshots().where(F.col("run_id") != run).count()
    stream.process_batch(pages.where((F.col("run_id") == run) & (F.col("page_no") == 1)).limit(1).withColumn(
        "body", F.lit("{}")), 1)
    assert stream.snapshots().where(F.col("run_id") == run).count() == 0
    assert stream.snapshots().count() == others > 0


def test_export_counts_the_rows_that_it_writes(spark, raw, scratch):
    assert catalog.export_table_csv(spark, raw, f"{scratch}/csv").first().row_count == raw.count()
    assert catalog.export_table_csv(spark, raw.limit(0), f"{scratch}/none").first().row_count == 0


def test_waiting_page_files_are_taken_together(spark, scratch):
    pages = spark.createDataFrame(
        [(f"run-{k}", "d", "c", datetime(2026, 1, 1 + k), 1, 200, "{}") for k in range(3)],
        "run_id string, department_slug string, category_slug string, scraped_at timestamp, page_no int, "
        "http_status int, body string")
    pages.repartition(3, "run_id").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/landing")
    stream = PageFlattenStream(spark, f"{scratch}/state")
    stream.run(f"{scratch}/landing", pages.schema)
    assert spark.read.parquet(stream.stored_pages).select("batch", "run_id").distinct().groupBy("batch").count().collect() \
        == [(0, 3)]
