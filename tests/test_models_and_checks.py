"""Built marts, incremental facts, the raw table's day report, data checks and crawl reports on small tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shelftrack.operators import quality
from shelftrack.operators.products import compact_listing_7, compact_listing_10, extended_attributes
from shelftrack.plans import catalog, extract, load, marts
from shelftrack.schemas import LEDGER_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, SNAPSHOT_COLUMNS

PAGES = ("run_id string, department_slug string, category_slug string, scraped_at timestamp, "
         "page_no int, http_status int, body string")


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def raw_rows(spark, *rows: dict):
    base = dict.fromkeys(RAW_COLUMNS) | {"_source_file": "a.csv", "_loaded_at": at(1)}
    return spark.createDataFrame([tuple((base | r)[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def page(run: str, number: int, items: list, cursor: str | None = None, slug: str = "tv"):
    """A made-up search response."""
    body = {"sections": {"breadcrumbs": {"results": [{"breadcrumb": {"filter_name": "Type", "display_value": "Home"}}]},
                         "products": {"paging": {"next_is_after": cursor}, "results": items}}}
    return run, "home", slug, at(1), number, 200, json.dumps(body)


def product(pid, slug="s", **view) -> dict:
    return {"type": "product_views", "product_views": {"core": {"id": pid, "title": f"T{pid}", "slug": slug}} | view}


@pytest.fixture()
def crawls(spark):
    return spark.createDataFrame([
        page("a", 1, [product(1, buybox_summary={"prices": [3.0, 5.0], "pretty_price": "R 3"}), {"type": "banner"},
                      product(None), product(None, slug="")], "x"),
        page("a", 2, [product(2, slug=""), product(1, slug="later")]),
        page("b", 1, [product(9)], "x", slug="radio"),
    ], PAGES)


def test_marts_are_built_appended_to_and_checked(spark, scratch):
    first = raw_rows(spark, {"product_id": 1, "scraped_at": at(2), "title": "old", "tsin": 1, "price_min": 5.0},
                     {"product_id": 2, "scraped_at": at(2), "title": "x", "tsin": 1})
    marts.build_marts(spark, first, scratch)
    later = first.union(raw_rows(spark, {"product_id": 1, "scraped_at": at(3), "title": "new", "tsin": 1, "price_min": 4.0},
                                 {"product_id": 3, "scraped_at": at(1), "title": "late", "tsin": 1}))
    for _ in range(2):  # the second build appends nothing
        models = marts.build_marts(spark, later, scratch)
        for name in marts.FACTS:
            got = sorted((r.product_id, r.scraped_at.day) for r in models[name].collect())
            assert got == [(1, 2), (1, 3), (2, 2)], name
    prices = {(r.product_id, r.scraped_at.day): (r.title, r.price_min) for r in models["price_intelli"].collect()}
    assert prices == {(1, 2): ("new", 5), (1, 3): ("new", 4), (2, 2): ("x", None)}
    assert models["dim_products"].where("product_id = 1").count() == 2 and models["quality_report"].count() == 63


def test_appends_read_the_mark_and_not_the_fact(spark, scratch, monkeypatch):
    raw = raw_rows(spark, *[{"product_id": i, "scraped_at": at(i)} for i in (1, 2, 3)])
    path = f"{scratch}/fact"
    early = marts.stg_products(raw.where("product_id < 3"))
    marts.fct_price_snapshots(early.where("product_id = 1")).write.parquet(path)  # written without a mark
    marts.append_fact(spark, early, "fct_price_snapshots", path)
    assert marts.latest_in_fact(spark, path) == int(at(2).timestamp() * 1e6)
    monkeypatch.setattr(type(spark), "read", property(lambda _: pytest.fail("the fact was read")))
    marts.append_fact(spark, marts.stg_products(raw), "fct_price_snapshots", path)
    monkeypatch.undo()
    assert sorted(r.product_id for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_gap_report_lists_rows_that_appends_leave_out(spark):
    raw = raw_rows(spark, {"product_id": 1, "scraped_at": at(5)}, {"product_id": 2, "scraped_at": at(5), "_loaded_at": at(9)},
                   {"product_id": 3, "scraped_at": at(6), "_loaded_at": at(9)})
    got = marts.incremental_gap_report(raw, "2026-03-08 00:00:00").collect()
    assert [(r.product_id, r.lag_hours) for r in got] == [(2, 96.0)]


def test_partitioned_write_reports_each_day_and_spares_other_tables(spark, scratch):
    raw = raw_rows(spark, *[{"product_id": p, "scraped_at": at(d, h)} for p, d, h in ((1, 1, 0), (1, 1, 5), (2, 1, 0), (1, 2, 0))])
    want = {(dt.date(2026, 3, 1), 3, 2), (dt.date(2026, 3, 2), 1, 1)}
    for rows in (raw, raw.where("product_id = 1 and day(scraped_at) = 2")):  # the second write replaces one day
        assert {tuple(r) for r in catalog.write_partitioned_raw(spark, rows, f"{scratch}/raw").collect()} == want
    raw.write.parquet(f"{scratch}/plain")
    assert {tuple(r) for r in catalog.write_partitioned_raw(spark, raw, f"{scratch}/plain").collect()} == want
    assert spark.read.parquet(f"{scratch}/plain").count() == 4


def test_checks_report_each_violation(spark):
    rows = spark.createDataFrame([(1, -1.0, 5.0, "yes"), (2, 0.0, 5.5, "no"), (3, None, None, None), (4, 100.5, 0.0, "maybe"),
                                  (5, 1.0, 1.0, "maybe")], "id int, pct double, rating double, flag string")
    found = quality.check_accepted_range(rows, {"pct": (0, 100), "rating": (None, 5)}, ["id"]).collect()
    assert {(r.column_name, r.id, r.value) for r in found} == {("pct", 1, -1.0), ("rating", 2, 5.5), ("pct", 4, 100.5)}
    found = quality.check_accepted_values(rows, {"flag": ["yes", "no"]}).collect()
    assert [tuple(r) for r in found] == [("flag", "maybe", 2)]
    found = quality.check_expression(rows, {"pct": F.col("pct") >= 0, "both": F.col("pct") > F.col("rating")}, ["id"]).collect()
    assert {(r.column_name, r.id) for r in found} == {("pct", 1), ("both", 1), ("both", 2), ("both", 5)}


@pytest.mark.parametrize("hours, status", [(25, "pass"), (26, "pass"), (27, "warn"), (50, "warn"), (51, "error")])
def test_freshness_by_age(spark, hours, status):
    raw = raw_rows(spark, {"product_id": 1, "scraped_at": at(1)}, {"product_id": 1, "scraped_at": at(2)})
    now = (at(2) + dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
    got = quality.check_source_freshness(raw, now).first()
    assert (got.age_hours, got.status) == (hours, status)


def test_older_listings(spark, crawls):
    url = "https://shop.example.com/"
    ten = {(r.run_id, r.product_id): (r.price_min, r.price_max, r.pretty_price, r.product_url)
           for r in compact_listing_10(crawls).collect()}
    assert ten == {("a", 1): (3, 5, "R 3", f"{url}s/PLID1"), ("a", 2): (None, None, None, None),
                   ("b", 9): (None, None, None, f"{url}s/PLID9")}
    seven = [(r.run_id, r.product_id, r.title, r.product_url) for r in compact_listing_7(crawls).collect()]
    assert sorted(seven, key=str) == sorted([
        ("a", 1, "T1", f"{url}s/PLID1"), ("a", None, None, None), ("a", 2, "T2", None), ("b", 9, "T9", f"{url}s/PLID9")],
        key=str)


def test_extended_attributes(spark):
    full = product(1, badges={"entries": [{"id": 7}, {"id": 8}]}, gallery={"images": ["i", "j"]},
                   stock_availability_summary={"distribution_centres": [{}, {}], "estimated_delivery": "soon"})
    bare = product(2, badges=None, gallery={"images": []}, stock_availability_summary={"estimated_delivery": None})
    pages = spark.createDataFrame([page("a", 1, [full, {"type": "banner"}, bare])], PAGES)
    got = {r.pos: r for r in extended_attributes(pages).collect()}
    assert json.loads(got[0].first_badge) == {"id": 7} and tuple(got[0])[4:] == (["i", "j"], 2, 2, "soon")
    assert set(got) == {0, 2} and tuple(got[2])[3:] == (None, [], 0, 0, None)


def test_crawl_reports(spark, crawls):
    manifest = spark.createDataFrame([("TV ", "home", "tv"), ("Tele", "home", "tv"), (None, "home", "radio"), ("X", "home", "x")],
                                     "name string, department_slug string, category_slug string")
    context = {r.run_id: (r.department_name, r.manifest_name, r.in_manifest)
               for r in extract.attach_run_context(crawls, manifest).collect()}
    assert context == {"a": ("Home", "TV ", True), "b": ("Home", "radio", True)}
    assert not extract.attach_run_context(crawls, manifest.limit(0)).first().in_manifest
    summary = extract.crawl_summary(crawls)
    assert {r.run_id: (r.pages_accepted, r.stop_reason, r.rows, r.complete) for r in summary.collect()} == {
        "a": (2, "no_cursor", 2, True), "b": (1, "missing_page", 1, False)}
    assert tuple(extract.crawl_totals(summary).first()) == (2, 1, 1, 3, False)
    by_category = {r.category_slug: (r.runs, r.complete_runs, r.rows)
                   for r in extract.crawl_summary_by_category(manifest, summary).collect()}
    assert by_category == {"tv": (1, 1, 2), "radio": (1, 0, 1), "x": (0, 0, 0)}


def test_dry_run_and_totals_of_a_load(spark):
    header = ",".join(SNAPSHOT_COLUMNS)
    record = "1" + "," * (len(SNAPSHOT_COLUMNS) - 1) + "2026-03-01T00:00:00+00:00"
    lines = spark.createDataFrame([("a.csv", 1, header), ("a.csv", 2, record), ("a.csv", 3, "x" + record[1:]),
                                   ("b.csv", 1, "title"), ("b.csv", 2, "t"), ("c.csv", 1, header), ("c.csv", 2, record)],
                                  "file_name string, line_no int, line string")
    ledger = spark.createDataFrame([("c.csv", "warehouse", "merged", 1, 0, at(1), None)], LEDGER_SCHEMA)
    dry = {r.file_name: (r.rows, r.schema_valid, r.already_merged) for r in load.load_dry_run(lines, ledger).collect()}
    assert dry == {"a.csv": (2, True, False), "b.csv": (1, False, False), "c.csv": (1, True, True)}
    totals = load.run_totals(load.LoadPlan(lines, ledger).metrics()).first().asDict()
    assert totals == {"files_processed": 3, "files_failed": 1, "files_skipped": 1, "rows_processed": 4, "rows_inserted": 1,
                      "rows_skipped": 1, "rows_failed": 2, "exit_ok": False}
