"""The market report, the repair of late observations and the price alerts, by their own rules."""

import datetime as dt
import json
import shutil

from shelftrack.plans import market, repair, trends
from shelftrack.plans.marts import FACTS, stg_products
from shelftrack.schemas import RAW_COLUMNS, RAW_SCHEMA
from shelftrack.sources.search_pages import PAGE_COLUMNS
from shelftrack.streaming.alerts import PriceAlertStream


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def raw_rows(spark, *rows: dict):
    base = dict.fromkeys(RAW_COLUMNS) | {"_source_file": "a.csv", "_loaded_at": at(1)}
    return spark.createDataFrame([tuple((base | r)[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def test_market_report_counts_every_price_change_once(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/odd/raw_products.parquet")
    rows = market.market_report(spark, raw, scratch).collect()
    assert len({(r.category_slug, r.month) for r in rows}) == len(rows)
    assert sum(r.price_rises + r.price_cuts for r in rows) == trends.price_change_events(raw).count() > 0
    assert sum(r.outages for r in rows) == trends.stock_outage_intervals(raw).count() > 0
    months = {(r.product_id, r.scraped_at.year, r.scraped_at.month) for r in raw.collect()}
    assert sum(r.products for r in rows) == len(months)


def test_assortment_follows_each_crawl(spark):
    crawls = {1: (1, 2), 2: (2, 3), 3: (1, 3)}
    raw = raw_rows(spark, *[{"product_id": p, "category_slug": "tv", "scraped_at": at(day)}
                            for day, products in crawls.items() for p in products])
    got = {(r.scraped_at.day, r.product_id, r.change) for r in market.assortment_changes(raw.union(raw)).collect()}
    assert got == {(2, 3, "new"), (2, 1, "gone"), (3, 1, "returned"), (3, 2, "gone")}


def test_repair_adds_late_rows_and_changes_nothing_twice(spark, scratch):
    old = [{"product_id": 1, "scraped_at": at(2), "price_min": 5.0}, {"product_id": 2, "scraped_at": at(2)},
           {"product_id": 3, "scraped_at": at(2)}, {"product_id": 3, "scraped_at": at(2)}]
    late = [{"product_id": 1, "scraped_at": at(2), "price_min": 4.0, "_loaded_at": at(9)},
            {"product_id": 1, "scraped_at": at(1), "price_min": 6.0, "_loaded_at": at(9)}]
    for name, fact in FACTS.items():
        fact(stg_products(raw_rows(spark, *old))).write.parquet(f"{scratch}/marts/{name}")
    raw = raw_rows(spark, *old, *late)
    first = repair.repair_marts(spark, raw, f"{scratch}/marts", f"{scratch}/one")
    assert set(first) == set(FACTS)
    prices = {(r.product_id, r.scraped_at.day): (r.price_min, r.repair) for r in first["fct_price_snapshots"].collect()}
    assert prices == {(1, 2): (4, "changed"), (1, 1): (6, "added"), (2, 2): (None, "kept"), (3, 2): (None, "changed")}
    again = repair.repair_marts(spark, raw, f"{scratch}/marts", f"{scratch}/two")
    assert {r.repair for name in FACTS for r in again[name].select("repair").collect()} == {"kept"}
    mart = spark.read.parquet(f"{scratch}/marts/price_intelli").collect()
    assert {(r.product_id, r.scraped_at.day) for r in mart} == set(prices) and len(mart) == len(prices)


def test_repair_goes_on_after_a_broken_replacement(spark, scratch):
    """The price fact was being overwritten when the run stopped, so nothing is left of it."""
    raw = raw_rows(spark, {"product_id": 1, "scraped_at": at(2)}, {"product_id": 2, "scraped_at": at(1), "_loaded_at": at(9)})
    for name, fact in FACTS.items():
        fact(stg_products(raw.where("product_id = 1"))).write.parquet(f"{scratch}/marts/{name}")
    repair.repair_marts(spark, raw, f"{scratch}/marts", f"{scratch}/stage")
    shutil.rmtree(f"{scratch}/marts/fct_price_snapshots")
    again = repair.repair_marts(spark, raw, f"{scratch}/marts", f"{scratch}/stage")
    assert {(r.product_id, r.repair) for r in again["fct_price_snapshots"].collect()} == {(1, "kept"), (2, "kept")}
    assert spark.read.parquet(f"{scratch}/marts/fct_price_snapshots").count() == 2


def test_alerts_do_not_depend_on_order_or_repeats(spark, scratch):
    raw = raw_rows(spark, {"product_id": 1, "scraped_at": at(1), "price_min": 8.0},
                   {"product_id": 1, "scraped_at": at(2), "price_min": 10.0},
                   {"product_id": 2, "scraped_at": at(2), "price_min": 3.0})

    def page(number: int, *offers):
        items = [{"type": "product_views", "product_views": {"core": {"id": p}, "buybox_summary": {"prices": [price]}}}
                 for p, price in offers]
        body = json.dumps({"sections": {"products": {"results": items, "paging": {"next_is_after": "x"}}}})
        return "run", "d", "c", at(3), number, 200, body

    schema = ("run_id string, department_slug string, category_slug string, scraped_at timestamp, page_no int, "
              "http_status int, body string")
    assert [c.split()[0] for c in schema.split(", ")] == PAGE_COLUMNS
    waves = [[page(2, (1, 9.0), (2, 3.0), (4, 1.0))], [page(1, (1, 7.0)), page(2, (1, 9.0), (2, 3.0), (4, 1.0))]]
    seen = []
    for number, pages in enumerate(waves):
        spark.createDataFrame(pages, schema).write.parquet(f"{scratch}/landing/wave={number}")
        stream = PriceAlertStream(spark, raw, f"{scratch}/state")
        stream.run(f"{scratch}/landing/*", schema)
        seen.append([(r.product_id, r.old_price, r.new_price, r.lowest_before, r.is_record_low)
                     for r in stream.alerts().collect()])
    assert seen == [[(1, 10.0, 9.0, 8.0, False)], [(1, 10.0, 7.0, 8.0, True)]]
