"""Page chains, product flattening and the extract-to-load round trip on built pages."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import pathlib

from shelftrack.operators.page_chain import accept_page_chain, breadcrumb_names
from shelftrack.operators.products import first_seen_items, flatten_products
from shelftrack.sources.search_pages import scan_search_pages

PAGES = ("run_id string, department_slug string, category_slug string, scraped_at timestamp, "
         "page_no int, http_status int, body string")
T0 = dt.datetime(2026, 4, 1, 8, 30, tzinfo=dt.timezone.utc)


def _product(pid, title="Phone", prices=(10.0, 12.0), listing=15.0, item_type="product_views"):
    return {"type": item_type, "product_views": {
        "core": {"id": pid, "title": title, "brand": "Acme", "slug": f"item-{pid}"},
        "buybox_summary": {"tsin": 900 + (pid or 0), "product_id": 7, "prices": list(prices),
                           "listing_price": listing, "pretty_price": f"R {prices[0]:.0f}",
                           "is_preorder": False},
        "stock_availability_summary": {"is_in_stock": True, "status": "In stock"},
        "review_summary": {"star_rating": 4.5, "review_count": 3, "distribution": {
            "num_1_star_ratings": 0, "num_2_star_ratings": 0, "num_3_star_ratings": 1,
            "num_4_star_ratings": 1, "num_5_star_ratings": 1}}}}


def _body(items, cursor, crumbs=(("Type", "Phones"), ("Category", "Smart Phones"))):
    paging = {} if cursor is None else {"next_is_after": cursor}
    return json.dumps({"sections": {
        "breadcrumbs": {"results": [{"breadcrumb": {"filter_name": f, "display_value": v}}
                                    for f, v in crumbs]},
        "products": {"paging": paging, "results": items}}})


def _page(run, page_no, body, status=200):
    return (run, "phones", "smartphones-1", T0, page_no, status, body)


def _pages():
    return [
        # r_ok: three pages, the last without a cursor; page 2 archived twice identically
        _page("r_ok", 1, _body([_product(1), _product(2, item_type="sponsored"), _product(None)],
                               "c1")),
        _page("r_ok", 2, _body([_product(3), _product(1, title="Repeat")], "c2")),
        _page("r_ok", 2, _body([_product(3), _product(1, title="Repeat")], "c2")),
        _page("r_ok", 3, _body([_product(4)], "")),
        # r_repeat: page 3 repeats page 1's cursor
        _page("r_repeat", 1, _body([_product(10)], "x")),
        _page("r_repeat", 2, _body([_product(11)], "y")),
        _page("r_repeat", 3, _body([_product(12)], "x")),
        _page("r_repeat", 4, _body([_product(13)], "z")),
        # r_bad: page 2 is truncated JSON, page 3 is never reached
        _page("r_bad", 1, _body([_product(20)], "a")),
        _page("r_bad", 2, '{"sections": {"products": '),
        _page("r_bad", 3, _body([_product(22)], "b")),
        # r_http: page 1 is an error page
        _page("r_http", 1, "<html>busy</html>", status=503),
        # r_gap: page 2 is missing
        _page("r_gap", 1, _body([_product(30)], "a")),
        _page("r_gap", 3, _body([_product(32)], "b")),
        # r_cap: runs on past the page cap of 3
        *[_page("r_cap", i, _body([_product(40 + i)], f"k{i}")) for i in range(1, 6)],
    ]


def test_page_labels(spark):
    df = spark.createDataFrame(_pages(), PAGES)
    got = {(r.run_id, r.page_no): r.page_status for r in scan_search_pages(df).collect()}
    assert got[("r_bad", 2)] == "invalid_json"
    assert got[("r_http", 1)] == "http_error"
    assert got[("r_ok", 1)] == "ok"


def test_a_page_is_exactly_one_json_document(spark):
    good = _body([_product(1)], "c")
    bodies = [good, f" {good}\n", good[:-1] + ', "a": 1, "a": 2}', f"{good} x", f"{good}] x", f"{good}, 1",
              f'{good},"end of page"', f"{good}{good}", "", "null", None]
    df = spark.createDataFrame([_page("r", i, b) for i, b in enumerate(bodies)], PAGES)
    status = {r.page_no: r.page_status for r in scan_search_pages(df).collect()}
    assert [status[i] for i in range(len(bodies))] == ["ok"] * 3 + ["invalid_json"] * 6 + [
        "bad_shape", "invalid_json"]


def test_chain_stop_reasons(spark):
    df = spark.createDataFrame(_pages(), PAGES)
    got = {r.run_id: (r.pages_accepted, r.stop_reason, r.stop_page)
           for r in accept_page_chain(df, max_pages=3).collect()}
    assert got == {
        "r_ok": (3, "no_cursor", 3),
        "r_repeat": (3, "repeated_cursor", 3),
        "r_bad": (1, "bad_page", 2),
        "r_http": (0, "bad_page", 1),
        "r_gap": (1, "missing_page", 2),
        "r_cap": (3, "page_cap", 3),
    }
    names = {r.run_id: (r.department_name, r.category_name)
             for r in breadcrumb_names(df, max_pages=3).collect()}
    assert names["r_ok"] == ("Phones", "Smart Phones")
    assert names["r_http"] == (None, None)


def test_flatten_and_first_seen(spark):
    df = spark.createDataFrame([p for p in _pages() if p[0] == "r_ok"], PAGES)
    flat = flatten_products(df).collect()
    assert sorted((r.page_no, r.pos) for r in flat) == [(1, 0), (1, 2), (2, 0), (2, 1), (3, 0)]
    first = {r.product_id: r for r in first_seen_items(df).collect()}
    assert sorted(first) == [1, 3, 4]
    one = first[1]
    assert (one.title, one.page_no, one.price_min, one.price_max, one.is_multi_offer) == (
        "Phone", 1, 10.0, 12.0, True)
    assert one.discount_pct == round((1 - 10.0 / 15.0) * 100, 1)
    assert one.category_name == "Smart Phones" and one.department_slug == "phones"
