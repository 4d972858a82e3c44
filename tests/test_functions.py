"""Column functions checked against plain-Python versions of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import random

from pyspark.sql import functions as F

from shelftrack.functions.csv import csv_cells
from shelftrack.functions.keys import SURROGATE_NULL, surrogate_key, utc_date, utc_timestamp_text
from shelftrack.functions.prices import (
    cents_to_dollars,
    discount_pct,
    multi_offer_flag,
    price_max,
    price_min,
)
from shelftrack.functions.text import product_url, run_output_name


def _python_cells(record: str) -> list[str]:
    return next(csv.reader(io.StringIO(record, newline="")))


def test_csv_cells_match_python_csv(spark):
    records = [
        'a,b,c',
        '1,"Phone, 128GB","say ""hi""",,x',
        '"line one\nline two",2',
        ',,',
        '"",""',
        '"  padded  ", trailing ',
        '"ends with quote """,7',
        'single',
        'a"b,c"d',
        ',lead',
        'x,"",',
    ]
    rng = random.Random(11)
    alphabet = ['a', 'Z', '7', ' ', ',', '"', '\n', '\u00e9']
    for _ in range(300):
        row = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
               for _ in range(rng.randint(1, 8))]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        records.append(buffer.getvalue())
    got = spark.createDataFrame([(r,) for r in records], "r string") \
        .select("r", csv_cells(F.col("r")).alias("cells")).collect()
    for row in got:
        assert row.cells == _python_cells(row.r), row.r


def test_price_range_and_offers(spark):
    df = spark.createDataFrame(
        [([3.0, 1.5, 2.0],), ([5.0],), ([],), (None,), ([4.0, 4.0],)], "p array<double>")
    got = df.select(price_min(F.col("p")).alias("lo"), price_max(F.col("p")).alias("hi"),
                    multi_offer_flag(F.col("p")).alias("multi")).collect()
    assert [(r.lo, r.hi, r.multi) for r in got] == [
        (1.5, 3.0, True), (5.0, 5.0, False), (None, None, False), (None, None, False),
        (4.0, 4.0, True)]


def test_discount_rounds_like_python(spark):
    rng = random.Random(7)
    pairs = [(float(rng.randint(1, 5000)), float(rng.randint(1, 6000))) for _ in range(400)]
    pairs += [(1.0, 8.0), (3.0, 16.0), (999.0, 1000.0), (50.0, 0.0), (0.0, 10.0),
              (None, 10.0), (12.0, None), (120.0, 100.0)]
    got = spark.createDataFrame(pairs, "low double, listing double").select(
        "low", "listing", discount_pct(F.col("low"), F.col("listing")).alias("d")).collect()
    for r in got:
        if r.listing is None or r.listing <= 0 or r.low is None or r.low == 0:
            want = None
        else:
            want = round((1 - r.low / r.listing) * 100, 1)
        assert r.d == want, (r.low, r.listing)


def test_cents_to_dollars_is_exact(spark):
    got = spark.createDataFrame([(12345,), (5,), (-199,), (None,), (10**15,)], "c bigint") \
        .select(cents_to_dollars(F.col("c")).alias("d")).collect()
    assert [None if r.d is None else str(r.d) for r in got] == [
        "123.45", "0.05", "-1.99", None, "10000000000000.00"]


def test_product_url_guards(spark):
    rows = [("phone-x", 12), ("", 12), (None, 12), ("phone-x", 0), ("phone-x", None)]
    got = spark.createDataFrame(rows, "slug string, id bigint").select(
        product_url(F.col("slug"), F.col("id"), "https://shop.test").alias("u")).collect()
    assert [r.u for r in got] == ["https://shop.test/phone-x/PLID12", None, None, None, None]


def test_run_output_name(spark):
    ts = dt.datetime(2026, 3, 4, 5, 6, 7, 123456, tzinfo=dt.timezone.utc)
    rows = [("Men's Shoes & Boots ", "shoes-1", ts), (None, "cell-phones-48213", ts),
            ("", "tablets-9", ts), ("--TV--", "tv-2", ts)]
    got = spark.createDataFrame(rows, "name string, slug string, t timestamp").select(
        run_output_name(F.col("name"), F.col("slug"), F.col("t")).alias("f")).collect()
    assert [r.f for r in got] == [
        "mens_shoes_boots_20260304_050607.csv", "cell_phones_48213_20260304_050607.csv",
        "tablets_9_20260304_050607.csv", "tv_20260304_050607.csv"]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2026, 5, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date(F.col("t")).alias("d"),
                        utc_timestamp_text(F.col("t")).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.d == dt.date(2026, 5, 1)
    assert row.s == "2026-05-01 23:30:00"


def test_surrogate_key_is_md5_of_joined_text(spark):
    ts = dt.datetime(2026, 1, 2, 3, 4, 5, 600000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(7, ts), (None, ts)], "id bigint, t timestamp")
    got = df.select(surrogate_key(F.col("id").cast("string"),
                                  utc_timestamp_text(F.col("t"))).alias("k")).collect()
    text = "2026-01-02 03:04:05.6"
    assert got[0].k == hashlib.md5(f"7-{text}".encode()).hexdigest()
    assert got[1].k == hashlib.md5(f"{SURROGATE_NULL}-{text}".encode()).hexdigest()
