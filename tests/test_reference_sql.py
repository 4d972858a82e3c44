"""Spark queries against the same results stated in SQL and run by DuckDB over the tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from shelftrack.plans import audit, buying, catalog, inflation, market, marts, monitor

# A regular scale folder and the small folder with NULLs, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")

CASES = {
    "stg_products": (marts.run_stg_products, marts.STAGING_SQL),
    "fct_price_snapshots": (marts.run_fct_price_snapshots, marts.PRICE_FACT_SQL),
    "fct_stock_snapshots": (marts.run_fct_stock_snapshots, marts.STOCK_FACT_SQL),
    "fct_review_snapshots": (marts.run_fct_review_snapshots, marts.REVIEW_FACT_SQL),
    "cents_to_dollars": (marts.run_cents_to_dollars, marts.CENTS_SQL),
    "scrape_date": (marts.run_scrape_date, marts.SCRAPE_DATE_SQL),
    "incremental_append": (marts.run_incremental_append, marts.INCREMENTAL_APPEND_SQL),
    "table_row_counts": (catalog.run_table_row_counts, catalog.TABLE_ROW_COUNTS_SQL),
    "check_not_null": (catalog.run_check_not_null, catalog.REQUIRED_NOT_NULL_SQL),
    "check_unique_combination": (catalog.run_check_unique_combination,
                                 catalog.REPEATED_OBSERVATIONS_SQL),
    "check_review_distribution": (catalog.run_check_review_distribution,
                                  catalog.REVIEW_DISTRIBUTION_SQL),
    "load_ledger_history": (audit.run_load_ledger_history, audit.LOAD_LEDGER_HISTORY_SQL),
    "load_latency": (audit.run_load_latency, audit.LOAD_LATENCY_SQL),
    "reconcile_loads": (audit.run_reconcile_loads, audit.RECONCILE_LOADS_SQL),
    "verify_discounts": (market.run_verify_discounts, market.VERIFY_DISCOUNTS_SQL),
    "assortment_changes": (market.run_assortment_changes, market.ASSORTMENT_CHANGES_SQL),
    "review_growth": (market.run_review_growth, market.REVIEW_GROWTH_SQL),
    "best_buys": (buying.run_best_buys, buying.BEST_BUYS_SQL),
    "inflation_report": (inflation.run_inflation_report, inflation.INFLATION_REPORT_SQL),
    "extraction_health": (monitor.run_extraction_health, monitor.EXTRACTION_HEALTH_SQL),
}

# Significant digits compared where sums of floats depend on their order.
DIGITS = {"inflation_report": 10}


def _value(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows, digits: int | None = None) -> Counter:
    def value(v):
        return float(f"{v:.{digits}g}") if digits and isinstance(v, float) else _value(v)
    return Counter(tuple(value(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=FOLDERS)
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck, data_dir, name):
    run, sql = CASES[name]
    df = run(spark, data_dir)
    result = duck.execute(sql)
    assert df.columns == [d[0] for d in result.description]
    want = _bag(result.fetchall(), DIGITS.get(name))
    got = _bag(df.collect(), DIGITS.get(name))
    assert got == want
