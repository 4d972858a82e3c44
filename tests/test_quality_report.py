"""The quality report finds one seeded fault of each kind of check, and nothing else."""

import datetime as dt

from pyspark.sql import functions as F

from shelftrack.operators.quality import quality_report
from shelftrack.plans.marts import FACTS, dim_products, price_intelligence, stg_products
from shelftrack.schemas import RAW_SCHEMA, STAR_COLUMNS

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SOUND = {"title": "Phone", "tsin": 1, "scraped_at": DAY, "_source_file": "a.csv", "_loaded_at": DAY}


def report(spark, rows, spoil=lambda dim: dim):
    raw = spark.createDataFrame([SOUND | r for r in rows], RAW_SCHEMA)
    stg = stg_products(raw)
    dim = dim_products(raw.where("product_id != 9"))
    models = {"stg_products": stg, "dim_products": spoil(dim), **{name: fact(stg) for name, fact in FACTS.items()}}
    models["price_intelli"] = price_intelligence(models["fct_price_snapshots"], dim)
    found = quality_report(models).collect()
    assert all((r.failures == 0) == (r.status == "pass") for r in found)
    return {r.check_name: r.failures for r in found if r.failures}


def test_sound_rows_pass(spark):
    assert report(spark, [{"product_id": 1}, {"product_id": 2}]) == {}


def test_each_seeded_fault_is_found(spark):
    rows = [{"product_id": 1}, {"product_id": 2, "tsin": None}, {"product_id": 3}, {"product_id": 3},
            {"product_id": 4, "discount_pct": 150.0}, {"product_id": 5, "price_min": -1.0},
            {"product_id": 6, "reviews": 1} | dict.fromkeys(STAR_COLUMNS, 1), {"product_id": 9}]
    found = report(spark, rows, lambda dim: dim.withColumn("is_current", F.col("product_id") != 1)
                   .union(dim.where("product_id = 2")))
    wanted = {"not_null_stg_products_tsin": 1, "unique_combination_stg_products_product_id_scraped_at": 1,
              "accepted_range_stg_products_discount_pct": 1, "expression_is_true_fct_price_snapshots_price_min": 1,
              "assert_review_distribution_matches_total": 1, "relationships_fct_stock_snapshots_product_id": 1,
              "unique_dim_products_product_key": 1, "assert_one_version_per_product": 2}
    assert {k: found.get(k) for k in wanted} == wanted
