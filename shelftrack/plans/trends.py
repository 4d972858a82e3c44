"""Price and stock trends over the raw snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelftrack.functions.keys import utc_date
from shelftrack.operators.scd2 import attribute_stretches
from shelftrack.schemas import MONEY_TYPE
from shelftrack.session import job
from shelftrack.tables import read_table


def last_loaded(raw: DataFrame, keys: list[str], order: list, *values: str) -> DataFrame:
    """``keys`` and ``values`` of one row per ``keys``: the greatest by ``order``."""
    best = F.max(F.struct(*[c.alias(f"o{k}") for k, c in enumerate(order)],
                          F.struct(*values).alias("values")))
    return raw.groupBy(*keys).agg(best.alias("best")).select(*keys, "best.values.*")


def lowest_first(price: str):
    """For the greatest row: lower prices above higher ones, NULL below all."""
    return F.struct(F.col(price).isNotNull(), -F.col(price))


def price_change_events(raw: DataFrame) -> DataFrame:
    """Observations whose lowest offer price differs from the product's previous priced one."""
    seen = last_loaded(raw, ["product_id", "scraped_at"],
                       [F.col("_loaded_at"), F.col("_source_file"), lowest_first("price_min")], "price_min")
    prices = seen.where("price_min is not null").withColumn("new_price", F.col("price_min").cast(MONEY_TYPE))
    before = Window.partitionBy("product_id").orderBy("valid_from")
    changed = (attribute_stretches(prices, ["product_id"], "scraped_at", ["new_price"])
               .withColumn("old_price", F.lag("new_price").over(before))
               .withColumn("previous_scraped_at", F.lag("last_seen").over(before))
               .where("old_price != new_price").withColumnRenamed("valid_from", "scraped_at"))
    old, new = F.col("old_price").cast("double"), F.col("new_price").cast("double")
    return changed.select("product_id", "scraped_at", "previous_scraped_at", "old_price", "new_price",
                          F.when(old != 0, (new - old) / old * 100).alias("change_pct"))


def stock_outage_intervals(raw: DataFrame) -> DataFrame:
    """From each observation that goes out of stock to the next one back in stock, if any."""
    seen = last_loaded(raw, ["product_id", "scraped_at"],
                       [F.col("_loaded_at"), F.col("_source_file"), F.coalesce(F.col("in_stock").cast("int"), F.lit(-1))],
                       "in_stock").where("in_stock is not null")
    in_order = Window.partitionBy("product_id").orderBy("valid_from")
    turns = (attribute_stretches(seen, ["product_id"], "scraped_at", ["in_stock"]).where("change_flag = 1")
             .withColumn("back_at", F.lead("valid_from").over(in_order)))
    length = (F.unix_micros("back_at") - F.unix_micros("valid_from")) / 3.6e9
    return turns.where("not in_stock").select(
        "product_id", F.col("valid_from").alias("out_since"), "back_at", length.alias("length_hours"))


def category_price_index(raw: DataFrame) -> DataFrame:
    """Median and mean lowest price per category and UTC day, each product by its last row there."""
    days = raw.withColumn("scrape_date", utc_date(F.col("scraped_at")))
    last = last_loaded(days, ["category_slug", "scrape_date", "product_id"],
                       [F.col("scraped_at"), F.col("_loaded_at"), F.col("_source_file"), lowest_first("price_min")],
                       "price_min").where("price_min is not null")
    return last.groupBy("category_slug", "scrape_date").agg(
        F.count("*").alias("products"), F.median("price_min").alias("median_price"),
        F.avg("price_min").alias("mean_price"))


@job
def run_price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_change_events(read_table(spark, data_dir, "raw_products"))


@job
def run_stock_outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_outage_intervals(read_table(spark, data_dir, "raw_products"))


@job
def run_category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_index(read_table(spark, data_dir, "raw_products"))
