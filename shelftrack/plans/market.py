"""What the price history says about offers, assortment and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelftrack.functions.keys import utc_date
from shelftrack.plans.trends import last_loaded, lowest_first, price_change_events, stock_outage_intervals
from shelftrack.session import job, scratch_dir
from shelftrack.tables import read_table


def utc_month(column: str) -> F.Column:
    """First day of a time's UTC month."""
    return F.trunc(utc_date(F.col(column)), "month")


def verify_discounts(raw: DataFrame) -> DataFrame:
    """Each product's current price and advertised discount against its own earlier prices.

    ``real_pct`` is the cut from the median of the earlier prices.  Products with a single
    priced observation are left out.
    """
    seen = last_loaded(raw, ["product_id", "scraped_at"],
                       [F.col("_loaded_at"), F.col("_source_file"), lowest_first("price_min"),
                        lowest_first("discount_pct")], "price_min", "discount_pct").where("price_min is not null")
    last = seen.groupBy("product_id").agg(
        F.max(F.struct("scraped_at", F.col("price_min").alias("price"), F.col("discount_pct").alias("advertised_pct")))
        .alias("last"))
    compared = (seen.join(last, "product_id").where("scraped_at < last.scraped_at").groupBy("product_id")
                .agg(F.first("last").alias("last"), F.median("price_min").alias("usual_price"),
                     F.min("price_min").alias("lowest_before")))
    price, usual = F.col("last.price"), F.col("usual_price")
    return compared.select("product_id", "last.*", "usual_price", "lowest_before",
                           F.when(usual != 0, (1 - price / usual) * 100).alias("real_pct"),
                           (price < F.col("lowest_before")).alias("is_lowest"))


def assortment_changes(raw: DataFrame) -> DataFrame:
    """Products ``new`` in a category, ``returned`` to it or ``gone`` from one crawl to the next."""
    shelf = raw.where("category_slug is not null").select("category_slug", "scraped_at", "product_id").distinct()
    by_time = Window.partitionBy("category_slug").orderBy("scraped_at")
    crawls = (shelf.select("category_slug", "scraped_at").distinct()
              .withColumn("crawl", F.row_number().over(by_time)).withColumn("next_at", F.lead("scraped_at").over(by_time)))
    by_crawl = Window.partitionBy("category_slug", "product_id").orderBy("crawl")
    seen = (shelf.join(crawls, ["category_slug", "scraped_at"])
            .withColumn("before", F.lag("crawl").over(by_crawl)).withColumn("after", F.lead("crawl").over(by_crawl)))

    def change(kind: str, at: str, when: str):
        return F.when(F.expr(when), F.struct(F.col(at).alias("scraped_at"), F.lit(kind).alias("change")))
    changes = F.array_compact(F.array(
        change("new", "scraped_at", "before is null and crawl > 1"),
        change("returned", "scraped_at", "before < crawl - 1"),
        change("gone", "next_at", "next_at is not null and coalesce(after > crawl + 1, true)")))
    return (seen.select("category_slug", "product_id", F.explode(changes).alias("c"))
            .select("category_slug", "c.scraped_at", "product_id", "c.change"))


def review_growth(raw: DataFrame) -> DataFrame:
    """Reviews each product gained since its month before, with the rating at the month's end."""
    seen = last_loaded(raw, ["product_id", "scraped_at"],
                       [F.col(c) for c in ("_loaded_at", "_source_file", "reviews", "rating")],
                       "reviews", "rating").where("reviews is not null")
    monthly = (seen.groupBy("product_id", utc_month("scraped_at").alias("month"))
               .agg(F.max(F.struct("scraped_at", "reviews", "rating")).alias("last"))
               .select("product_id", "month", "last.reviews", "last.rating"))
    before = F.lag("reviews").over(Window.partitionBy("product_id").orderBy("month"))
    return monthly.select("product_id", "month", "reviews", (F.col("reviews") - before).alias("new_reviews"), "rating")


def current_categories(raw: DataFrame) -> DataFrame:
    """Each product's category by its latest row; of equal ones, the first by name."""
    latest = raw.groupBy("product_id", "category_slug").agg(
        F.max(F.struct("scraped_at", "_loaded_at", "_source_file")).alias("latest"))
    order = Window.partitionBy("product_id").orderBy(F.desc("latest"), F.asc_nulls_last("category_slug"))
    return latest.withColumn("turn", F.row_number().over(order)).where("turn = 1").select("product_id", "category_slug")


def market_report(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Price changes, outages and new reviews per category and UTC month.

    Writes ``price_change_events``, ``stock_outage_intervals``, ``review_growth`` and
    ``market_report`` under ``out_dir``.
    """
    def written(name: str, table: DataFrame) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    changes = written("price_change_events", price_change_events(raw))
    outages = written("stock_outage_intervals", stock_outage_intervals(raw))
    growth = written("review_growth", review_growth(raw))
    counts = {"products": F.lit(1), "price_rises": F.expr("int(new_price > old_price)"),
              "price_cuts": F.expr("int(new_price < old_price)"), "outages": F.lit(1),
              "new_reviews": F.coalesce("new_reviews", F.lit(0))}

    def part(table: DataFrame, month: F.Column, *filled: str) -> DataFrame:
        return table.select("product_id", month.alias("month"), *[
            (counts[c] if c in filled else F.lit(0)).cast("long").alias(c) for c in counts])

    observed = raw.select("product_id", utc_month("scraped_at").alias("month")).distinct()
    parts = (part(observed, F.col("month"), "products")
             .union(part(changes, utc_month("scraped_at"), "price_rises", "price_cuts"))
             .union(part(outages, utc_month("out_since"), "outages"))
             .union(part(growth, F.col("month"), "new_reviews")))
    report = (parts.join(current_categories(raw), "product_id").groupBy("category_slug", "month")
              .agg(*[F.sum(c).alias(c) for c in counts]))
    return written("market_report", report)


@job
def run_verify_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify_discounts(read_table(spark, data_dir, "raw_products"))


@job
def run_assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return assortment_changes(read_table(spark, data_dir, "raw_products"))


@job
def run_review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_growth(read_table(spark, data_dir, "raw_products"))


@job
def run_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_report(spark, read_table(spark, data_dir, "raw_products"), scratch_dir(spark, "market"))


# The same results stated in SQL over the stored tables (DuckDB dialect); tests compare them.

VERIFY_DISCOUNTS_SQL = """
WITH seen AS (
    SELECT * FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY product_id, scraped_at ORDER BY _loaded_at DESC, _source_file DESC,
                               price_min ASC NULLS LAST, discount_pct ASC NULLS LAST) = 1),
priced AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY scraped_at DESC) AS back
    FROM seen WHERE price_min IS NOT NULL),
earlier AS (
    SELECT product_id, median(price_min) AS usual_price, min(price_min) AS lowest_before
    FROM priced WHERE back > 1 GROUP BY product_id)
SELECT product_id, scraped_at, price_min AS price, discount_pct AS advertised_pct, usual_price, lowest_before,
       CASE WHEN usual_price <> 0 THEN (1 - price_min / usual_price) * 100 END AS real_pct,
       price_min < lowest_before AS is_lowest
FROM priced JOIN earlier USING (product_id) WHERE back = 1
"""

ASSORTMENT_CHANGES_SQL = """
WITH shelf AS (
    SELECT DISTINCT category_slug, scraped_at, product_id FROM raw_products WHERE category_slug IS NOT NULL),
crawls AS (
    SELECT category_slug, scraped_at, lag(scraped_at) OVER (PARTITION BY category_slug ORDER BY scraped_at) AS prior
    FROM (SELECT DISTINCT category_slug, scraped_at FROM shelf)),
present AS (
    SELECT category_slug, scraped_at, product_id FROM crawls JOIN shelf USING (category_slug, scraped_at)
    WHERE prior IS NOT NULL),
previous AS (
    SELECT c.category_slug, c.scraped_at, s.product_id
    FROM crawls c JOIN shelf s ON s.category_slug = c.category_slug AND s.scraped_at = c.prior),
firsts AS (SELECT category_slug, product_id, min(scraped_at) AS first_at FROM shelf GROUP BY ALL)
SELECT *, 'gone' AS change FROM (FROM previous EXCEPT FROM present)
UNION ALL
SELECT a.*, CASE WHEN first_at < a.scraped_at THEN 'returned' ELSE 'new' END
FROM (FROM present EXCEPT FROM previous) a JOIN firsts USING (category_slug, product_id)
"""

REVIEW_GROWTH_SQL = """
WITH seen AS (
    SELECT *, CAST(date_trunc('month', timezone('UTC', scraped_at)) AS DATE) AS month FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY product_id, scraped_at ORDER BY _loaded_at DESC, _source_file DESC,
                               reviews DESC NULLS LAST, rating DESC NULLS LAST) = 1),
monthly AS (
    SELECT product_id, month, reviews, rating FROM seen WHERE reviews IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, month ORDER BY scraped_at DESC) = 1)
SELECT product_id, month, reviews,
       reviews - lag(reviews) OVER (PARTITION BY product_id ORDER BY month) AS new_reviews, rating
FROM monthly
"""
