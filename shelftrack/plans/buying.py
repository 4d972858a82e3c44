"""What to buy and when: the offers no other one beats, and the odds of a lower price soon."""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelftrack.functions.keys import utc_timestamp_literal
from shelftrack.plans.trends import last_loaded, lowest_first
from shelftrack.session import job
from shelftrack.tables import read_table

# Ship this module's task code by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY_MICROS = 86_400_000_000
MERITS = ["price", "rating", "reviews"]
DEFAULT_AS_OF = "2026-08-01 00:00:00"
#: Prices are looked up by how far they lie from the product's mean, in steps of a 20th of it.
PRICE_STEPS, MOST_STEPS = 20, 10
#: Observations' worth of trust in the overall rate of price drops.
PRIOR_WEIGHT = 20


# Best buys -----------------------------------------------------------------------------

def _unbeaten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct merits that none before them in their category beat.

    Rows come by category and rising price.  Of those seen, only ratings with the most
    reviews at that rating or a better one matter, so that is all a task holds.
    """
    category, ratings, reviews = None, [], []
    for batch in batches:
        keep = []
        for slug, rating, count in zip(*(batch.column(c).to_pylist() for c in ("category_slug", "rating", "reviews"))):
            if slug != category:
                category, ratings, reviews = slug, [], []
            at = bisect_left(ratings, rating)  # ratings rise, their reviews fall
            best = at == len(ratings) or reviews[at] < count
            keep.append(best)
            if best:
                end = at + (at < len(ratings) and ratings[at] == rating)
                start = at
                while start and reviews[start - 1] <= count:
                    start -= 1
                ratings[start:end], reviews[start:end] = [rating], [count]
        yield batch.filter(pa.array(keep, pa.bool_()))


def best_buys(raw: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Offers in stock that no other one of their category beats on price, rating and reviews together.

    A product's offer is its latest row in the category; those older than ``max_age_days``
    before the newest row of the table are out.  Equal offers all stay.
    """
    newest = raw.agg(F.max(F.unix_micros("scraped_at"))).scalar()
    offers = last_loaded(
        raw.where("category_slug is not null").withColumnRenamed("price_min", "price"), ["category_slug", "product_id"],
        [F.col("scraped_at"), F.col("_loaded_at"), F.col("_source_file"), F.coalesce("in_stock", F.lit(False)),
         lowest_first("price"), F.col("rating"), F.col("reviews"), F.col("title")],
        "title", *MERITS, "scraped_at", "in_stock").where(
        "in_stock and price is not null and rating is not null and reviews is not null").where(
        F.unix_micros("scraped_at") >= newest - max_age_days * DAY_MICROS)
    # Most offers go before any category is looked at as a whole: per rating only the lowest
    # price for each number of reviews matters, and only if no more reviews come as cheap.
    cheapest = offers.groupBy("category_slug", "rating", "reviews").agg(F.min("price").alias("price"))
    more = (Window.partitionBy("category_slug", "rating").orderBy(F.desc("reviews"))
            .rowsBetween(Window.unboundedPreceding, -1))
    points = (cheapest.withColumn("as_cheap", F.min("price").over(more)).where("as_cheap is null or price < as_cheap")
              .select("category_slug", *MERITS))
    best = (points.repartition("category_slug")
            .sortWithinPartitions("category_slug", "price", F.desc("rating"), F.desc("reviews"))
            .mapInArrow(_unbeaten, points.schema))
    return offers.join(best, ["category_slug", *MERITS], "left_semi").select(
        "category_slug", "product_id", "title", *MERITS, "scraped_at")


# Price drops ---------------------------------------------------------------------------

def with_next_price(seen: DataFrame, bucket_days: int = 28) -> DataFrame:
    """``seen`` with the product's ``next_price``, NULL at its last observation.

    Observations are ordered within time buckets, and only each bucket's first price crosses
    to the one before, so a product with a very long history is no single task.
    """
    rows = seen.withColumn("bucket", F.floor(F.unix_micros("scraped_at") / (bucket_days * DAY_MICROS)))
    in_bucket = Window.partitionBy("product_id", "bucket").orderBy("scraped_at")
    firsts = (rows.groupBy("product_id", "bucket").agg(F.min_by("price", "scraped_at").alias("first"))
              .select("product_id", "bucket", F.lead("first").over(
                  Window.partitionBy("product_id").orderBy("bucket")).alias("next_first")))
    return (rows.withColumn("next_price", F.lead("price").over(in_bucket)).join(firsts, ["product_id", "bucket"])
            .withColumn("next_price", F.coalesce("next_price", "next_first")).drop("bucket", "next_first"))


def _price_level(price: Column, others: Column, n: Column) -> Column:
    """Steps by which ``price`` lies above the mean of ``n`` other prices with sum ``others``; NULL without any."""
    mean = F.when(n > 0, others / F.nullif(n, F.lit(0)))
    steps = F.when(mean > 0, F.round((price / F.nullif(mean, F.lit(0.0)) - 1) * PRICE_STEPS))
    return F.greatest(F.lit(-float(MOST_STEPS)), F.least(F.lit(float(MOST_STEPS)), steps))


def price_drop_outlook(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How likely each product's next observation has a lower price than its last one up to ``as_of``.

    Shops move prices around a usual level, so a price far above a product's other prices
    tends to fall.  How often it does is counted over all histories, for each distance from
    the mean of the product's other prices, the next one left out.  Where a distance is rare,
    or a product has no other price, the overall rate counts.
    """
    mark = as_of if isinstance(as_of, Column) else utc_timestamp_literal(as_of)
    seen = last_loaded(raw.where(F.col("scraped_at") <= mark), ["product_id", "scraped_at"],
                       [F.col("_loaded_at"), F.col("_source_file"), lowest_first("price_min")], "price_min").where(
        "price_min is not null").withColumnRenamed("price_min", "price")
    products = seen.groupBy("product_id").agg(
        F.count("*").alias("n"), F.sum("price").alias("total"),
        F.max(F.struct("scraped_at", "price")).alias("last"))
    price, following = F.col("price"), F.col("next_price")
    examples = (with_next_price(seen).where("next_price is not null").join(products, "product_id")
                .select(_price_level(price, F.col("total") - price - following, F.col("n") - 2).alias("level"),
                        (following < price).cast("int").alias("fell")))
    counts = examples.groupBy("level").agg(F.count("*").alias("seen"), F.sum("fell").alias("fell"))
    overall = F.coalesce(counts.agg(F.try_divide(F.sum("fell"), F.sum("seen"))).scalar(), F.lit(0.5))
    rates = counts.where("level is not null").select(
        "level", ((F.col("fell") + PRIOR_WEIGHT * overall) / (F.col("seen") + PRIOR_WEIGHT)).alias("rate"))
    last = products.select("product_id", "last.*", _price_level(
        F.col("last.price"), F.col("total") - F.col("last.price"), F.col("n") - 1).alias("level"))
    return last.join(rates, "level", "left").select(
        "product_id", "scraped_at", "price", F.coalesce("rate", overall).alias("drop_probability"))


@job
def run_best_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_buys(read_table(spark, data_dir, "raw_products"))


@job
def run_price_drop_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_drop_outlook(read_table(spark, data_dir, "raw_products"))


# The same result stated in SQL over the stored tables (DuckDB dialect); tests compare them.

BEST_BUYS_SQL = """
WITH offers AS (
    SELECT category_slug, product_id, title, price_min AS price, rating, reviews, scraped_at
    FROM (SELECT * FROM raw_products WHERE category_slug IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY category_slug, product_id
              ORDER BY scraped_at DESC, _loaded_at DESC, _source_file DESC, coalesce(in_stock, false) DESC,
                       price_min ASC NULLS LAST, rating DESC NULLS LAST, reviews DESC NULLS LAST,
                       title DESC NULLS LAST) = 1)
    WHERE in_stock AND price_min IS NOT NULL AND rating IS NOT NULL AND reviews IS NOT NULL
      AND scraped_at >= (SELECT max(scraped_at) FROM raw_products) - INTERVAL 30 DAY)
SELECT * FROM offers o WHERE NOT EXISTS (
    FROM offers b WHERE b.category_slug = o.category_slug AND b.price <= o.price AND b.rating >= o.rating
        AND b.reviews >= o.reviews AND (b.price < o.price OR b.rating > o.rating OR b.reviews > o.reviews))
"""
