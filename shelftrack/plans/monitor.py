"""What each crawl found: how well every field was filled, and where products stood in the search results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shelftrack.operators.products import first_seen_items
from shelftrack.schemas import SNAPSHOT_TYPES
from shelftrack.session import job, scratch_dir
from shelftrack.tables import read_table

log = logging.getLogger(__name__)

CRAWL = ["category_slug", "scraped_at"]
#: Snapshot columns that a change of the shop's responses could empty.
WATCHED = [(name, kind) for name, kind in SNAPSHOT_TYPES if name not in ("product_id", *CRAWL)]


def extraction_health(raw: DataFrame) -> DataFrame:
    """Per crawl and field: products with a value, their share, the share before, and since when there is none.

    A product has a value if any of its rows in the crawl has one; NULL and empty text are none.
    """
    def has_value(name: str, kind: T.DataType) -> F.Column:
        given = F.col(name).isNotNull()
        return given & (F.col(name) != "") if isinstance(kind, T.StringType) else given

    products = raw.where("category_slug is not null").groupBy(*CRAWL, "product_id").agg(
        *[F.max(has_value(*field).cast("int")).alias(field[0]) for field in WATCHED])
    crawls = products.groupBy(*CRAWL).agg(
        F.count("*").alias("products"), *[F.sum(name).alias(name) for name, _ in WATCHED])
    fields = crawls.select(*CRAWL, "products", F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("filled")) for name, _ in WATCHED])))
    by_time = Window.partitionBy("category_slug", "field").orderBy("scraped_at")
    series = Window.partitionBy("category_slug", "field", "series")
    return (fields.withColumn("share", F.col("filled") / F.col("products"))
            .withColumn("previous_share", F.lag("share").over(by_time))
            .withColumn("series", F.count_if(F.col("filled") > 0).over(by_time))
            .withColumn("empty_since", F.when(F.col("filled") == 0, F.min(
                F.when(F.col("filled") == 0, F.col("scraped_at"))).over(series)))
            .select(*CRAWL, "field", "products", "filled", "share", "previous_share", "empty_since"))


def report_extraction_health(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write :func:`extraction_health` to ``path`` and warn of each field that became empty."""
    extraction_health(raw).write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    emptied = report.where("filled = 0 and previous_share > 0").groupBy("field").agg(
        F.count("*").alias("crawls"), F.max(F.struct("scraped_at", "category_slug")).alias("last"))
    for row in emptied.orderBy("field").collect():  # one row per field at most
        log.warning("%s became empty in %d crawls, last in %s at %s", row.field, row.crawls,
                    row.last.category_slug, row.last.scraped_at)
    return report


def search_rank_history(pages: DataFrame) -> DataFrame:
    """Each product's place in its run's search results, and its move since it was last seen in the category.

    Only the first appearance of a product takes a place; adverts and items without an id take none.
    """
    in_run = Window.partitionBy("run_id").orderBy("page_no", "pos")
    ranked = first_seen_items(pages).select(
        "run_id", "category_slug", F.col("scraped_at").cast("timestamp").alias("scraped_at"), "product_id",
        F.row_number().over(in_run).cast("long").alias("rank"))
    earlier = (Window.partitionBy("product_id", "category_slug").orderBy(F.unix_micros("scraped_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    before = F.max(F.struct("scraped_at", "run_id", "rank")).over(earlier)
    return ranked.withColumn("before", before).select(
        "run_id", "category_slug", "scraped_at", "product_id", "rank", F.col("before.scraped_at").alias("previous_at"),
        F.col("before.rank").alias("previous_rank"), (F.col("before.rank") - F.col("rank")).alias("rank_change"))


@job
def run_extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_extraction_health(spark, read_table(spark, data_dir, "raw_products"),
                                    scratch_dir(spark, "health") + "/extraction_health")


@job
def run_search_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_rank_history(read_table(spark, data_dir, "search_pages"))


# The same result stated in SQL over the stored tables (DuckDB dialect); tests compare them.

EXTRACTION_HEALTH_SQL = "WITH fields AS (" + "\nUNION ALL\n".join(
    f"""SELECT category_slug, scraped_at, '{name}' AS field, count(DISTINCT product_id) AS products,
       count(DISTINCT product_id) FILTER (nullif(CAST({name} AS VARCHAR), '') IS NOT NULL) AS filled
FROM raw_products WHERE category_slug IS NOT NULL GROUP BY ALL""" for name, _ in WATCHED) + """),
shares AS (
    SELECT *, filled / products AS share, max(CASE WHEN filled > 0 THEN scraped_at END) OVER (
        PARTITION BY category_slug, field ORDER BY scraped_at) AS last_filled FROM fields)
SELECT category_slug, scraped_at, field, products, filled, share,
       lag(share) OVER (PARTITION BY category_slug, field ORDER BY scraped_at) AS previous_share,
       CASE WHEN filled = 0 THEN (SELECT min(f.scraped_at) FROM fields f WHERE f.category_slug = s.category_slug
           AND f.field = s.field AND (s.last_filled IS NULL OR f.scraped_at > s.last_filled)) END AS empty_since
FROM shares s
"""
