"""Like-for-like price inflation: monthly price changes of the products that were priced in both months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelftrack.plans.market import utc_month
from shelftrack.plans.trends import last_loaded, lowest_first
from shelftrack.session import job
from shelftrack.tables import read_table

SCOPE = ["level", "slug"]


def _in_scopes(raw: DataFrame) -> DataFrame:
    """Every row once for the whole shop, once for its department and once for its category, if it has them."""
    def scope(level: str, slug: F.Column) -> F.Column:
        return F.struct(F.lit(level).alias("level"), slug.cast("string").alias("slug"))
    scopes = F.array_compact(F.array(scope("all", F.lit(None)), *[
        F.when(F.col(f"{level}_slug").isNotNull(), scope(level, F.col(f"{level}_slug")))
        for level in ("department", "category")]))
    return raw.select("product_id", "scraped_at", "_loaded_at", "_source_file", "price_min",
                      F.explode(scopes).alias("scope")).select("*", "scope.*").drop("scope")


def inflation_report(raw: DataFrame) -> DataFrame:
    """Price ratio to the scope's month before, and an index from 100, per category, department and overall.

    A product's price in a month is the geometric mean of its lowest offer prices.  Only
    products priced in both months are compared, so a changing assortment has no effect.
    """
    seen = last_loaded(_in_scopes(raw), [*SCOPE, "product_id", "scraped_at"],
                       [F.col("_loaded_at"), F.col("_source_file"), lowest_first("price_min")], "price_min").where(
        "price_min > 0 and price_min < double('infinity')")
    monthly = seen.groupBy(*SCOPE, "product_id", utc_month("scraped_at").alias("month")).agg(
        F.avg(F.ln("price_min")).alias("price"))
    by_product = Window.partitionBy(*SCOPE, "product_id").orderBy("month")
    # Products that were last priced in the same month are summed up at once; what is left
    # per scope is a few rows for each month.
    steps = (monthly.withColumn("before", F.lag("month").over(by_product))
             .withColumn("change", F.col("price") - F.lag("price").over(by_product))
             .groupBy(*SCOPE, "month", "before").agg(F.count("*").alias("n"), F.sum("change").alias("change")))
    earlier = (Window.partitionBy(*SCOPE).orderBy(F.unix_date("month"))
               .rangeBetween(Window.unboundedPreceding, -1))
    compared = F.col("before") == F.col("scope_before")
    months = (steps.withColumn("scope_before", F.max("month").over(earlier)).groupBy(*SCOPE, "month")
              .agg(F.coalesce(F.sum(F.when(compared, F.col("n"))), F.lit(0)).alias("compared"),
                   F.sum(F.when(compared, F.col("change"))).alias("change"))
              .withColumn("change", F.col("change") / F.nullif("compared", F.lit(0))))
    so_far = Window.partitionBy(*SCOPE).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    index = 100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(so_far))
    # The last digits depend on the order in which rows are summed up.
    return months.select(*SCOPE, "month", "compared", F.round(F.exp("change"), 9).alias("price_ratio"),
                         F.round(index, 9).alias("price_index"))


@job
def run_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return inflation_report(read_table(spark, data_dir, "raw_products"))


# The same result stated in SQL over the stored tables (DuckDB dialect); tests compare them.

INFLATION_REPORT_SQL = """
WITH scoped AS (
    SELECT 'all' AS level, NULL AS slug, * FROM raw_products
    UNION ALL SELECT 'department', department_slug, * FROM raw_products WHERE department_slug IS NOT NULL
    UNION ALL SELECT 'category', category_slug, * FROM raw_products WHERE category_slug IS NOT NULL),
seen AS (
    SELECT *, CAST(date_trunc('month', timezone('UTC', scraped_at)) AS DATE) AS month FROM scoped
    QUALIFY row_number() OVER (PARTITION BY level, slug, product_id, scraped_at ORDER BY _loaded_at DESC,
                               _source_file DESC, price_min ASC NULLS LAST) = 1),
monthly AS (
    SELECT level, slug, product_id, month, avg(ln(price_min)) AS price FROM seen
    WHERE price_min > 0 AND isfinite(price_min) GROUP BY ALL),
months AS (
    SELECT *, lag(month) OVER (PARTITION BY level, slug ORDER BY month) AS prior
    FROM (SELECT DISTINCT level, slug, month FROM monthly)),
compared AS (
    SELECT m.level, m.slug, m.month, count(b.price) AS compared, avg(a.price - b.price) AS change
    FROM months m JOIN monthly a ON a.level = m.level AND a.slug IS NOT DISTINCT FROM m.slug AND a.month = m.month
    LEFT JOIN monthly b ON b.level = m.level AND b.slug IS NOT DISTINCT FROM m.slug AND b.month = m.prior
        AND b.product_id = a.product_id
    GROUP BY ALL)
SELECT level, slug, month, compared, round(exp(change), 9) AS price_ratio,
       round(100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY level, slug ORDER BY month)), 9) AS price_index
FROM compared
"""
