"""Transform job: raw snapshots to the staging view, SCD2 dimension, facts and price mart.

The staging view is a lazy cast of the raw table.  The dimension and the
mart are rebuilt whole on every run (a late row can split an old version);
the three facts are appended incrementally under the strictly-newer rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.keys import (
    surrogate_key,
    utc_date,
    utc_timestamp_literal,
    utc_timestamp_text,
)
from shelftrack.functions.prices import cents_to_dollars
from shelftrack.operators.asof import as_of_join
from shelftrack.operators.incremental import hours_between, incremental_gaps, incremental_rows
from shelftrack.operators.scd2 import change_flags, scd2
from shelftrack.schemas import (
    DIM_COLUMNS,
    MONEY_TYPE,
    PRICE_FACT_COLUMNS,
    PRICE_MART_COLUMNS,
    RAW_COLUMNS,
    REVIEW_FACT_COLUMNS,
    STAGED_DECIMAL_COLUMNS,
    STAGED_INT_COLUMNS,
    STOCK_FACT_COLUMNS,
    TRACKED_ATTRIBUTES,
)
from shelftrack.session import job, scratch_dir
from shelftrack.tables import matching_paths, path_exists, read_table

DEFAULT_CUTOFF = "2026-09-01 00:00:00"
CARRIED = ["tsin", "offer_id"]
#: Begins the names of fact files; the largest time in the file follows.
MARK = "until_"


def stg_products(raw: DataFrame) -> DataFrame:
    """The raw table with analysis types; no filter, trim or deduplication."""
    cols = []
    for c in RAW_COLUMNS:
        if c in STAGED_DECIMAL_COLUMNS:
            cols.append(F.col(c).cast(MONEY_TYPE).alias(c))
        elif c in STAGED_INT_COLUMNS:
            cols.append(F.col(c).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


# Product dimension ---------------------------------------------------------------------

def product_change_flags(raw: DataFrame, keys: list[str] = ("product_id",)) -> DataFrame:
    return change_flags(raw, list(keys), "scraped_at", [c for c in TRACKED_ATTRIBUTES if c not in keys])


def product_versions(raw: DataFrame, keys: list[str] = ("product_id",)) -> DataFrame:
    """One row per product version with its validity interval."""
    return scd2(raw, list(keys), "scraped_at", [c for c in TRACKED_ATTRIBUTES if c not in keys], CARRIED)


def dim_products(raw: DataFrame, keys: list[str] = ("product_id",)) -> DataFrame:
    """Type-2 product dimension with ``product_key`` = MD5 of the key fields and ``valid_from``."""
    keys = list(keys)
    parts = [F.col(k).cast("string") for k in keys] + [utc_timestamp_text(F.col("valid_from"))]
    return (product_versions(raw, keys)
            .withColumn("product_key", surrogate_key(*parts))
            .select(*DIM_COLUMNS))


# Facts and mart ------------------------------------------------------------------------

def fct_price_snapshots(stg: DataFrame) -> DataFrame:
    return stg.select(*PRICE_FACT_COLUMNS)


def fct_stock_snapshots(stg: DataFrame) -> DataFrame:
    return stg.select(*STOCK_FACT_COLUMNS)


def fct_review_snapshots(stg: DataFrame) -> DataFrame:
    return stg.select(*REVIEW_FACT_COLUMNS)


def price_intelligence(price_fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every price observation under its product's current names (inner join).

    The current dimension holds one row per product; adaptive execution
    broadcasts it when small and splits a hot product's partition otherwise.
    """
    current = dim.filter("is_current").select(
        "product_id", "title", "brand", "category_slug", "category_name", "department_name")
    return (price_fact.join(current, "product_id")
            .withColumn("scrape_date", utc_date(F.col("scraped_at")))
            .select(*PRICE_MART_COLUMNS))


def point_in_time_prices(stg: DataFrame, dim: DataFrame) -> DataFrame:
    """Each price observation with the dimension version valid when it was observed."""
    facts = stg.select("product_id", "scraped_at", "price_min", "listing_price")
    versions = dim.select("product_id", "valid_from", "valid_to", "product_key", "title", "brand",
                          "category_slug", "category_name", "department_name")
    return as_of_join(facts, versions, ["product_id"], "scraped_at").select(
        "product_id", "scraped_at", "price_min", "listing_price", "product_key", "title", "brand",
        "category_slug", "category_name", "department_name")


def split_at_cutoff(raw: DataFrame, cutoff=DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Raw rows loaded before ``cutoff`` (the prior build's input) and from it on."""
    mark = cutoff if isinstance(cutoff, F.Column) else utc_timestamp_literal(cutoff)
    return raw.filter(F.col("_loaded_at") < mark), raw.filter(F.col("_loaded_at") >= mark)


def incremental_append(raw: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Price fact rows a build after ``cutoff`` appends to the build made before it."""
    before, after = split_at_cutoff(raw, cutoff)
    prior = fct_price_snapshots(stg_products(before))
    return incremental_rows(fct_price_snapshots(stg_products(after)), prior)


def incremental_gap_report(raw: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Late rows the strictly-newer rule never appends, with their load lag in hours."""
    before, after = split_at_cutoff(raw, cutoff)
    prior = fct_price_snapshots(stg_products(before))
    return incremental_gaps(after, prior).select(
        "product_id", "scraped_at", "_source_file", "_loaded_at",
        hours_between(F.col("_loaded_at"), F.col("scraped_at")).alias("lag_hours"))


def cents_table(raw: DataFrame) -> DataFrame:
    """Stand-in whole cents from ``price_min`` and their exact currency value."""
    cents = F.round(F.col("price_min") * 100).cast("bigint")
    return (raw.filter(F.col("price_min").isNotNull())
            .select("product_id", "scraped_at", cents.alias("cents"))
            .withColumn("dollars", cents_to_dollars(F.col("cents"))))


def scrape_dates(raw: DataFrame) -> DataFrame:
    return raw.select("scraped_at").distinct().withColumn("scrape_date", utc_date(F.col("scraped_at")))


def surrogate_keys(raw: DataFrame) -> DataFrame:
    return (raw.select("product_id", "scraped_at").distinct()
            .withColumn("surrogate_key", surrogate_key(
                F.col("product_id").cast("string"), utc_timestamp_text(F.col("scraped_at")))))


# Whole job -----------------------------------------------------------------------------

FACTS = {
    "fct_price_snapshots": fct_price_snapshots,
    "fct_stock_snapshots": fct_stock_snapshots,
    "fct_review_snapshots": fct_review_snapshots,
}


def latest_in_fact(spark: SparkSession, path: str) -> int | None:
    """The fact's largest ``scraped_at`` in microseconds, as the names of its files tell it.

    Only a fact that something else has written is read.
    """
    marks = [int(found.rsplit(f"/{MARK}", 1)[1].split("-")[0]) for found in matching_paths(spark, f"{path}/{MARK}*")]
    if marks or not path_exists(spark, path):
        return max(marks, default=None)
    return spark.read.parquet(path).agg(F.max(F.unix_micros("scraped_at"))).first()[0]


def append_fact(spark: SparkSession, stg: DataFrame, name: str, path: str) -> None:
    """Append one fact's new rows; the first build (or an empty target) takes everything.

    New files carry the largest ``scraped_at`` among their rows in their names, so rows and
    mark are committed together and the next append reads nothing of the fact.  The mark is
    a literal, so the filter reaches the source scan.
    """
    rows = FACTS[name](stg)
    before = latest_in_fact(spark, path)
    if before is not None:
        rows = rows.filter(F.col("scraped_at") > F.timestamp_micros(F.lit(before)))
    latest = rows.agg(F.max(F.unix_micros("scraped_at"))).first()[0]
    if latest is not None:
        rows.write.mode("append").option("mapreduce.output.basename", f"{MARK}{latest}").parquet(path)
    elif not path_exists(spark, path):
        rows.write.parquet(path)


def build_marts(spark: SparkSession, raw: DataFrame, out_dir: str,
                run_checks: bool = True) -> dict[str, DataFrame]:
    """Build every model under ``out_dir`` and run the declared checks.

    ``stg_products`` is registered as a temporary view; ``dim_products`` and
    ``price_intelli`` are overwritten; the facts are appended incrementally.
    """
    from shelftrack.operators.quality import quality_report

    stg = stg_products(raw)
    stg.createOrReplaceTempView("stg_products")
    dim_products(raw).write.mode("overwrite").parquet(f"{out_dir}/dim_products")
    dim = spark.read.parquet(f"{out_dir}/dim_products")
    for name in FACTS:
        append_fact(spark, stg, name, f"{out_dir}/{name}")
    facts = {name: spark.read.parquet(f"{out_dir}/{name}") for name in FACTS}
    price_intelligence(facts["fct_price_snapshots"], dim).write.mode("overwrite") \
        .parquet(f"{out_dir}/price_intelli")
    models = {"stg_products": stg, "dim_products": dim, **facts,
              "price_intelli": spark.read.parquet(f"{out_dir}/price_intelli")}
    if run_checks:
        quality_report(models).write.mode("overwrite").parquet(f"{out_dir}/quality_report")
        models["quality_report"] = spark.read.parquet(f"{out_dir}/quality_report")
    return models


# Entry points over a data folder --------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_products")


@job
def run_stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg_products(_raw(spark, data_dir))


@job
def run_scd2_change_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_change_flags(_raw(spark, data_dir)).select(
        "product_id", "scraped_at", "change_flag")


@job
def run_scd2_version_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_change_flags(_raw(spark, data_dir)).select(
        "product_id", "scraped_at", "version_number")


@job
def run_scd2_collapse_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_versions(_raw(spark, data_dir)).select(
        "product_id", "version_number", "valid_from", "tsin", "offer_id", *TRACKED_ATTRIBUTES)


@job
def run_scd2_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_versions(_raw(spark, data_dir)).select(
        "product_id", "version_number", "valid_from", "valid_to", "is_current")


@job
def run_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_products(_raw(spark, data_dir))


@job
def run_dim_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_products(_raw(spark, data_dir), ["product_id", "category_slug"])


@job
def run_fct_price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return fct_price_snapshots(stg_products(_raw(spark, data_dir)))


@job
def run_fct_stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return fct_stock_snapshots(stg_products(_raw(spark, data_dir)))


@job
def run_fct_review_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return fct_review_snapshots(stg_products(_raw(spark, data_dir)))


@job
def run_price_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return price_intelligence(fct_price_snapshots(stg_products(raw)), dim_products(raw))


@job
def run_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return point_in_time_prices(stg_products(raw), dim_products(raw))


@job
def run_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_append(_raw(spark, data_dir))


@job
def run_incremental_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_gap_report(_raw(spark, data_dir))


@job
def run_cents_to_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    return cents_table(_raw(spark, data_dir))


@job
def run_scrape_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return scrape_dates(_raw(spark, data_dir))


@job
def run_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return surrogate_keys(_raw(spark, data_dir))


@job
def run_build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    models = build_marts(spark, _raw(spark, data_dir), scratch_dir(spark, "marts"))
    return models["price_intelli"]


# The same results stated in SQL over the stored tables (DuckDB dialect); tests compare them.

STAGING_SQL = """
SELECT product_id, tsin, offer_id, title, brand, slug, product_url, department_slug,
       category_slug, department_name, category_name,
       CAST(price_min AS DECIMAL(28,6)) AS price_min, CAST(price_max AS DECIMAL(28,6)) AS price_max,
       CAST(listing_price AS DECIMAL(28,6)) AS listing_price, pretty_price,
       CAST(discount_pct AS DECIMAL(28,6)) AS discount_pct, is_multi_offer, in_stock,
       stock_status, is_preorder, CAST(rating AS DECIMAL(28,6)) AS rating,
       CAST(reviews AS INTEGER) AS reviews, CAST(rating_1_star AS INTEGER) AS rating_1_star,
       CAST(rating_2_star AS INTEGER) AS rating_2_star, CAST(rating_3_star AS INTEGER) AS rating_3_star,
       CAST(rating_4_star AS INTEGER) AS rating_4_star, CAST(rating_5_star AS INTEGER) AS rating_5_star,
       scraped_at, _source_file, _loaded_at
FROM raw_products
"""

PRICE_FACT_SQL = f"""
SELECT product_id, scraped_at, price_min, price_max, listing_price, pretty_price,
       discount_pct, is_multi_offer
FROM ({STAGING_SQL}) s
"""

STOCK_FACT_SQL = """
SELECT product_id, in_stock, stock_status, is_preorder, scraped_at FROM raw_products
"""

REVIEW_FACT_SQL = f"""
SELECT product_id, rating, reviews, rating_1_star, rating_2_star, rating_3_star,
       rating_4_star, rating_5_star, scraped_at
FROM ({STAGING_SQL}) s
"""

CENTS_SQL = """
SELECT product_id, scraped_at, c.cents,
       CAST(CAST(c.cents AS DECIMAL(20,2)) * 0.01 AS DECIMAL(16,2)) AS dollars
FROM (SELECT product_id, scraped_at, CAST(round(price_min * 100) AS BIGINT) AS cents
      FROM raw_products WHERE price_min IS NOT NULL) c
"""

SCRAPE_DATE_SQL = """
SELECT scraped_at, CAST(timezone('UTC', scraped_at) AS DATE) AS scrape_date
FROM (SELECT DISTINCT scraped_at FROM raw_products) d
"""

INCREMENTAL_APPEND_SQL = f"""
WITH staged AS ({STAGING_SQL}),
     mark AS (SELECT max(scraped_at) AS m FROM staged
              WHERE _loaded_at < TIMESTAMPTZ '{DEFAULT_CUTOFF}+00:00')
SELECT product_id, scraped_at, price_min, price_max, listing_price, pretty_price,
       discount_pct, is_multi_offer
FROM staged, mark
WHERE _loaded_at >= TIMESTAMPTZ '{DEFAULT_CUTOFF}+00:00' AND (mark.m IS NULL OR scraped_at > mark.m)
"""
