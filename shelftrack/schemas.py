"""Column lists and Spark types of the snapshot data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 snapshot columns, in the order the crawler writes them.
SNAPSHOT_TYPES: list[tuple[str, T.DataType]] = [
    ("product_id", T.LongType()),
    ("tsin", T.LongType()),
    ("offer_id", T.LongType()),
    ("title", T.StringType()),
    ("brand", T.StringType()),
    ("slug", T.StringType()),
    ("product_url", T.StringType()),
    ("department_slug", T.StringType()),
    ("category_slug", T.StringType()),
    ("department_name", T.StringType()),
    ("category_name", T.StringType()),
    ("price_min", T.DoubleType()),
    ("price_max", T.DoubleType()),
    ("listing_price", T.DoubleType()),
    ("pretty_price", T.StringType()),
    ("discount_pct", T.DoubleType()),
    ("is_multi_offer", T.BooleanType()),
    ("in_stock", T.BooleanType()),
    ("stock_status", T.StringType()),
    ("is_preorder", T.BooleanType()),
    ("rating", T.DoubleType()),
    ("reviews", T.LongType()),
    ("rating_1_star", T.LongType()),
    ("rating_2_star", T.LongType()),
    ("rating_3_star", T.LongType()),
    ("rating_4_star", T.LongType()),
    ("rating_5_star", T.LongType()),
    ("scraped_at", T.TimestampType()),
]
SNAPSHOT_COLUMNS: list[str] = [name for name, _ in SNAPSHOT_TYPES]

# The raw table adds two audit columns written by the loader.
AUDIT_TYPES: list[tuple[str, T.DataType]] = [
    ("_source_file", T.StringType()),
    ("_loaded_at", T.TimestampType()),
]
RAW_TYPES = SNAPSHOT_TYPES + AUDIT_TYPES
RAW_COLUMNS: list[str] = [name for name, _ in RAW_TYPES]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TYPES])

INTEGER_COLUMNS = [n for n, t in SNAPSHOT_TYPES if isinstance(t, T.LongType)]
DOUBLE_COLUMNS = [n for n, t in SNAPSHOT_TYPES if isinstance(t, T.DoubleType)]
BOOLEAN_COLUMNS = [n for n, t in SNAPSHOT_TYPES if isinstance(t, T.BooleanType)]
REQUIRED_COLUMNS = ["product_id", "scraped_at"]
STAR_COLUMNS = [f"rating_{i}_star" for i in range(1, 6)]

# Identity attributes whose change starts a new product version.
TRACKED_ATTRIBUTES = [
    "title",
    "brand",
    "slug",
    "product_url",
    "department_slug",
    "category_slug",
    "department_name",
    "category_name",
]

# Staged (analysis) types: money, discount and rating as decimals, counts as int.
MONEY_TYPE = T.DecimalType(28, 6)
STAGED_DECIMAL_COLUMNS = ["price_min", "price_max", "listing_price", "discount_pct", "rating"]
STAGED_INT_COLUMNS = ["reviews"] + STAR_COLUMNS

DIM_COLUMNS = [
    "product_key", "product_id", "tsin", "offer_id", "title", "brand", "slug",
    "product_url", "department_slug", "category_slug", "department_name",
    "category_name", "valid_from", "valid_to", "is_current",
]
PRICE_FACT_COLUMNS = [
    "product_id", "scraped_at", "price_min", "price_max", "listing_price",
    "pretty_price", "discount_pct", "is_multi_offer",
]
STOCK_FACT_COLUMNS = ["product_id", "in_stock", "stock_status", "is_preorder", "scraped_at"]
REVIEW_FACT_COLUMNS = ["product_id", "rating", "reviews"] + STAR_COLUMNS + ["scraped_at"]
PRICE_MART_COLUMNS = [
    "product_id", "title", "brand", "category_slug", "category_name",
    "department_name", "scraped_at", "scrape_date", "price_min", "price_max",
    "listing_price", "discount_pct", "is_multi_offer",
]

LEDGER_COLUMNS = [
    "file_name", "target", "status", "rows_inserted", "rows_failed", "updated_at", "last_error",
]
LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_failed", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("last_error", T.StringType()),
])
