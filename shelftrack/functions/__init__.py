"""Column functions: pure Spark expressions, applied to whole tables."""

from shelftrack.functions.csv import csv_cells
from shelftrack.functions.keys import (
    SURROGATE_NULL,
    iso_utc_text,
    surrogate_key,
    utc_date,
    utc_timestamp_literal,
    utc_timestamp_text,
)
from shelftrack.functions.prices import (
    cents_to_dollars,
    discount_pct,
    multi_offer_flag,
    price_max,
    price_min,
)
from shelftrack.functions.text import product_url, run_output_name

__all__ = [
    "SURROGATE_NULL", "cents_to_dollars", "csv_cells", "discount_pct",
    "iso_utc_text", "multi_offer_flag", "price_max", "price_min",
    "product_url", "run_output_name", "surrogate_key", "utc_date", "utc_timestamp_literal",
    "utc_timestamp_text",
]
