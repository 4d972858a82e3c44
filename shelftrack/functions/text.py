"""Text expressions: product page address and per-run output file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftrack.functions.keys import utc_parts

DEFAULT_BASE_URL = "https://shop.example.com"


def product_url(slug: Column, product_id: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """``<base>/<slug>/PLID<id>``; NULL for a NULL or empty slug, or a NULL or 0 id."""
    guard = slug.isNotNull() & (slug != "") & product_id.isNotNull() & (product_id != 0)
    return F.when(guard, F.concat(F.lit(base_url + "/"), slug, F.lit("/PLID"),
                                  product_id.cast("string")))


def run_output_name(category_name: Column, category_slug: Column, run_time: Column) -> Column:
    """File name of a run's snapshot CSV: cleaned category name plus UTC start time.

    The name falls back to the slug when NULL or empty; it is lower-cased,
    apostrophes are dropped, every run of characters outside ``[a-z0-9]``
    becomes one ``_`` and ``_`` is trimmed from both ends.
    """
    name = F.when((category_name.isNull()) | (category_name == ""), category_slug) \
        .otherwise(category_name)
    cleaned = F.regexp_replace(F.replace(F.lower(name), F.lit("'"), F.lit("")), "[^a-z0-9]+", "_")
    cleaned = F.regexp_replace(cleaned, "^_+|_+$", "")
    p = utc_parts(run_time)
    stamp = F.concat(p["yyyy"], p["MM"], p["dd"], F.lit("_"), p["HH"], p["mm"], p["ss"])
    return F.concat(cleaned, F.lit("_"), stamp, F.lit(".csv"))
