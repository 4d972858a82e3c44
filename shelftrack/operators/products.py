"""Product result items: explode, flatten to the 28-field snapshot, first-seen dedup.

Items are exploded and flattened row by row next to the scan (no shuffle of
response bodies); only the flat fields meet the per-run chain, which is one
row per run.  First-seen deduplication is a grouped ``min`` over
``(page_no, pos, ...)`` so Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.prices import discount_pct, multi_offer_flag, price_max, price_min
from shelftrack.functions.text import DEFAULT_BASE_URL, product_url
from shelftrack.operators.page_chain import DEFAULT_MAX_PAGES, page_outline, run_chain
from shelftrack.schemas import SNAPSHOT_COLUMNS
from shelftrack.sources.search_pages import RESULTS_PATH, vget, with_document

PRODUCT_TYPE = "product_views"
PV = "$.product_views"

# Item fields read from each product result: (column, JSON path under product_views, type).
ITEM_FIELDS: list[tuple[str, str, str]] = [
    ("product_id", ".core.id", "bigint"),
    ("title", ".core.title", "string"),
    ("brand", ".core.brand", "string"),
    ("slug", ".core.slug", "string"),
    ("tsin", ".buybox_summary.tsin", "bigint"),
    ("offer_id", ".buybox_summary.product_id", "bigint"),
    ("prices", ".buybox_summary.prices", "array<double>"),
    ("listing_price", ".buybox_summary.listing_price", "double"),
    ("pretty_price", ".buybox_summary.pretty_price", "string"),
    ("is_preorder", ".buybox_summary.is_preorder", "boolean"),
    ("in_stock", ".stock_availability_summary.is_in_stock", "boolean"),
    ("stock_status", ".stock_availability_summary.status", "string"),
    ("rating", ".review_summary.star_rating", "double"),
    ("reviews", ".review_summary.review_count", "bigint"),
] + [(f"rating_{i}_star", f".review_summary.distribution.num_{i}_star_ratings", "bigint")
     for i in range(1, 6)]


def item_field(item: Column, name: str) -> Column:
    for col_name, path, type_ in ITEM_FIELDS:
        if col_name == name:
            return vget(item, PV + path, type_)
    raise KeyError(name)


def result_elements(pages: DataFrame) -> DataFrame:
    """One row per element of each page's results: ``run_id, page_no, pos, item`` (variant)."""
    return (with_document(pages)
            .select("run_id", "page_no",
                    F.posexplode(vget(F.col("doc"), RESULTS_PATH, "array<variant>")).alias("pos", "item")))


def accepted(elements: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep elements of pages inside their run's accepted chain and add the run context."""
    ctx = runs.select("run_id", "pages_accepted", "department_slug", "category_slug",
                      "scraped_at", "department_name", "category_name")
    return (elements.join(ctx, "run_id")
            .filter(F.col("page_no") <= F.col("pages_accepted"))
            .drop("pages_accepted"))


def snapshot_fields(item: Column, base_url: str = DEFAULT_BASE_URL) -> list[Column]:
    """The item-derived snapshot columns (everything but the run context)."""
    prices = item_field(item, "prices")
    low = price_min(prices)
    pid = item_field(item, "product_id")
    slug = item_field(item, "slug")
    return [
        pid.alias("product_id"),
        item_field(item, "tsin").alias("tsin"),
        item_field(item, "offer_id").alias("offer_id"),
        item_field(item, "title").alias("title"),
        item_field(item, "brand").alias("brand"),
        slug.alias("slug"),
        product_url(slug, pid, base_url).alias("product_url"),
        low.alias("price_min"),
        price_max(prices).alias("price_max"),
        item_field(item, "listing_price").alias("listing_price"),
        item_field(item, "pretty_price").alias("pretty_price"),
        discount_pct(low, item_field(item, "listing_price")).alias("discount_pct"),
        multi_offer_flag(prices).alias("is_multi_offer"),
        item_field(item, "in_stock").alias("in_stock"),
        item_field(item, "stock_status").alias("stock_status"),
        item_field(item, "is_preorder").alias("is_preorder"),
        item_field(item, "rating").alias("rating"),
        item_field(item, "reviews").alias("reviews"),
        *[item_field(item, f"rating_{i}_star").alias(f"rating_{i}_star") for i in range(1, 6)],
    ]


def product_items(pages: DataFrame, runs: DataFrame | None = None,
                  max_pages: int = DEFAULT_MAX_PAGES, base_url: str = DEFAULT_BASE_URL,
                  dedup_pages: bool = True) -> DataFrame:
    """Flattened product results of accepted pages, keyed by ``(run_id, page_no, pos)``.

    ``item`` keeps the element as JSON text.  With ``dedup_pages`` a page
    archived twice contributes once; callers that deduplicate by product
    anyway can skip that shuffle.
    """
    if runs is None:
        runs = run_chain(page_outline(pages), max_pages)
    item = F.col("item")
    flat = (result_elements(pages)
            .filter(vget(item, "$.type", "string") == F.lit(PRODUCT_TYPE))
            .select("run_id", "page_no", "pos", F.to_json(item).alias("item"),
                    *snapshot_fields(item, base_url)))
    if dedup_pages:
        flat = flat.dropDuplicates(["run_id", "page_no", "pos"])
    return accepted(flat, runs)


def flatten_products(pages: DataFrame, runs: DataFrame | None = None,
                     max_pages: int = DEFAULT_MAX_PAGES,
                     base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The 28-field snapshot of every product item on accepted pages."""
    items = product_items(pages, runs, max_pages, base_url)
    return items.select("run_id", "page_no", "pos", *SNAPSHOT_COLUMNS)


def explode_product_results(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """One row per ``product_views`` element of an accepted page, with its 0-based position."""
    return product_items(pages, None, max_pages).select(
        "run_id", "page_no", "pos", "product_id", "item")


def dedup_first_seen(items: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop NULL ids and keep each product's first appearance within its run.

    The kept row has the smallest ``(page_no, pos)``; exact copies of a page
    tie only with themselves, so the result is deterministic.
    """
    payload = [c for c in (columns or items.columns)
               if c not in ("run_id", "product_id", "page_no", "pos")]
    first = F.min(F.struct("page_no", "pos", *payload)).alias("first")
    return (items.filter(F.col("product_id").isNotNull())
            .groupBy("run_id", "product_id").agg(first)
            .select("run_id", "product_id", "first.*"))


def first_seen_items(pages: DataFrame, runs: DataFrame | None = None,
                     max_pages: int = DEFAULT_MAX_PAGES,
                     base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Deduplicated snapshots: one row per ``(run_id, product_id)`` with page and position."""
    items = product_items(pages, runs, max_pages, base_url, dedup_pages=False).drop("item")
    return dedup_first_seen(items)


def compact_listing_10(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The older ten-column listing per run, from the first-seen items."""
    return first_seen_items(pages, base_url=base_url).select(
        "run_id", "product_id", "title", "brand", "price_min", "price_max", "pretty_price",
        "rating", "reviews", "in_stock", "product_url")


def compact_listing_7(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
                      base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The oldest seven-column listing: every element of accepted pages, whatever its type.

    A NULL id prints as ``None`` in the URL, and all NULL ids of a run count as
    one product, so one NULL-id row can remain per run.
    """
    runs = run_chain(page_outline(pages), max_pages)
    item = F.col("item")
    pid = item_field(item, "product_id")
    slug = item_field(item, "slug")
    url = F.when(slug.isNotNull() & (slug != ""), F.concat(
        F.lit(base_url + "/"), slug, F.lit("/PLID"), F.coalesce(pid.cast("string"), F.lit("None"))))
    rows = (result_elements(pages)
            .select("run_id", "page_no", "pos", pid.alias("product_id"),
                    item_field(item, "title").alias("title"),
                    item_field(item, "brand").alias("brand"),
                    item_field(item, "pretty_price").alias("price"),
                    item_field(item, "rating").alias("rating"),
                    item_field(item, "reviews").alias("reviews"),
                    url.alias("product_url")))
    rows = accepted(rows, runs)
    first = F.min(F.struct("page_no", "pos", "title", "brand", "price", "rating", "reviews",
                           "product_url")).alias("first")
    return (rows.groupBy("run_id", "product_id").agg(first)
            .select("run_id", "product_id", "first.title", "first.brand", "first.price",
                    "first.rating", "first.reviews", "first.product_url"))


def extended_attributes(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """First badge, image list, distribution-centre count and delivery estimate per item."""
    runs = run_chain(page_outline(pages), max_pages)
    item = F.col("item")
    images = F.coalesce(vget(item, PV + ".gallery.images", "array<variant>"), F.array())
    image_text = F.transform(images, lambda e: F.coalesce(vget(e, "$", "string"), F.to_json(e)))
    first_badge = F.try_variant_get(item, PV + ".badges.entries[0]", "variant")
    rows = (result_elements(pages)
            .filter(vget(item, "$.type", "string") == F.lit(PRODUCT_TYPE))
            .select("run_id", "page_no", "pos",
                    F.to_json(first_badge).alias("first_badge"),
                    image_text.alias("images"),
                    F.coalesce(F.array_size(vget(
                        item, PV + ".stock_availability_summary.distribution_centres",
                        "array<variant>")), F.lit(0)).alias("n_distribution_centres"),
                    vget(item, PV + ".stock_availability_summary.estimated_delivery",
                         "string").alias("estimated_delivery"))
            .dropDuplicates(["run_id", "page_no", "pos"]))
    return accepted(rows, runs).select(
        "run_id", "page_no", "pos", "first_badge", "images",
        F.size("images").alias("n_images"), "n_distribution_centres", "estimated_delivery")
