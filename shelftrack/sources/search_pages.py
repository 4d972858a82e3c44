"""Archived search response pages: JSON parsing and page labels.

A page row carries ``run_id, department_slug, category_slug, scraped_at,
page_no, http_status, body``.  The body is parsed once into a ``VARIANT`` and
every field is read from it with ``try_variant_get``, so a missing key, a JSON
``null`` or a value reached through a non-object gives NULL instead of an
error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_COLUMNS = ["run_id", "department_slug", "category_slug", "scraped_at", "page_no",
                "http_status", "body"]

RESULTS_PATH = "$.sections.products.results"
PAGING_PATH = "$.sections.products.paging"
CURSOR_PATH = "$.sections.products.paging.next_is_after"
CRUMBS_PATH = "$.sections.breadcrumbs.results"

# Stands behind the body in a list of two; a body with text after its document breaks the list.
END_MARK = "end of page"

OK, HTTP_ERROR, INVALID_JSON, BAD_SHAPE = "ok", "http_error", "invalid_json", "bad_shape"


def vget(v: Column, path: str, type_: str = "variant") -> Column:
    """Field of a variant by JSON path, NULL when missing, null or of another type."""
    got = F.try_variant_get(v, path, type_)
    if type_ == "variant":
        return F.when(~F.is_variant_null(got), got)
    return got


def page_status(http_status: Column, doc: Column) -> Column:
    """``http_error``, ``invalid_json``, ``bad_shape`` or ``ok`` for one page."""
    shaped = vget(doc, RESULTS_PATH).isNotNull() & vget(doc, PAGING_PATH).isNotNull()
    return (F.when(http_status >= 400, F.lit(HTTP_ERROR))
            .when(doc.isNull(), F.lit(INVALID_JSON))
            .when(~shaped, F.lit(BAD_SHAPE))
            .otherwise(F.lit(OK)))


def with_document(pages: DataFrame) -> DataFrame:
    """Add ``doc``: the body parsed as a variant, NULL unless it is one valid JSON document.

    The parser alone would ignore text after the document.  Of a repeated key, the last
    value counts.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{END_MARK}"]')))
    alone = ((F.try_variant_get("_listed", "$[1]", "string") == END_MARK)
             & F.try_variant_get("_listed", "$[2]", "variant").isNull())
    return (pages.withColumn("_listed", listed)
            .withColumn("doc", F.when(alone, F.try_variant_get("_listed", "$[0]", "variant")))
            .drop("_listed"))


def label_pages(pages: DataFrame) -> DataFrame:
    """Label each page and read its next cursor and result count (one row per input row)."""
    doc = F.col("doc")
    status = F.col("page_status")
    return (with_document(pages)
            .withColumn("page_status", page_status(F.col("http_status"), doc))
            .withColumn("next_cursor", F.when(status == OK, vget(doc, CURSOR_PATH, "string")))
            .withColumn("n_results", F.when(
                status == OK, F.array_size(vget(doc, RESULTS_PATH, "array<variant>")))))


def scan_search_pages(pages: DataFrame) -> DataFrame:
    """Every archived page with its label, next cursor and number of results."""
    return label_pages(pages).select(
        "run_id", "page_no", "scraped_at", "department_slug", "category_slug",
        "http_status", "page_status", "next_cursor", "n_results")


def breadcrumb_name(doc: Column, filter_name: str) -> Column:
    """Display value of the last breadcrumb whose filter name is exactly ``filter_name``.

    The last match wins even when its value is NULL; no match gives NULL.
    """
    crumbs = F.coalesce(vget(doc, CRUMBS_PATH, "array<variant>"), F.array())
    pairs = F.transform(crumbs, lambda e: F.struct(
        vget(e, "$.breadcrumb.filter_name", "string").alias("f"),
        vget(e, "$.breadcrumb.display_value", "string").alias("v")))
    matches = F.filter(pairs, lambda p: p["f"] == F.lit(filter_name))
    return F.get(matches, F.size(matches) - 1)["v"]


def page_fingerprint(pages: DataFrame) -> Column:
    """SHA-256 of a page row's values; equal rows have equal fingerprints."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in PAGE_COLUMNS])), 256)
