"""Stopping each crawl run's page chain the way the live crawler would have.

Per run, pages are visited in ``page_no`` order from 1.  A missing page stops
the run with ``missing_page`` and a page that is not ``ok`` with ``bad_page``;
neither is accepted.  An ok page is accepted, then the run stops with
``no_cursor`` when its cursor is NULL or empty, ``repeated_cursor`` when an
earlier accepted page had the same cursor, or ``page_cap`` at ``max_pages``.

Instead of walking pages one by one, each stop condition is evaluated for
every page at once and the run stops at the smallest page where any holds:
every page before that one satisfied none, so it was accepted and continued.
All work is keyed by ``run_id``; a run holds at most a few hundred pages, so
no key is hot even when one category dominates the listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.sources.search_pages import (
    OK,
    breadcrumb_name,
    label_pages,
    page_fingerprint,
)

DEFAULT_MAX_PAGES = 200

MISSING_PAGE, BAD_PAGE = "missing_page", "bad_page"
NO_CURSOR, REPEATED_CURSOR, PAGE_CAP = "no_cursor", "repeated_cursor", "page_cap"


def page_outline(pages: DataFrame) -> DataFrame:
    """One row per ``(run_id, page_no)``: label, cursor and page-level breadcrumbs.

    Exactly repeated archive rows count once; a page archived with differing
    contents is a conflict and counts as a bad page.  Only small columns leave
    this step, never the response bodies.
    """
    labeled = (label_pages(pages)
               .withColumn("fp", page_fingerprint(pages))
               .withColumn("department_name", breadcrumb_name(F.col("doc"), "Type"))
               .withColumn("category_name", breadcrumb_name(F.col("doc"), "Category"))
               .select("run_id", "page_no", "department_slug", "category_slug", "scraped_at",
                       "page_status", "next_cursor", "fp", "department_name", "category_name"))
    return (labeled
            .repartition("run_id")
            .groupBy("run_id", "page_no")
            .agg(F.min("fp").alias("fp_lo"), F.max("fp").alias("fp_hi"),
                 *[F.first(c).alias(c) for c in (
                     "department_slug", "category_slug", "scraped_at", "page_status",
                     "next_cursor", "department_name", "category_name")])
            .withColumn("page_status", F.when(F.col("fp_lo") != F.col("fp_hi"), F.lit("conflict"))
                        .otherwise(F.col("page_status")))
            .drop("fp_lo", "fp_hi"))


def run_chain(outline: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """One row per run: slugs, start time, stop point and page-one breadcrumb names."""
    by_run = Window.partitionBy("run_id").orderBy("page_no")
    by_cursor = Window.partitionBy("run_id", "next_cursor")
    ok = F.col("page_status") == OK
    cursor = F.col("next_cursor")
    has_cursor = cursor.isNotNull() & (cursor != "")
    page = F.col("page_no")
    pages = (outline
             .filter(page >= 1)
             .withColumn("rn", F.row_number().over(by_run))
             .withColumn("first_seen", F.min(F.when(ok & has_cursor, page)).over(by_cursor)))
    runs = pages.groupBy("run_id").agg(
        F.first("department_slug").alias("department_slug"),
        F.first("category_slug").alias("category_slug"),
        F.first("scraped_at").alias("scraped_at"),
        F.coalesce(F.min(F.when(page != F.col("rn"), F.col("rn"))),
                   F.count(F.lit(1)) + 1).cast("int").alias("missing_at"),
        F.min(F.when(~ok, page)).alias("bad_at"),
        F.min(F.when(ok & ~has_cursor, page)).alias("nocursor_at"),
        F.min(F.when(ok & has_cursor & (page > F.col("first_seen")), page)).alias("repeat_at"),
        F.max(F.when(page == 1, F.struct("department_name", "category_name"))).alias("first_page"),
    )
    stop = F.least("missing_at", "bad_at", "nocursor_at", "repeat_at", F.lit(max_pages))
    reason = (F.when(F.col("stop_page") == F.col("missing_at"), F.lit(MISSING_PAGE))
              .when(F.col("stop_page") == F.col("bad_at"), F.lit(BAD_PAGE))
              .when(F.col("stop_page") == F.col("nocursor_at"), F.lit(NO_CURSOR))
              .when(F.col("stop_page") == F.col("repeat_at"), F.lit(REPEATED_CURSOR))
              .otherwise(F.lit(PAGE_CAP)))
    accepted = F.when(F.col("stop_reason").isin(MISSING_PAGE, BAD_PAGE), F.col("stop_page") - 1) \
        .otherwise(F.col("stop_page"))
    return (runs
            .withColumn("stop_page", stop.cast("int"))
            .withColumn("stop_reason", reason)
            .withColumn("pages_accepted", accepted.cast("int"))
            .withColumn("department_name", F.when(F.col("pages_accepted") >= 1,
                                                  F.col("first_page.department_name")))
            .withColumn("category_name", F.when(F.col("pages_accepted") >= 1,
                                                F.col("first_page.category_name")))
            .select("run_id", "department_slug", "category_slug", "scraped_at",
                    "pages_accepted", "stop_reason", "stop_page",
                    "department_name", "category_name"))


def accept_page_chain(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per run: pages accepted (pages 1..n), why the run stopped and at which page."""
    return run_chain(page_outline(pages), max_pages).select(
        "run_id", "pages_accepted", "stop_reason", "stop_page")


def breadcrumb_names(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Department and category names of each run, from its first page when accepted."""
    return run_chain(page_outline(pages), max_pages).select(
        "run_id", "department_name", "category_name")
