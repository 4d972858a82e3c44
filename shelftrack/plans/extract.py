"""Extract job: archived search pages to one deduplicated snapshot CSV per crawl run.

``S1 -> chain -> flatten -> first-seen dedup -> CSV`` is one lazy plan over
all runs.  The deduplicated snapshots are written once as Parquet (cutting
the lineage and giving every later step one input), then the per-run CSV
files and the crawl summary are produced from that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.keys import iso_utc_text
from shelftrack.functions.text import DEFAULT_BASE_URL, run_output_name
from shelftrack.operators.page_chain import (
    DEFAULT_MAX_PAGES,
    NO_CURSOR,
    accept_page_chain,
    breadcrumb_names,
    page_outline,
    run_chain,
)
from shelftrack.operators.products import (
    compact_listing_7,
    compact_listing_10,
    explode_product_results,
    extended_attributes,
    first_seen_items,
    flatten_products,
    product_items,
)
from shelftrack.schemas import BOOLEAN_COLUMNS, INTEGER_COLUMNS, SNAPSHOT_COLUMNS
from shelftrack.session import job, scratch_dir
from shelftrack.sources.search_pages import scan_search_pages
from shelftrack.sources.run_files import (
    FILE_COL,
    HAS_ROW_COL,
    ORDER_COL,
    bool_text,
    write_named_csv_files,
)
from shelftrack.tables import read_table


def runs_with_names(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """The per-run chain plus the run's output file name."""
    runs = run_chain(page_outline(pages), max_pages)
    return runs.withColumn("output_file", run_output_name(
        F.col("category_name"), F.col("category_slug"), F.col("scraped_at")))


def run_output_names(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """``(run_id, output_file)`` for every run."""
    return runs_with_names(pages, max_pages).select("run_id", "output_file")


def snapshot_rows(pages: DataFrame, runs: DataFrame | None = None,
                  max_pages: int = DEFAULT_MAX_PAGES,
                  base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One 28-column snapshot per product per run, with page, position and output file."""
    if runs is None:
        runs = runs_with_names(pages, max_pages)
    items = first_seen_items(pages, runs, max_pages, base_url)
    return items.join(runs.select("run_id", "output_file"), "run_id") \
        .select("run_id", *SNAPSHOT_COLUMNS, "output_file", "page_no", "pos")


def crawl_summary(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Per run: pages accepted, stop reason, snapshot rows and whether it completed."""
    runs = run_chain(page_outline(pages), max_pages)
    counts = first_seen_items(pages, runs, max_pages).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"))
    return summarize_runs(runs, counts)


def summarize_runs(runs: DataFrame, counts: DataFrame) -> DataFrame:
    return (runs.join(counts, "run_id", "left")
            .select("run_id", "department_slug", "category_slug", "pages_accepted",
                    "stop_reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    (F.col("stop_reason") == NO_CURSOR).alias("complete")))


def crawl_totals(summary: DataFrame) -> DataFrame:
    """Overall outcome: runs, complete and truncated runs, rows written."""
    return (summary.agg(F.count(F.lit(1)).alias("runs"),
                        F.count_if("complete").alias("complete_runs"),
                        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
            .select("runs", "complete_runs",
                    (F.col("runs") - F.col("complete_runs")).alias("truncated_runs"),
                    "rows", (F.col("complete_runs") == F.col("runs")).alias("all_complete")))


def crawl_summary_by_category(manifest: DataFrame, summary: DataFrame) -> DataFrame:
    """Per manifest category: archived runs, complete runs and snapshot rows."""
    cats = manifest.select("department_slug", "category_slug").distinct()
    per_cat = summary.groupBy("department_slug", "category_slug").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_if("complete").alias("complete_runs"),
        F.sum("rows").alias("rows"))
    return (cats.join(per_cat, ["department_slug", "category_slug"], "left")
            .select("department_slug", "category_slug",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("runs", "complete_runs", "rows")]))


def attach_run_context(pages: DataFrame, manifest: DataFrame,
                       max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Each run with its slugs, start time, page-one names and the manifest's display name.

    A pair listed more than once takes its smallest non-NULL name; a missing
    entry or a NULL name falls back to the category slug.
    """
    runs = run_chain(page_outline(pages), max_pages)
    names = (manifest.groupBy("department_slug", "category_slug")
             .agg(F.min("name").alias("manifest_name"), F.lit(True).alias("in_manifest")))
    return (runs.join(names, ["department_slug", "category_slug"], "left")
            .select("run_id", "department_slug", "category_slug", "scraped_at",
                    "department_name", "category_name",
                    F.coalesce("manifest_name", "category_slug").alias("manifest_name"),
                    F.coalesce("in_manifest", F.lit(False)).alias("in_manifest")))


def csv_ready(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows for the CSV writer: text cells plus one header-only marker per empty run."""
    cells = []
    for c in SNAPSHOT_COLUMNS:
        if c in BOOLEAN_COLUMNS:
            cells.append(bool_text(F.col(c)).alias(c))
        elif c in INTEGER_COLUMNS:
            cells.append(F.col(c).cast("string").alias(c))
        elif c == "scraped_at":
            cells.append(iso_utc_text(F.col(c)).alias(c))
        else:
            cells.append(F.col(c))
    data = snapshots.select(F.col("output_file").alias(FILE_COL), F.lit(True).alias(HAS_ROW_COL),
                            (F.col("page_no").cast("long") * 1000000 + F.col("pos")).alias(ORDER_COL), *cells)
    empty = (runs.select("run_id", "output_file")
             .join(snapshots.select("run_id").distinct(), "run_id", "left_anti")
             .select(F.col("output_file").alias(FILE_COL), F.lit(False).alias(HAS_ROW_COL),
                     F.lit(0).cast("long").alias(ORDER_COL),
                     *[F.lit(None).cast(data.schema[c].dataType).alias(c) for c in SNAPSHOT_COLUMNS]))
    return data.unionByName(empty)


def write_snapshot_csv(snapshots: DataFrame, runs: DataFrame, folder: str) -> DataFrame:
    """Write one UTF-8 CSV with header per run into ``folder``; lazy ``(output_file, records)``."""
    return write_named_csv_files(csv_ready(snapshots, runs), folder, SNAPSHOT_COLUMNS)


def run_crawl_archive(spark: SparkSession, pages: DataFrame, out_dir: str,
                      max_pages: int = DEFAULT_MAX_PAGES,
                      base_url: str = DEFAULT_BASE_URL) -> dict[str, DataFrame]:
    """Whole extract job; writes under ``out_dir`` and returns its tables.

    ``out_dir/runs`` (per-run chain), ``out_dir/snapshots`` (Parquet),
    ``out_dir/csv`` (one CSV per run) and ``out_dir/summary`` (crawl summary).
    """
    runs = runs_with_names(pages, max_pages)
    runs.write.mode("overwrite").parquet(f"{out_dir}/runs")
    runs = spark.read.parquet(f"{out_dir}/runs")
    snapshot_rows(pages, runs, max_pages, base_url).write.mode("overwrite") \
        .parquet(f"{out_dir}/snapshots")
    snapshots = spark.read.parquet(f"{out_dir}/snapshots")
    write_snapshot_csv(snapshots, runs, f"{out_dir}/csv").write.mode("overwrite") \
        .parquet(f"{out_dir}/files")
    counts = snapshots.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    summarize_runs(runs, counts).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return {
        "runs": runs,
        "snapshots": snapshots,
        "files": spark.read.parquet(f"{out_dir}/files"),
        "summary": spark.read.parquet(f"{out_dir}/summary"),
        "csv_dir": f"{out_dir}/csv",
    }


# Entry points over a data folder --------------------------------------------------------

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


@job
def run_crawl_archive_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_crawl_archive(spark, _pages(spark, data_dir), scratch_dir(spark, "crawl"))
    return out["snapshots"].select("run_id", *SNAPSHOT_COLUMNS, "output_file")


@job
def run_write_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_crawl_archive(spark, _pages(spark, data_dir), scratch_dir(spark, "crawl"))
    return out["files"]


@job
def run_crawl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_summary(_pages(spark, data_dir))


@job
def run_crawl_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_totals(crawl_summary(_pages(spark, data_dir)))


@job
def run_crawl_summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_summary_by_category(read_table(spark, data_dir, "category_manifest"),
                                     crawl_summary(_pages(spark, data_dir)))


@job
def run_attach_run_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_run_context(_pages(spark, data_dir),
                              read_table(spark, data_dir, "category_manifest"))


@job
def run_run_output_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_output_names(_pages(spark, data_dir))


@job
def run_scan_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_search_pages(_pages(spark, data_dir))


@job
def run_accept_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return accept_page_chain(_pages(spark, data_dir))


@job
def run_breadcrumb_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return breadcrumb_names(_pages(spark, data_dir))


@job
def run_explode_product_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_product_results(_pages(spark, data_dir))


@job
def run_flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_products(_pages(spark, data_dir))


@job
def run_dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_seen_items(_pages(spark, data_dir)).select("run_id", "product_id", "page_no", "pos")


@job
def run_compact_listing_10(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_listing_10(_pages(spark, data_dir))


@job
def run_compact_listing_7(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_listing_7(_pages(spark, data_dir))


@job
def run_extended_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return extended_attributes(_pages(spark, data_dir))


def _item_columns(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return product_items(_pages(spark, data_dir)).select("run_id", "page_no", "pos", *cols)


@job
def run_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _item_columns(spark, data_dir, "price_min", "price_max")


@job
def run_multi_offer_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _item_columns(spark, data_dir, "is_multi_offer")


@job
def run_discount_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _item_columns(spark, data_dir, "discount_pct")


@job
def run_product_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return _item_columns(spark, data_dir, "product_url")
