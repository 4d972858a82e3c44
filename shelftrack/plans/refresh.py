"""The three scheduled jobs chained: extract, load, transform.

1. The extract job turns the archived pages into one snapshot CSV per run.
2. The load job takes those files together with the dropped CSV files (a
   crawled file whose name is already among the dropped ones is left to the
   dropped copy), validates, rejects and upserts them into the raw table,
   and updates the ledger.
3. The transform job rebuilds the marts from the new raw table and runs the
   declared checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrack.operators.upsert import write_raw_days
from shelftrack.plans.extract import run_crawl_archive
from shelftrack.plans.load import run_load
from shelftrack.plans.marts import build_marts
from shelftrack.schemas import RAW_COLUMNS
from shelftrack.session import job, scratch_dir
from shelftrack.sources.csv_files import read_csv_records
from shelftrack.tables import read_table


def refresh(spark: SparkSession, pages: DataFrame, dropped_lines: DataFrame, raw_path: str,
            ledger_path: str, out_dir: str) -> dict[str, DataFrame]:
    """Run extract, load and transform against the raw table and ledger at the given paths."""
    extracted = run_crawl_archive(spark, pages, f"{out_dir}/extract")
    crawled = read_csv_records(spark, extracted["csv_dir"])
    crawled = crawled.join(dropped_lines.select("file_name").distinct(), "file_name", "left_anti")
    lines = dropped_lines.select("file_name", "line_no", "line").unionByName(crawled)
    loaded = run_load(spark, lines, raw_path, ledger_path, f"{out_dir}/load")
    models = build_marts(spark, loaded["raw"].select(*RAW_COLUMNS), f"{out_dir}/marts")
    return {"crawl_summary": extracted["summary"], "load_metrics": loaded["metrics"], **models}


@job
def run_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_dir(spark, "refresh")
    write_raw_days(read_table(spark, data_dir, "raw_products").select(*RAW_COLUMNS), f"{out}/raw")
    read_table(spark, data_dir, "load_ledger").write.mode("overwrite").parquet(f"{out}/ledger")
    result = refresh(spark, read_table(spark, data_dir, "search_pages"),
                     read_table(spark, data_dir, "snapshot_csv_lines"),
                     f"{out}/raw", f"{out}/ledger", f"{out}/run")
    return result["quality_report"]
