"""Table-level jobs: data checks, row counts, CSV export, partitioned raw writes, profiling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.keys import iso_utc_text
from shelftrack.operators import quality as Q
from shelftrack.operators.profile import payload_key_profile, payload_key_search
from shelftrack.operators.upsert import PARTITION, is_partitioned_table, read_raw_table, with_partition, write_raw_days
from shelftrack.plans.marts import (
    dim_products,
    fct_price_snapshots,
    fct_review_snapshots,
    fct_stock_snapshots,
    price_intelligence,
    stg_products,
)
from shelftrack.schemas import RAW_COLUMNS
from shelftrack.session import job, scratch_dir
from shelftrack.sources.manifest import parse_category_manifest
from shelftrack.tables import TABLES, read_table

log = logging.getLogger(__name__)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row count of each table, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_table_csv(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as CSV with a header into ``folder``; returns its row count, taken while writing.

    Timestamps are written as ISO-8601 UTC text; quotes are doubled and
    multi-line values stay quoted, so the folder reads back losslessly.
    """
    cells = [iso_utc_text(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp"
             else F.col(f.name) for f in df.schema.fields]
    written = Observation()
    (df.select(*cells).observe(written, F.count(F.lit(1)).alias("row_count")).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder))
    return spark.createDataFrame([(written.get["row_count"],)], "row_count bigint")


def read_exported_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by :func:`export_table_csv` back, every value as text."""
    # Unquoted empty cells are NULL, quoted ones empty text: the two differ only if the
    # reader's mark for NULL is no empty text itself.
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("nullValue", "\u0001")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(folder))


def write_partitioned_raw(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write ``raw`` as one partition per UTC scrape day, clustered by category and product.

    Creates the folder when absent.  An existing target that is not
    partitioned by ``scrape_date`` is reported with a warning and left as is.
    Returns per day: rows and distinct products.
    """
    state = is_partitioned_table(spark, path)
    if state is False:
        log.warning("target %s exists and is not partitioned by %s; not replaced", path, PARTITION)
        report_from = with_partition(raw)
    else:
        write_raw_days(raw.select(*RAW_COLUMNS), path)
        report_from = read_raw_table(spark, path)
    return (report_from.groupBy(PARTITION)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("product_id").alias("products")))


# Entry points over a data folder --------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_products")


def _models(raw: DataFrame) -> dict[str, DataFrame]:
    stg = stg_products(raw)
    return {"stg_products": stg, "dim_products": dim_products(raw),
            "fct_price_snapshots": fct_price_snapshots(stg),
            "fct_stock_snapshots": fct_stock_snapshots(stg),
            "fct_review_snapshots": fct_review_snapshots(stg)}


@job
def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_not_null(stg_products(_raw(spark, data_dir)),
                            Q.DECLARED["stg_products"]["not_null"],
                            ["product_id", "scraped_at", "_source_file"])


@job
def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_unique(dim_products(_raw(spark, data_dir)), "product_key")


@job
def run_check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_unique_combination(stg_products(_raw(spark, data_dir)),
                                      ["product_id", "scraped_at"])


@job
def run_check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_accepted_range(stg_products(_raw(spark, data_dir)),
                                  Q.DECLARED["stg_products"]["range"],
                                  ["product_id", "scraped_at"])


@job
def run_check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_accepted_values(stg_products(_raw(spark, data_dir)),
                                   Q.DECLARED["stg_products"]["values"])


@job
def run_check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = fct_price_snapshots(stg_products(_raw(spark, data_dir)))
    preds = {c: F.col(c) >= 0 for c in Q.DECLARED["fct_price_snapshots"]["non_negative"]}
    return Q.check_expression(fact, preds, ["product_id", "scraped_at"])


@job
def run_check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(_raw(spark, data_dir))
    children = {k: m[k] for k in ("fct_price_snapshots", "fct_stock_snapshots",
                                  "fct_review_snapshots")}
    return Q.check_relationship(children, m["dim_products"], "product_id")


@job
def run_check_one_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_one_current_version(dim_products(_raw(spark, data_dir)))


@job
def run_check_review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_review_distribution(stg_products(_raw(spark, data_dir)))


@job
def run_check_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_source_freshness(_raw(spark, data_dir))


@job
def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _models(_raw(spark, data_dir))
    stored = scratch_dir(spark, "checks") + "/dim_products"  # many checks read the dimension
    m["dim_products"].write.parquet(stored)
    m["dim_products"] = spark.read.parquet(stored)
    m["price_intelli"] = price_intelligence(m["fct_price_snapshots"], m["dim_products"])
    return Q.quality_report(m)


@job
def run_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_row_counts({t: read_table(spark, data_dir, t) for t in TABLES})


@job
def run_export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_table_csv(spark, _raw(spark, data_dir), scratch_dir(spark, "export") + "/csv")


@job
def run_write_partitioned_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_partitioned_raw(spark, _raw(spark, data_dir), scratch_dir(spark, "raw") + "/table")


@job
def run_payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_key_profile(read_table(spark, data_dir, "search_pages"))


@job
def run_payload_key_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload_key_search(read_table(spark, data_dir, "search_pages"))


@job
def run_parse_category_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_category_manifest(read_table(spark, data_dir, "manifest_lines"))



# The same results stated in SQL over the stored tables (DuckDB dialect); tests compare them.

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in TABLES)

REQUIRED_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, product_id, scraped_at, _source_file FROM raw_products "
    f"WHERE {c} IS NULL"
    for c in ("product_id", "tsin", "title", "scraped_at", "_source_file", "_loaded_at"))

REPEATED_OBSERVATIONS_SQL = """
SELECT product_id, scraped_at, count(*) AS n_rows
FROM raw_products GROUP BY product_id, scraped_at HAVING count(*) > 1
"""

REVIEW_DISTRIBUTION_SQL = """
SELECT product_id, scraped_at, CAST(reviews AS INTEGER) AS reviews, CAST(star_sum AS INTEGER) AS star_sum
FROM (SELECT product_id, scraped_at, reviews,
             rating_1_star + rating_2_star + rating_3_star + rating_4_star + rating_5_star AS star_sum
      FROM raw_products) r
WHERE star_sum > reviews
"""
