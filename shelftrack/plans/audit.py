"""Load audits: what became of each snapshot file, from crawl to raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelftrack.functions.keys import utc_timestamp_literal
from shelftrack.operators.incremental import hours_between
from shelftrack.plans.load import DEFAULT_TARGET, FAILED, MERGED
from shelftrack.session import job
from shelftrack.tables import read_table

#: Hours from crawl to merged load after which a file counts as late, and as stuck.
WARN_HOURS, ERROR_HOURS = 26, 50
DEFAULT_AS_OF = "2026-12-29 00:00:00"


def load_ledger_history(log: DataFrame) -> DataFrame:
    """One row per state that a file went through for a target, in order.

    A load run writes the same state again after each chunk of rows; these writes are one
    state.  The same state in another run is a new one.
    """
    file = ["file_name", "target"]
    order = F.struct("logged_at", "entry_id")
    in_order = Window.partitionBy(*file).orderBy("logged_at", "entry_id")
    state = F.struct("status", "load_run")
    starts = (~state.eqNullSafe(F.lag(state).over(in_order))).cast("long")
    numbered = (log.dropDuplicates(["entry_id"]).withColumn("starts", starts)
                .withColumn("change_no", F.sum("starts").over(in_order)))
    states = numbered.groupBy(*file, "change_no").agg(
        F.min_by(F.struct("load_run", "logged_at", "status"), order).alias("first"),
        F.max_by(F.struct("rows_inserted", "rows_failed", "last_error"), order).alias("last"))
    by_change = Window.partitionBy(*file).orderBy("change_no")
    earlier = by_change.rowsBetween(Window.unboundedPreceding, -1)
    return states.select(
        *file, "change_no", "first.load_run", F.col("first.logged_at").alias("changed_at"),
        F.lag("first.status").over(by_change).alias("previous_status"), "first.status",
        "last.rows_inserted", "last.rows_failed", "last.last_error",
        F.count_if(F.col("first.status") == FAILED).over(earlier).alias("failures_before"))


def load_latency(arrivals: DataFrame, log: DataFrame, as_of=DEFAULT_AS_OF,
                 target: str = DEFAULT_TARGET) -> DataFrame:
    """Per dropped file: when it was crawled, dropped and first merged, and how long that took.

    The crawl time is the one in the file's name.  Files not merged yet age until ``as_of``.
    """
    now = as_of if isinstance(as_of, F.Column) else utc_timestamp_literal(as_of)
    stamp = F.regexp_extract("file_name", r"_([0-9]{8}_[0-9]{6})\.csv\z", 1)
    merged = (log.where((F.col("target") == target) & (F.col("status") == MERGED))
              .groupBy("file_name").agg(F.min("logged_at").alias("merged_at")))
    age = F.col("age_hours")
    return (arrivals.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
            .join(merged, "file_name", "left")
            .withColumn("crawled_at", F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd_HHmmssX")))
            .withColumn("age_hours", hours_between(F.coalesce("merged_at", now), F.col("crawled_at")))
            .select("file_name", "crawled_at", "arrived_at", "merged_at", "age_hours",
                    F.when(age > ERROR_HOURS, "error").when(age > WARN_HOURS, "warn")
                    .when(age.isNotNull(), "pass").alias("status")))


def reconcile_loads(lines: DataFrame, ledger: DataFrame, raw: DataFrame,
                    target: str = DEFAULT_TARGET) -> DataFrame:
    """Per file: its records, its ledger entry and its rows in the raw table, with what is amiss."""
    files = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("file_records"))
    entries = ledger.where(F.col("target") == target).groupBy("file_name").agg(
        F.max(F.struct("updated_at", "status", "rows_inserted")).alias("entry")).select(
        "file_name", F.col("entry.status").alias("ledger_status"), F.col("entry.rows_inserted").alias("ledger_rows"))
    # Counting per key first spreads the rows of one large file over all tasks.
    stored = (raw.groupBy(F.col("_source_file").alias("file_name"), "product_id", "scraped_at")
              .agg(F.count("*").alias("n"))
              .groupBy("file_name").agg(F.sum("n").alias("table_rows"), F.count("*").alias("table_keys")))
    merged = F.coalesce(F.col("ledger_status") == MERGED, F.lit(False))
    rows, keys = F.col("table_rows"), F.col("table_keys")
    finding = (F.when(~merged & (rows > 0), "unrecorded").when(~merged, "not_loaded")
               .when((F.col("ledger_rows") > 0) & (rows == 0), "lost")
               .when(rows > keys, "repeated")
               .when(~keys.eqNullSafe(F.col("ledger_rows")), "count_differs").otherwise("ok"))
    return (files.join(entries, "file_name", "full").join(stored, "file_name", "full")
            .fillna(0, ["table_rows", "table_keys"])
            .select("file_name", "file_records", "ledger_status", "ledger_rows", "table_rows", "table_keys",
                    finding.alias("finding")))


@job
def run_load_ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ledger_history(read_table(spark, data_dir, "load_log"))


@job
def run_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_latency(read_table(spark, data_dir, "snapshot_file_arrivals"), read_table(spark, data_dir, "load_log"))


@job
def run_reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_loads(*(read_table(spark, data_dir, t)
                             for t in ("snapshot_csv_lines", "load_ledger", "raw_products")))


# The same results stated in SQL over the stored tables (DuckDB dialect); tests compare them.

LOAD_LEDGER_HISTORY_SQL = """
WITH entries AS (SELECT DISTINCT ON (entry_id) * FROM load_log),
marked AS (
    SELECT *, lag(status) OVER w IS DISTINCT FROM status OR lag(load_run) OVER w IS DISTINCT FROM load_run AS starts
    FROM entries WINDOW w AS (PARTITION BY file_name, target ORDER BY logged_at, entry_id)),
numbered AS (
    SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (
        PARTITION BY file_name, target ORDER BY logged_at, entry_id) AS BIGINT) AS change_no
    FROM marked),
states AS (
    SELECT file_name, target, change_no, max(load_run) AS load_run, min(logged_at) AS changed_at,
           max(status) AS status,
           last(rows_inserted ORDER BY logged_at, entry_id) AS rows_inserted,
           last(rows_failed ORDER BY logged_at, entry_id) AS rows_failed,
           last(last_error ORDER BY logged_at, entry_id) AS last_error
    FROM numbered GROUP BY file_name, target, change_no)
SELECT file_name, target, change_no, load_run, changed_at,
       lag(status) OVER (PARTITION BY file_name, target ORDER BY change_no) AS previous_status,
       status, rows_inserted, rows_failed, last_error,
       (SELECT count(*) FROM states e WHERE e.file_name = s.file_name AND e.target = s.target
        AND e.change_no < s.change_no AND e.status = 'failed') AS failures_before
FROM states s
"""

LOAD_LATENCY_SQL = f"""
WITH files AS (
    SELECT file_name, min(arrived_at) AS arrived_at,
           timezone('UTC', try_strptime(regexp_extract(file_name, '_([0-9]{{8}}_[0-9]{{6}})\\.csv$', 1),
                                        '%Y%m%d_%H%M%S')) AS crawled_at
    FROM snapshot_file_arrivals GROUP BY file_name),
merges AS (
    SELECT file_name, min(logged_at) AS merged_at FROM load_log
    WHERE target = '{DEFAULT_TARGET}' AND status = '{MERGED}' GROUP BY file_name),
aged AS (
    SELECT file_name, crawled_at, arrived_at, merged_at,
           (epoch_us(coalesce(merged_at, TIMESTAMPTZ '{DEFAULT_AS_OF}+00:00')) - epoch_us(crawled_at)) / 3.6e9 AS age_hours
    FROM files LEFT JOIN merges USING (file_name))
SELECT *, CASE WHEN age_hours > {ERROR_HOURS} THEN 'error' WHEN age_hours > {WARN_HOURS} THEN 'warn'
               WHEN age_hours IS NOT NULL THEN 'pass' END AS status
FROM aged
"""

RECONCILE_LOADS_SQL = f"""
WITH names AS (
    SELECT file_name FROM snapshot_csv_lines UNION SELECT _source_file FROM raw_products
    UNION SELECT file_name FROM load_ledger WHERE target = '{DEFAULT_TARGET}'),
files AS (SELECT file_name, count(*) FILTER (line_no > 1) AS file_records FROM snapshot_csv_lines GROUP BY file_name),
stored AS (
    SELECT _source_file AS file_name, count(*) AS table_rows, count(DISTINCT (product_id, scraped_at)) AS table_keys
    FROM raw_products GROUP BY _source_file),
joined AS (
    SELECT file_name, file_records, l.status AS ledger_status, l.rows_inserted AS ledger_rows,
           coalesce(table_rows, 0) AS table_rows, coalesce(table_keys, 0) AS table_keys
    FROM names LEFT JOIN files USING (file_name) LEFT JOIN stored USING (file_name)
    LEFT JOIN (SELECT DISTINCT * FROM load_ledger WHERE target = '{DEFAULT_TARGET}') l USING (file_name))
SELECT *, CASE WHEN ledger_status IS DISTINCT FROM '{MERGED}'
                    THEN CASE WHEN table_rows > 0 THEN 'unrecorded' ELSE 'not_loaded' END
               WHEN ledger_rows > 0 AND table_rows = 0 THEN 'lost'
               WHEN table_rows > table_keys THEN 'repeated'
               WHEN table_keys IS DISTINCT FROM ledger_rows THEN 'count_differs' ELSE 'ok' END AS finding
FROM joined
"""
