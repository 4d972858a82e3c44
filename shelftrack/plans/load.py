"""Load job: validate dropped snapshot CSV files, reject bad records, upsert the rest.

Per file the outcome is ``skipped`` (already merged for the target),
``failed`` (missing columns, or more bad records than the limit) or
``merged``.  Accepted records of all merged files form one batch, reduced to
one row per ``(product_id, scraped_at)`` (greatest file name, then last
line), and upserted into the day-partitioned raw table.  The ledger is
written only after the upsert has committed, so a crash in between makes
the next run redo the (idempotent) merge instead of skipping lost files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.keys import utc_timestamp_literal
from shelftrack.operators.record_typing import (
    DEFAULT_REJECT_LIMIT,
    file_outcomes,
    load_with_reject_limit,
    rejected_snapshot_rows,
    type_records,
)
from shelftrack.operators.upsert import (
    SOURCE_LINE,
    read_raw_table,
    reduce_batch,
    remove_stage,
    upsert,
    upsert_into_table,
    write_raw_days,
)
from shelftrack.schemas import LEDGER_COLUMNS, RAW_COLUMNS, SNAPSHOT_COLUMNS
from shelftrack.session import job, scratch_dir
from shelftrack.sources.snapshot_csv import (
    DEFAULT_LOADED_AT,
    add_audit_columns,
    integer_cells,
    scan_snapshot_csv,
    validate_snapshot_files,
)
from shelftrack.tables import read_table

DEFAULT_TARGET = "warehouse"
MERGED, FAILED, SKIPPED = "merged", "failed", "skipped"


def _ts(value) -> F.Column:
    return value if isinstance(value, F.Column) else utc_timestamp_literal(value)


def merged_files(ledger: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    return (ledger.filter((F.col("target") == target) & (F.col("status") == MERGED))
            .select("file_name").distinct().withColumn("already_merged", F.lit(True)))


def skip_loaded_files(lines: DataFrame, ledger: DataFrame,
                      target: str = DEFAULT_TARGET) -> DataFrame:
    """Files still to load for ``target``, with their prior ledger status (NULL if none)."""
    files = lines.select("file_name").distinct()
    prior = (ledger.filter(F.col("target") == target)
             .groupBy("file_name").agg(F.max("status").alias("prior_status")))
    return (files.join(merged_files(ledger, target), "file_name", "left_anti")
            .join(prior, "file_name", "left")
            .select("file_name", "prior_status"))


def load_dry_run(lines: DataFrame, ledger: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Per file what a load would do; nothing is written."""
    return (validate_snapshot_files(lines)
            .join(merged_files(ledger, target), "file_name", "left")
            .select("file_name", "rows", "missing_columns", "schema_valid",
                    F.coalesce("already_merged", F.lit(False)).alias("already_merged")))


class LoadPlan:
    """The lazy tables of one load run over ``lines`` against ``ledger``."""

    def __init__(self, lines: DataFrame, ledger: DataFrame, target: str = DEFAULT_TARGET,
                 reject_limit: int = DEFAULT_REJECT_LIMIT, loaded_at=DEFAULT_LOADED_AT,
                 stage_dir: str | None = None):
        """``stage_dir``, when given, stores the typed records once for every later table."""
        self.target = target
        self.reject_limit = reject_limit
        self.loaded_at = _ts(loaded_at)
        self.typed = type_records(scan_snapshot_csv(lines))
        if stage_dir is not None:
            self.typed.write.mode("overwrite").parquet(f"{stage_dir}/typed")
            self.typed = lines.sparkSession.read.parquet(f"{stage_dir}/typed")
        outcomes = file_outcomes(lines, self.typed, reject_limit)
        self.files = (outcomes.join(merged_files(ledger, target), "file_name", "left")
                      .withColumn("already_merged", F.coalesce("already_merged", F.lit(False)))
                      .withColumn("outcome", F.when(F.col("already_merged"), F.lit(SKIPPED))
                                  .when(F.col("file_failed"), F.lit(FAILED))
                                  .otherwise(F.lit(MERGED))))
        self.ledger = ledger

    def metrics(self) -> DataFrame:
        """Rows processed, inserted, skipped and failed per file."""
        o, rows, bad = F.col("outcome"), F.col("rows"), F.col("bad_records")
        zero = F.lit(0).cast("bigint")
        return self.files.select(
            "file_name", "outcome", rows.alias("rows_processed"),
            F.when(o == MERGED, rows - bad).otherwise(zero).alias("rows_inserted"),
            F.when(o == SKIPPED, rows).otherwise(zero).alias("rows_skipped"),
            F.when(o == MERGED, bad).when(o == FAILED, rows).otherwise(zero).alias("rows_failed"))

    def quarantine(self) -> DataFrame:
        """Bad records of the files this run typed, with file, line, column and reason."""
        todo = self.files.filter("schema_valid").filter(F.col("outcome") != SKIPPED).select("file_name", "over_limit")
        return (self.typed.filter("bad").join(todo, "file_name")
                .select("file_name", "line_no", F.col("failed_column").alias("column_name"),
                        F.col("failed_value").alias("value"),
                        F.col("over_limit").alias("file_failed"),
                        F.concat(F.lit("cannot type "), F.col("failed_column")).alias("reason")))

    def accepted(self) -> DataFrame:
        """Good records of merged files with audit columns (before key reduction)."""
        merged = self.files.filter(F.col("outcome") == MERGED).select("file_name")
        return (self.typed.filter(~F.col("bad")).join(merged, "file_name", "left_semi")
                .select(*SNAPSHOT_COLUMNS, F.col("file_name").alias("_source_file"),
                        self.loaded_at.alias("_loaded_at"), "line_no"))

    def batch(self) -> DataFrame:
        """Accepted records reduced to one per key: greatest file name, then last line."""
        return reduce_batch(self.accepted()).select(*RAW_COLUMNS)

    def ledger_after(self, run_time=None) -> DataFrame:
        """The ledger once this run has committed: merged or failed state per loaded file."""
        when = self.loaded_at if run_time is None else _ts(run_time)
        o = F.col("outcome")
        error = (F.when(~F.col("schema_valid"), F.concat(
            F.lit("missing columns: "), F.array_join("missing_columns", ", ")))
            .when(F.col("over_limit"), F.concat(
                F.col("bad_records").cast("string"), F.lit(" bad records exceed the limit of "),
                F.lit(str(self.reject_limit)))))
        changed = self.files.filter(o != SKIPPED).select(
            "file_name", F.lit(self.target).alias("target"), o.alias("status"),
            F.when(o == MERGED, F.col("rows") - F.col("bad_records"))
             .otherwise(F.lit(0).cast("bigint")).alias("rows_inserted"),
            F.when(o == MERGED, F.col("bad_records")).otherwise(F.col("rows")).alias("rows_failed"),
            when.alias("updated_at"),
            F.when(o == FAILED, error).alias("last_error"))
        kept = self.ledger.join(changed.select("file_name", "target"),
                                ["file_name", "target"], "left_anti")
        return kept.select(*LEDGER_COLUMNS).unionByName(changed)


def run_totals(metrics: DataFrame) -> DataFrame:
    """Totals over all files of one run, failed files included."""
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("rows_processed", "rows_inserted", "rows_skipped", "rows_failed")]
    return (metrics.agg(F.count(F.lit(1)).alias("files_processed"),
                        F.count_if(F.col("outcome") == FAILED).alias("files_failed"),
                        F.count_if(F.col("outcome") == SKIPPED).alias("files_skipped"), *sums)
            .withColumn("exit_ok", F.col("files_failed") == 0))


def run_load(spark: SparkSession, lines: DataFrame, raw_path: str, ledger_path: str,
             out_dir: str, target: str = DEFAULT_TARGET,
             reject_limit: int = DEFAULT_REJECT_LIMIT, loaded_at=DEFAULT_LOADED_AT) -> dict:
    """Run the load job against the raw table at ``raw_path`` and the ledger at ``ledger_path``.

    Writes ``out_dir/metrics`` and ``out_dir/quarantine``, upserts the raw
    table's touched days, then replaces the ledger.  A rerun with the same
    files skips the merged ones and changes nothing else but failed files'
    ``updated_at``.
    """
    ledger = spark.read.parquet(ledger_path)
    plan = LoadPlan(lines, ledger, target, reject_limit, loaded_at, stage_dir=out_dir)
    plan.files.write.mode("overwrite").parquet(f"{out_dir}/files")
    plan.files = spark.read.parquet(f"{out_dir}/files")
    plan.metrics().write.mode("overwrite").parquet(f"{out_dir}/metrics")
    plan.quarantine().write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    stage = f"{out_dir}/stage"
    days = upsert_into_table(spark, raw_path, plan.accepted().withColumnRenamed("line_no", SOURCE_LINE), stage)
    plan.ledger_after().write.mode("overwrite").parquet(f"{out_dir}/ledger")
    spark.read.parquet(f"{out_dir}/ledger").write.mode("overwrite").parquet(ledger_path)
    remove_stage(spark, stage)
    metrics = spark.read.parquet(f"{out_dir}/metrics")
    return {"metrics": metrics, "totals": run_totals(metrics), "days": days,
            "quarantine": spark.read.parquet(f"{out_dir}/quarantine"),
            "ledger": spark.read.parquet(ledger_path), "raw": read_raw_table(spark, raw_path)}


def stage_raw_copy(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Write ``raw`` as a day-partitioned raw table at ``path``."""
    write_raw_days(raw.select(*RAW_COLUMNS), path)


# Entry points over a data folder --------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "snapshot_csv_lines"), read_table(spark, data_dir, "load_ledger")


@job
def run_load_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, ledger = _inputs(spark, data_dir)
    out = scratch_dir(spark, "load")
    stage_raw_copy(spark, read_table(spark, data_dir, "raw_products"), f"{out}/raw")
    ledger.write.mode("overwrite").parquet(f"{out}/ledger_table")
    result = run_load(spark, lines, f"{out}/raw", f"{out}/ledger_table", f"{out}/run")
    return result["raw"].select(*RAW_COLUMNS)


def _accepted_rows(lines: DataFrame, loaded_at) -> DataFrame:
    return (load_with_reject_limit(lines).withColumnRenamed("file_name", "_source_file")
            .withColumn("_loaded_at", _ts(loaded_at)))


@job
def run_upsert_snapshots(spark: SparkSession, data_dir: str,
                         loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    batch = _accepted_rows(read_table(spark, data_dir, "snapshot_csv_lines"), loaded_at)
    out = scratch_dir(spark, "upsert")
    stage_raw_copy(spark, read_table(spark, data_dir, "raw_products"), f"{out}/raw")
    upsert_into_table(spark, f"{out}/raw", batch.withColumnRenamed("line_no", SOURCE_LINE), f"{out}/stage")
    remove_stage(spark, f"{out}/stage")
    return read_raw_table(spark, f"{out}/raw").select(*RAW_COLUMNS)


def upsert_snapshots(raw: DataFrame, lines: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Lazy upsert of every accepted record of ``lines`` into ``raw``."""
    batch = reduce_batch(_accepted_rows(lines, loaded_at))
    return upsert(raw.select(*RAW_COLUMNS), batch.select(*RAW_COLUMNS))


@job
def run_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return LoadPlan(*_inputs(spark, data_dir)).metrics()


@job
def run_load_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_totals(LoadPlan(*_inputs(spark, data_dir)).metrics())


@job
def run_update_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return LoadPlan(*_inputs(spark, data_dir)).ledger_after()


@job
def run_load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dry_run(*_inputs(spark, data_dir))


@job
def run_skip_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return skip_loaded_files(*_inputs(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_csv_lines")


@job
def run_scan_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_snapshot_csv(_lines(spark, data_dir))


@job
def run_validate_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_snapshot_files(_lines(spark, data_dir))


@job
def run_add_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_audit_columns(scan_snapshot_csv(_lines(spark, data_dir)))


@job
def run_normalize_integer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return integer_cells(_lines(spark, data_dir))


@job
def run_load_with_reject_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_with_reject_limit(_lines(spark, data_dir))


@job
def run_rejected_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_snapshot_rows(_lines(spark, data_dir))
