"""Taking over the price history that another installation exported as CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelftrack.operators.upsert import KEYS, upsert_into_table
from shelftrack.schemas import RAW_COLUMNS, RAW_TYPES
from shelftrack.session import more_partitions
from shelftrack.sources.csv_files import read_csv_records
from shelftrack.sources.snapshot_csv import bind_by_header, records_with_header


def _typed(name: str, kind: T.DataType) -> Column:
    """The text of a cell as ``kind``; times without an offset are in UTC."""
    cell = F.col(name)
    if isinstance(kind, T.TimestampType):
        cell = F.when(cell.rlike(r"(Z|[+-]\d\d:?\d\d)$"), cell).otherwise(F.concat(cell, F.lit("+00:00")))
    return cell.cast(kind).alias(name)


def exported_history(lines: DataFrame, n_splits: int = 1) -> DataFrame:
    """Rows of the raw table from the records of exported files, one per observation.

    An empty cell is NULL, any other text is kept as it is.  Of several records of an
    observation the one loaded last counts, then the one from the greatest file, then the
    greatest row.  In Spark's ANSI mode, its default, a value that doesn't fit its column ends the job.
    Observations are compared in ``n_splits`` tasks at least.
    """
    rows = records_with_header(lines, few_files=True).select(*bind_by_header(RAW_COLUMNS)).select(*[_typed(*c) for c in RAW_TYPES])
    best = F.max(F.struct(F.col("_loaded_at").alias("loaded"), F.col("_source_file").alias("file"),
                          F.struct(*RAW_COLUMNS).alias("row")))
    rows = rows.repartition(*more_partitions(rows.sparkSession, n_splits), *KEYS)
    return rows.groupBy(*KEYS).agg(best.alias("best")).select("best.row.*")


def import_history(spark: SparkSession, folder: str, table: str, stage_dir: str) -> None:
    """Upsert the exported CSV files in ``folder`` into the day-partitioned raw table at ``table``.

    Files are read in splits, whatever their size, with LF or CR LF after each record.
    Importing them again changes nothing.
    """
    n_splits = spark.read.text(folder).rdd.getNumPartitions()
    upsert_into_table(spark, table, exported_history(read_csv_records(spark, folder), n_splits), stage_dir)
