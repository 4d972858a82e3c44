"""Keeping a stored copy of the product dimension up to date by its differences only.

The copy is a series of change sets, each in a folder of its own.  The last change of a
version counts, so bringing the copy up to date writes only what is new, and a write that
was broken off leaves a folder without Spark's mark of completeness, which nobody reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.plans.marts import DEFAULT_CUTOFF, dim_products, split_at_cutoff
from shelftrack.schemas import DIM_COLUMNS
from shelftrack.session import job, scratch_dir
from shelftrack.tables import matching_paths, read_table

VERSION = ["product_id", "valid_from"]


def dimension_changes(copy: DataFrame, new: DataFrame) -> DataFrame:
    """Versions to ``insert`` into, ``update`` in and ``delete`` from ``copy`` to make it equal to ``new``."""
    def rows(dim: DataFrame, name: str) -> DataFrame:
        return dim.select(*VERSION, F.struct(*DIM_COLUMNS).alias(name))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(~F.col("old").eqNullSafe(F.col("new")), "update"))
    return (rows(copy, "old").join(rows(new, "new"), VERSION, "full").select(
        change.alias("change"), F.coalesce("new", "old").alias("row")).where("change is not null")
        .select("change", "row.*"))


def apply_changes(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """``copy`` after ``changes``."""
    kept = copy.join(changes, VERSION, "left_anti").select(*DIM_COLUMNS)
    return kept.unionByName(changes.where("change != 'delete'").select(*DIM_COLUMNS))


def _change_sets(spark: SparkSession, path: str) -> list[str]:
    return sorted(found.rsplit("/", 1)[0] for found in matching_paths(spark, f"{path}/*/_SUCCESS"))


def read_copy(spark: SparkSession, path: str) -> DataFrame:
    """The copy stored at ``path``: each version by its last change."""
    changes = spark.read.parquet(*_change_sets(spark, path)).withColumn(
        "number", F.element_at(F.split("_metadata.file_path", "/"), -2))
    return (changes.groupBy(*VERSION).agg(F.max_by(F.struct("change", *DIM_COLUMNS), "number").alias("row"))
            .where("row.change != 'delete'").select(*[f"row.{c}" for c in DIM_COLUMNS]))


def sync_copy(spark: SparkSession, new: DataFrame, path: str) -> DataFrame:
    """Bring the copy at ``path`` up to ``new`` and return the changes.  The same ``new`` again changes nothing."""
    begun = [int(found.rsplit("/", 1)[-1]) for found in matching_paths(spark, f"{path}/*")]
    target = f"{path}/{max(begun, default=0) + 1:010d}"
    if _change_sets(spark, path):
        changes = dimension_changes(read_copy(spark, path), new)
    else:
        changes = new.select(F.lit("insert").alias("change"), *DIM_COLUMNS)
    changes.write.parquet(target)
    return spark.read.schema(changes.schema).parquet(target)


@job
def run_sync_dim_products(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Changes to a copy of the dimension that was stored when the rows loaded before ``cutoff`` were in."""
    raw = read_table(spark, data_dir, "raw_products")
    path = scratch_dir(spark, "sync") + "/dim_products"
    sync_copy(spark, dim_products(split_at_cutoff(raw, cutoff)[0]), path)
    return sync_copy(spark, dim_products(raw), path)
