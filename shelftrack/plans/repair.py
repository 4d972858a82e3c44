"""Repairing the fact tables with observations that the strictly-newer appends never take in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.operators.upsert import KEYS
from shelftrack.plans.marts import DEFAULT_CUTOFF, FACTS, dim_products, price_intelligence, split_at_cutoff, stg_products
from shelftrack.session import job, scratch_dir
from shelftrack.tables import path_exists, read_table


def repaired_fact(raw: DataFrame, prior: DataFrame, name: str) -> DataFrame:
    """The fact ``name`` over all of ``raw``, one row per observation, against its ``prior`` state.

    Of several rows of an observation the one loaded last counts.  ``repair`` is ``added``,
    ``changed`` or ``kept``; an observation that ``prior`` holds more than once is changed.
    """
    fact = FACTS[name](stg_products(raw)).columns
    staged = stg_products(raw).groupBy(*KEYS).agg(
        F.max(F.struct("_loaded_at", "_source_file", F.struct(*fact).alias("row")))["row"].alias("row"))
    held = prior.groupBy(*KEYS).agg(F.count("*").alias("n"), F.max(F.struct(*fact)).alias("held"))
    repair = (F.when(F.col("n").isNull(), "added")
              .when((F.col("n") == 1) & F.col("row").eqNullSafe(F.col("held")), "kept").otherwise("changed"))
    return staged.join(held, KEYS, "left").select("row.*", repair.alias("repair"))


def repair_marts(spark: SparkSession, raw: DataFrame, mart_dir: str, stage_dir: str) -> dict[str, DataFrame]:
    """Repair the price, stock and review facts in ``mart_dir`` and rebuild the price mart from them.

    All repaired facts, with what happened to each row, are complete in ``stage_dir`` before
    the first one replaces its table.  A run with the same folders after one that was broken
    off first finishes that replacement, and a second run changes nothing.
    """
    def replace(name: str) -> None:
        spark.read.parquet(f"{stage_dir}/{name}").drop("repair").write.mode("overwrite").parquet(f"{mart_dir}/{name}")

    for name in FACTS:  # Spark marks a complete table with a file of this name
        if path_exists(spark, f"{stage_dir}/{name}/_SUCCESS") and not path_exists(spark, f"{mart_dir}/{name}/_SUCCESS"):
            replace(name)
    for name in FACTS:
        repaired_fact(raw, spark.read.parquet(f"{mart_dir}/{name}"), name).write.mode("overwrite").parquet(
            f"{stage_dir}/{name}")
    for name in FACTS:
        replace(name)
    repaired = {name: spark.read.parquet(f"{stage_dir}/{name}") for name in FACTS}
    dim_products(raw).write.mode("overwrite").parquet(f"{mart_dir}/dim_products")
    price_intelligence(repaired["fct_price_snapshots"], spark.read.parquet(f"{mart_dir}/dim_products")).write.mode(
        "overwrite").parquet(f"{mart_dir}/price_intelli")
    return repaired


@job
def run_backfill_late_observations(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The repaired price fact, where the facts were last built from the rows loaded before ``cutoff``."""
    raw = read_table(spark, data_dir, "raw_products")
    out = scratch_dir(spark, "repair")
    before, _ = split_at_cutoff(raw, cutoff)
    for name, fact in FACTS.items():
        fact(stg_products(before)).write.parquet(f"{out}/marts/{name}")
    return repair_marts(spark, raw, f"{out}/marts", f"{out}/stage")["fct_price_snapshots"]
