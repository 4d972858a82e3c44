"""Streaming fact appends: new raw observations flow into the three fact tables.

The raw table's landing folder is read as a Parquet stream; each micro-batch
is staged and appended to every fact under the strictly-newer rule (rows at
or before a fact's latest ``scraped_at`` are late and left out, exactly as a
batch build would).  The checkpoint makes each raw file count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrack.plans.marts import FACTS, append_fact, stg_products
from shelftrack.schemas import RAW_SCHEMA


class FactAppendStream:
    def __init__(self, spark: SparkSession, facts_dir: str, checkpoint: str):
        self.spark = spark
        self.facts_dir = facts_dir.rstrip("/")
        self.checkpoint = checkpoint

    def append_batch(self, batch: DataFrame, batch_id: int) -> None:
        stg = stg_products(batch)
        for name in FACTS:
            append_fact(self.spark, stg, name, f"{self.facts_dir}/{name}")

    def run(self, landing_dir: str, max_files_per_trigger: int = 100) -> None:
        rows = (self.spark.readStream.schema(RAW_SCHEMA)
                .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
        (rows.writeStream.foreachBatch(self.append_batch)
         .option("checkpointLocation", self.checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

    def fact(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.facts_dir}/{name}")
