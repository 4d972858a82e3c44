"""Streaming extract: archived pages arrive in any order; runs are flattened once settled.

Each micro-batch stores its pages by day (keyed by batch, so a replay rewrites the same
files) and judges the runs that they belong to anew, from all pages of these runs.  A run is
settled when its page chain reaches a stop with every earlier page present; then it is
flattened and deduplicated with the batch extract.  Runs stopped by a missing page wait,
because the page may still arrive, until :meth:`PageFlattenStream.flush` says that the input
is complete.

Only the last judgement of a run counts.  So if a page comes again with other contents,
which makes it a bad page, the rows that it had given before are withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.keys import utc_date
from shelftrack.operators.page_chain import MISSING_PAGE, page_outline, run_chain
from shelftrack.plans.extract import snapshot_rows
from shelftrack.schemas import SNAPSHOT_COLUMNS
from shelftrack.sources.search_pages import PAGE_COLUMNS
from shelftrack.tables import path_exists


class PageFlattenStream:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.stored_pages = f"{self.state_dir}/pages"
        self.judged_runs = f"{self.state_dir}/runs"
        self.output = f"{self.state_dir}/snapshots"
        self.checkpoint = f"{self.state_dir}/checkpoint"

    def _last_judgements(self) -> DataFrame:
        """Per run: the ``step`` that judged it last, and whether it was settled then."""
        return self.spark.read.parquet(self.judged_runs).groupBy("run_id").agg(
            F.max("step").alias("step"), F.max_by("settled", "step").alias("settled"))

    def _judge(self, pages: DataFrame, step: int, complete: bool = False) -> None:
        """Judge the runs of ``pages``, which must be all pages of them, and flatten the settled ones."""
        judged = run_chain(page_outline(pages)).withColumn(
            "settled", F.lit(complete) | (F.col("stop_reason") != MISSING_PAGE))
        stored = f"{self.judged_runs}/step={step}"
        settling = f"{self.state_dir}/settling/step={step}"
        judged.write.mode("overwrite").parquet(settling)
        runs = self.spark.read.parquet(settling)
        settled = runs.where("settled").withColumn("output_file", F.lit(None).cast("string"))
        rows = snapshot_rows(pages.join(settled.select("run_id"), "run_id", "left_semi"), settled)
        rows.select("run_id", *SNAPSHOT_COLUMNS).write.mode("overwrite").parquet(f"{self.output}/step={step}")
        runs.select("run_id", "settled").write.mode("overwrite").parquet(stored)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        stored = f"{self.stored_pages}/batch={batch_id}"
        (batch.select(*PAGE_COLUMNS, utc_date(F.col("scraped_at")).alias("day"))
         .write.mode("overwrite").partitionBy("day").parquet(stored))
        if not batch.head(1):
            return
        # All pages of a run carry its start time, so they lie in one day.
        mine = self.spark.read.parquet(stored).select("day", "run_id").distinct()
        days = [r.day for r in mine.select("day").distinct().collect()]
        pages = self.spark.read.parquet(self.stored_pages).where(F.col("day").isin(days))
        self._judge(pages.join(mine.select("run_id"), "run_id", "left_semi").select(*PAGE_COLUMNS), 2 * batch_id)

    def run(self, landing_dir: str, schema, max_files_per_trigger: int = 1000) -> None:
        """Take every page file now in ``landing_dir`` and stop (resumable).

        Each micro-batch reads all stored pages of its runs again, so few large ones cost least.
        """
        rows = (self.spark.readStream.schema(schema)
                .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
        (rows.writeStream.foreachBatch(self.process_batch)
         .option("checkpointLocation", self.checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

    def flush(self) -> None:
        """The input is complete: flatten the runs still waiting for a missing page."""
        if not path_exists(self.spark, self.judged_runs):
            return
        waiting = self._last_judgements().where("not settled").select("run_id")
        last = self.spark.read.parquet(self.judged_runs).agg(F.max("step")).first()[0]
        if waiting.head(1):  # steps of batches are even
            pages = self.spark.read.parquet(self.stored_pages).select(*PAGE_COLUMNS)
            self._judge(pages.join(waiting, "run_id", "left_semi"), last + 1 + last % 2, complete=True)

    def snapshots(self) -> DataFrame:
        rows = self.spark.read.parquet(self.output)
        last = self._last_judgements().where("settled").drop("settled")
        return rows.join(last, ["run_id", "step"], "left_semi").select("run_id", *SNAPSHOT_COLUMNS)
