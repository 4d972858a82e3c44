"""Price alerts while crawls still run: products offered below their last known price.

Each page is judged as it comes, without waiting for the rest of its run.  The stream
keeps no state: it joins the items of new pages with the stored price history and appends
those that are cheaper.  Which of a run's offers is the lowest is settled when the alerts
are read, so pages that come late, twice or after a restart change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.prices import price_min
from shelftrack.operators.products import PRODUCT_TYPE, item_field
from shelftrack.sources.search_pages import OK, RESULTS_PATH, label_pages, vget
from shelftrack.tables import path_exists


def page_offers(pages: DataFrame) -> DataFrame:
    """``run_id``, ``product_id`` and lowest price of each product item on valid pages."""
    item = F.col("item")
    return (label_pages(pages).where(F.col("page_status") == OK)
            .select("run_id", F.explode(vget(F.col("doc"), RESULTS_PATH, "array<variant>")).alias("item"))
            .where(vget(item, "$.type", "string") == PRODUCT_TYPE)
            .select("run_id", item_field(item, "product_id").alias("product_id"),
                    price_min(item_field(item, "prices")).alias("new_price")))


def price_history(raw: DataFrame) -> DataFrame:
    """Each product's last known price and its lowest ever."""
    last = F.max(F.struct("scraped_at", "_loaded_at", "_source_file", (-F.col("price_min")).alias("below")))
    return (raw.where("price_min is not null").groupBy("product_id")
            .agg((-last["below"]).alias("old_price"), F.min("price_min").alias("lowest_before")))


class PriceAlertStream:
    def __init__(self, spark: SparkSession, raw: DataFrame, state_dir: str):
        """``raw`` is read once, when the stream first starts in ``state_dir``."""
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        history = f"{self.state_dir}/history"
        if not path_exists(spark, f"{history}/_SUCCESS"):
            price_history(raw).write.mode("overwrite").parquet(history)
        self.history = spark.read.parquet(history)

    def run(self, landing_dir: str, schema, max_files_per_trigger: int = 100) -> None:
        """Take every page file now in ``landing_dir`` and stop (resumable)."""
        pages = (self.spark.readStream.schema(schema)
                 .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
        cheaper = page_offers(pages).join(self.history, "product_id").where("new_price < old_price")
        (cheaper.writeStream.format("parquet").option("path", f"{self.state_dir}/alerts")
         .option("checkpointLocation", f"{self.state_dir}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())

    def alerts(self) -> DataFrame:
        """One row per run and product, by the lowest offer so far."""
        found = self.spark.read.schema(
            "run_id string, product_id long, new_price double, old_price double, lowest_before double").parquet(
            f"{self.state_dir}/alerts")
        new, old = F.col("new_price"), F.col("old_price")
        return (found.groupBy("run_id", "product_id")
                .agg(F.min(F.struct("new_price", "old_price", "lowest_before")).alias("offer"))
                .select("run_id", "product_id", "offer.*")
                .select("run_id", "product_id", "old_price", "new_price", ((new - old) / old * 100).alias("change_pct"),
                        "lowest_before", (new < F.col("lowest_before")).alias("is_record_low")))
