"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelftrack.llm.stored import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``links`` (``a``, ``b``).

    Each turn, every node takes the smallest label among its neighbours and then the
    label of its label, which halves the distance left.  Turns end when nothing changes.
    """
    edges = stored(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                   .union(links.select("b", "a")).distinct())
    labels = last = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select(
            "node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jump"))
        moved = stored(lower.join(jump, "next").select(
            "node", F.least("next", "jump").alias("component"), F.col("component").alias("before")))
        discard(last)
        labels, last = moved.select("node", "component"), moved
        if moved.where("component != before").isEmpty():
            discard(edges)
            return labels
