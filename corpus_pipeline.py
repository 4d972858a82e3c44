"""Cleaning a document collection for language-model training, stage by stage.

Each stage reads the documents that the stage before it kept.  Stages return the
columns of ``documents``, with changed texts where the stage rewrites them; the last
one returns the pieces of the packed training sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelftrack.llm import curve_packing, decontamination, personal_data, prefix_join, quality_crf
from shelftrack.llm.stored import short_lived_shuffles
from shelftrack.session import scratch_dir
from shelftrack.tables import read_table

#: Documents that score less are dropped.
LEAST_QUALITY = 0.3


def with_row_id(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_id`` of id and text, which tells rows without an id apart as well."""
    return docs.withColumn("row_id", F.xxhash64("doc_id", "text"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line field, fitted on the labelled ones, scores as bad."""
    field = quality_crf.train_quality_field(docs, read_table(spark, sf_dir, "labels"))
    return quality_crf.keep_documents(docs, field, LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id.

    Repeated rows are kept once.  A row without an id stays only if no row of its group has one,
    and then one of them does.
    """
    rows = with_row_id(docs)
    groups = prefix_join.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_id"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    kept = (rows.select("row_id", "doc_id").distinct().join(groups, "row_id")
            .groupBy("component_id").agg(F.min_by("row_id", order).alias("row_id")))
    return rows.dropDuplicates(["row_id"]).join(kept, "row_id", "left_semi").select(*docs.columns)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    rows = with_row_id(docs)
    found = decontamination.find_contamination(rows.select(F.col("row_id").alias("doc_id"), "text"),
                                               read_table(spark, sf_dir, "benchmark"))
    contaminated = found.where("contaminated").select(F.col("doc_id").alias("row_id"))
    return rows.join(contaminated, "row_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    found = personal_data.find_personal_data(docs)
    text = F.when(F.size("spans") > 0, personal_data.mask_spans(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    masked = found.withColumn("text", text)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences, similar documents side by side."""
    return curve_packing.pack_documents(docs, curve_packing.default_tokenizer_file())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated_documents),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored before it is used."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{scratch_dir(spark, 'corpus')}/{name}"
        with short_lived_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
