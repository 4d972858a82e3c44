"""Category manifests: headerless two-column CSV files of department and category slugs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.csv import csv_cells


def manifest_cells(lines: DataFrame) -> DataFrame:
    """Per physical line: trimmed non-empty cells and whether the line is skipped or bad."""
    cells = F.transform(csv_cells(F.col("line")),
                        lambda c: F.regexp_replace(c, r"^\s+|\s+$", ""))
    kept = F.filter(cells, lambda c: c != "")
    skipped = (F.size("cells") == 0) | F.get(F.col("cells"), 0).startswith("#")
    return (lines.withColumn("cells", kept)
            .withColumn("skipped", skipped)
            .withColumn("bad", ~F.col("skipped") & (F.size("cells") != 2)))


def invalid_manifests(lines: DataFrame) -> DataFrame:
    """Each manifest with a malformed line, with its first bad line number and text."""
    bad = manifest_cells(lines).filter("bad")
    return bad.groupBy("manifest").agg(F.min(F.struct("line_no", "line")).alias("first")) \
        .select("manifest", F.col("first.line_no").alias("first_bad_line"),
                F.col("first.line").alias("line"))


def parse_category_manifest(lines: DataFrame) -> DataFrame:
    """``(manifest, line_no, department_slug, category_slug)`` of every valid manifest."""
    parsed = manifest_cells(lines)
    broken = parsed.filter("bad").select("manifest").distinct()
    return (parsed.filter(~F.col("skipped"))
            .join(broken, "manifest", "left_anti")
            .select("manifest", "line_no", F.get(F.col("cells"), 0).alias("department_slug"),
                    F.get(F.col("cells"), 1).alias("category_slug")))
