"""Snapshot CSV binding, typing with a per-file reject limit, upsert and manifests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest
from pyspark.sql.types import StructField, StructType
from shelftrack.plans.load import LoadPlan
from shelftrack.schemas import LEDGER_SCHEMA, RAW_COLUMNS, SNAPSHOT_COLUMNS
from shelftrack.sources.manifest import invalid_manifests, parse_category_manifest

LINES = "file_name string, line_no int, line string"
TS = "2026-02-03T04:05:06.123456+00:00"


def _record(pid: str, title: str = "Phone", **over) -> dict:
    rec = {c: "" for c in SNAPSHOT_COLUMNS}
    rec.update(product_id=pid, tsin="55", title=title, scraped_at=TS, in_stock="True",
               reviews="3", rating="4.5")
    rec.update(over)
    return rec


def _file(name: str, records: list[dict], header: list[str] = SNAPSHOT_COLUMNS):
    def cell(v: str) -> str:
        return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n') else v
    lines = [(name, 1, ",".join(header))]
    for i, rec in enumerate(records):
        lines.append((name, i + 2, ",".join(cell(rec.get(c, "")) for c in header)))
    return lines


def _raw_rows(rng: random.Random, n: int, source: str, loaded: dt.datetime):
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(n):
        row = {c: None for c in RAW_COLUMNS}
        row.update(product_id=rng.randint(1, 30),
                   scraped_at=base + dt.timedelta(days=rng.randint(0, 4), hours=rng.choice([0, 12])),
                   title=rng.choice(["a", "b", None]), _source_file=source, _loaded_at=loaded)
        rows.append(tuple(row[c] for c in RAW_COLUMNS))
    return rows


def _naive(row) -> tuple:
    """Row values with UTC datetimes made naive, as the UTC session returns them."""
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)


def test_stored_outcomes_spare_reading_the_lines_again(spark, scratch):
    lines = _file("good.csv", [_record("1"), _record("2", rating="x")]) + [("bad.csv", 1, "title"), ("bad.csv", 2, "a")]
    spark.createDataFrame(lines, LINES).write.parquet(f"{scratch}/dropped")
    plan = LoadPlan(spark.read.parquet(f"{scratch}/dropped"), spark.createDataFrame([], LEDGER_SCHEMA), stage_dir=scratch)
    plan.files.write.parquet(f"{scratch}/files")
    plan.files = spark.read.parquet(f"{scratch}/files")
    assert [r.product_id for r in plan.accepted().collect()] == [1]
    assert [(r.file_name, r.column_name, r.value) for r in plan.quarantine().collect()] == [("good.csv", "rating", "x")]
    for rows in (plan.accepted(), plan.quarantine()):
        assert not [path for path in rows.inputFiles() if "/dropped/" in path]


def _dropped_file(spark, folder: str, name: str, records: list[dict]):
    """Write a snapshot file and return it as the stream hands it on."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as file:
        file.write("".join(line + "\r\n" for _, _, line in _file(name, records)))
    return spark.read.format("binaryFile").load(f"{folder}/{name}").select("path", "modificationTime")


def test_manifest_parsing_rejects_broken_files(spark):
    rows = [("good.csv", 1, "# departments"), ("good.csv", 2, " phones , smartphones-1 "),
            ("good.csv", 3, ""), ("good.csv", 4, "tv,televisions-2"),
            ("broken.csv", 1, "phones,smartphones-1"), ("broken.csv", 2, "onlyone"),
            ("broken.csv", 3, "a,b,c")]
    df = spark.createDataFrame(rows, "manifest string, line_no int, line string")
    got = [(r.manifest, r.line_no, r.department_slug, r.category_slug)
           for r in parse_category_manifest(df).orderBy("line_no").collect()]
    assert got == [("good.csv", 2, "phones", "smartphones-1"),
                   ("good.csv", 4, "tv", "televisions-2")]
    bad = invalid_manifests(df).collect()
    assert [(r.manifest, r.first_bad_line) for r in bad] == [("broken.csv", 2)]
