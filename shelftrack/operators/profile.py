"""Profiling archived JSON responses: key inventory and keyword search over all pages.

Spark picks out the pages that hold valid JSON.  Each task then walks its pages with a
stack, so nesting may be as deep as the parser takes, and sums up what it finds.  Only one
row per task and path is shuffled.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.sources.search_pages import with_document

# Ship this module's task code by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_KEYWORDS = [
    "page", "pages", "page_size", "pageSize", "limit", "offset", "cursor", "next",
    "previous", "total", "total_pages", "total_results", "count", "has_next",
]

#: Different findings that a task gathers before it hands them on.
MAX_FINDINGS = 100_000


def _kind(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if value is None:
        return "null"
    return "string" if isinstance(value, str) else "boolean" if isinstance(value, bool) else "number"


def visited_values(document) -> Iterator[tuple[str, str, int | None]]:
    """Path and kind of every value, the root included, and the length of arrays."""
    todo = [("", document)]
    while todo:
        path, value = todo.pop()
        yield path, _kind(value), len(value) if isinstance(value, list) else None
        if isinstance(value, dict):
            todo += [(f"{path}.{key}" if path else key, child) for key, child in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", child) for child in value]


def visited_keys(document) -> Iterator[tuple[str, str]]:
    """Path and name of every object key; of a list, only a first element that is an object is entered."""
    todo = [("root", document)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            for key, child in value.items():
                yield f"{path}.{key}", key
                todo.append((f"{path}.{key}", child))
        elif isinstance(value, list) and value and isinstance(value[0], dict):
            todo.append((f"{path}[0]", value[0]))


def _tally(pages: DataFrame, find: Callable[[object], Iterator[tuple[str, str, int | None]]]) -> DataFrame:
    """Sum up what ``find`` yields for each page: a pair of texts and a length.

    Returns the pair as ``first`` and ``second``, how often it was found (``n_values``), on how
    many pages (``n_pages``), and its ``max_length``.
    """
    names = ["first", "second", "n_values", "n_pages", "max_length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, holders, lengths = Counter(), Counter(), {}

        def findings() -> pa.RecordBatch:
            # A key may hold half a surrogate pair, which no text column takes.
            rows = [(*(text.encode("utf-8", "replace").decode() for text in pair), n, holders[pair], lengths.get(pair))
                    for pair, n in values.items()]
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for body in batch.column("body"):
                here = set()
                for first, second, length in find(json.loads(body.as_py(), parse_int=float, strict=False)):
                    pair = first, second
                    values[pair] += 1
                    here.add(pair)
                    if length is not None:
                        lengths[pair] = max(length, lengths.get(pair, 0))
                holders.update(here)
                if len(values) >= MAX_FINDINGS:
                    yield findings()
                    values, holders, lengths = Counter(), Counter(), {}
        if values:
            yield findings()

    found = with_document(pages).where("doc is not null").select("body").mapInArrow(
        run, "first string, second string, n_values long, n_pages long, max_length int")
    return found.groupBy("first", "second").agg(
        F.sum("n_values").alias("n_values"), F.sum("n_pages").alias("n_pages"), F.max("max_length").alias("max_length"))


def payload_key_profile(pages: DataFrame) -> DataFrame:
    """Per ``(path, kind)``: values visited, pages holding one, and the longest array."""
    return _tally(pages, visited_values).select(
        F.col("first").alias("path"), F.col("second").alias("kind"), "n_values", "n_pages", "max_length")


def payload_key_search(pages: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Per ``(keyword, path)``: pages whose visited key at ``path`` contains the keyword, ignoring case."""
    words = [(word, word.lower()) for word in keywords or DEFAULT_KEYWORDS]

    def hits(document) -> Iterator[tuple[str, str, None]]:
        for path, key in visited_keys(document):
            lowered = key.lower()
            yield from ((word, path, None) for word, lower in words if lower in lowered)

    return _tally(pages, hits).select(F.col("first").alias("keyword"), F.col("second").alias("path"), "n_pages")
