"""Running a Python function over the rows of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Output rows gathered before a batch is handed back to Spark.
OUTPUT_ROWS = 20_000
#: Input bytes turned into Python objects at a time, unless one row has more.
INPUT_BYTES = 8 << 20


def map_rows(df: DataFrame, make_mapper: Callable[[], Callable[..., Iterator[tuple]]],
             schema: str) -> DataFrame:
    """Map each row of ``df`` to any number of rows of ``schema``.

    ``make_mapper()`` runs once per task and returns a function that takes the
    columns of one row and yields output tuples.  If the function has an
    attribute ``finish``, that is called after the last row and yields rows too.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = make_mapper()
        rows: list[tuple] = []
        taken = 0
        for part in _parts(batches):
            for row in zip(*(column.to_pylist() for column in part.columns)):
                rows.extend(mapper(*row))
                if len(rows) >= OUTPUT_ROWS:
                    yield _batch(rows, arrow_schema)
                    rows = []
            taken += part.nbytes
            if rows and taken >= INPUT_BYTES:
                yield _batch(rows, arrow_schema)
                rows, taken = [], 0
        finish = getattr(mapper, "finish", None)
        if finish:
            rows.extend(finish())
        if rows:
            yield _batch(rows, arrow_schema)

    return df.mapInArrow(run, schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows that hold about ``INPUT_BYTES`` at most."""
    for batch in batches:
        size = max(1, batch.num_rows // max(1, math.ceil(batch.nbytes / INPUT_BYTES)))
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
