"""Splitting one CSV record held in a string column into its cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One cell after its leading comma: an optional quoted part ("" is a quote) then
# unquoted text up to the next comma.  Each match consumes its comma, so one
# left-to-right pass over the record finds every cell, empty ones included.
_CELL = r',((?:"(?:[^"]|"")*+")?[^,]*+)'
_QUOTED = r'(?s)^".*"$'


def raw_cells(record: Column) -> Column:
    """``array<string>`` of the record's cells as written, quotes and all; see ``unquote``."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL), 1)


def unquote(cell: Column) -> Column:
    """A written cell's value: outer quotes removed and doubled quotes made one."""
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(cell.startswith('"') & cell.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def csv_cells(record: Column) -> Column:
    """``array<string>`` of the record's cells: comma separated, double-quote quoting.

    Quoted cells lose their outer quotes and doubled quotes become one; a
    quoted line feed stays in the cell.  A quote inside an unquoted cell is
    text.  Cells are not trimmed.  Time is linear in the record's length.
    """
    return F.transform(raw_cells(record), unquote)
