"""Incremental append under the strictly-newer rule, and what that rule misses.

A later build appends only source rows with ``ts`` strictly greater than
the target's largest ``ts``; an empty target takes everything.  Rows that
arrive late (at or before that maximum) are never appended, which
:func:`incremental_gaps` reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(target: DataFrame, ts: str = "scraped_at") -> Column:
    """The target's largest ``ts`` as a scalar subquery (NULL when empty)."""
    return target.select(F.max(ts)).scalar()


def incremental_rows(source: DataFrame, target: DataFrame, ts: str = "scraped_at") -> DataFrame:
    """Source rows newer than everything in the target (all rows for an empty target)."""
    mark = high_water_mark(target, ts)
    return source.filter(mark.isNull() | (F.col(ts) > mark))


def incremental_gaps(source: DataFrame, target: DataFrame, ts: str = "scraped_at") -> DataFrame:
    """Source rows the strictly-newer rule skips: at or before the target's maximum."""
    mark = high_water_mark(target, ts)
    return source.filter(mark.isNotNull() & (F.col(ts) <= mark))


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
