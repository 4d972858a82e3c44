"""Price expressions: offer range, multi-offer flag, discount and cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_min(prices: Column) -> Column:
    """Lowest offer; NULL for a missing, empty or all-NULL list."""
    return F.array_min(prices)


def price_max(prices: Column) -> Column:
    """Highest offer; NULL for a missing, empty or all-NULL list."""
    return F.array_max(prices)


def multi_offer_flag(prices: Column) -> Column:
    """More than one offer price (equal prices count); never NULL."""
    return F.coalesce(F.size(prices) > 1, F.lit(False))


def discount_pct(low: Column, listing: Column) -> Column:
    """``(1 - low / listing) * 100`` to one decimal, NULL unless listing > 0 and low != 0.

    ``format_number`` rounds the exact binary value half-to-even, which is how
    the crawler's Python ``round`` behaves; ``round``/``bround`` on a double do
    not.  The thousands separators are dropped before casting back.
    """
    raw = (F.lit(1.0) - low / listing) * F.lit(100.0)
    text = F.regexp_replace(F.format_number(raw, 1), ",", "")
    guard = (listing > 0) & low.isNotNull() & (low != 0)
    return F.when(guard, text.cast("double"))


def cents_to_dollars(cents: Column) -> Column:
    """Whole cents to currency units, exact, as decimal(16,2)."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(16,2)")
