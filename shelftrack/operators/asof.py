"""Point-in-time (as-of) join of observations to validity intervals.

Spark has no interval join, and an equi-join on the entity alone would pair
every observation of a hot entity with every one of its versions.  Both
sides are cut into time buckets instead: each version is repeated for every
bucket its ``[valid_from, valid_to)`` interval overlaps (open intervals end
at the newest observation), the join is an equi-join on
``(entity, bucket)``, and the interval test is a filter on the joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_DAYS = 28
_DAY_MICROS = 86_400_000_000


def _bucket(ts, bucket_days: int):
    return F.floor(F.unix_micros(ts) / F.lit(bucket_days * _DAY_MICROS))


def as_of_join(facts: DataFrame, versions: DataFrame, keys: list[str], ts: str,
               valid_from: str = "valid_from", valid_to: str = "valid_to",
               bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Each fact row joined to the version of its entity valid at ``ts`` (inner join).

    The versions' columns other than ``keys`` must not clash with the facts'.
    """
    fact_rows = facts.withColumn("_bucket", _bucket(F.col(ts), bucket_days))
    horizon = fact_rows.select(F.max("_bucket")).scalar()
    first = _bucket(F.col(valid_from), bucket_days)
    last = F.coalesce(_bucket(F.col(valid_to), bucket_days), F.greatest(first, horizon))
    spread = versions.withColumn("_bucket", F.explode(F.sequence(first, last)))
    inside = (F.col(valid_from) <= F.col(ts)) & (
        F.col(valid_to).isNull() | (F.col(ts) < F.col(valid_to)))
    return fact_rows.join(spread, [*keys, "_bucket"]).filter(inside).drop("_bucket")
