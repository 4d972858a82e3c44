"""Generic type-2 slowly changing dimension over a table of observations.

``scd2(obs, keys, ts, tracked, carried)``:

1. observations sharing ``keys + ts`` count once (latest load wins);
2. a row starts a version when it is the entity's first or when its tracked
   attributes differ from the previous row's, compared null-safely as one
   struct;
3. the version number is the running sum of those flags;
4. each version collapses to one row (``min`` of the carried columns,
   earliest ``ts`` as ``valid_from``);
5. ``valid_to`` is the next version's ``valid_from``.

A single entity may hold a large share of all rows, so observations are shuffled once, by
entity and time bucket, and each bucket is cut into stretches of equal attributes.  Only
stretches, which are few, cross bucket boundaries: the windows over a whole entity join up
those that go on in the next bucket and number the versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_DAYS = 28
_DAY_MICROS = 86_400_000_000


def latest_per_key(obs: DataFrame, keys: list[str],
                   order: list[str] = ("_loaded_at", "_source_file")) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order`` values.  Rows come out sorted by ``keys``."""
    payload = [c for c in obs.columns if c not in keys and c not in order]
    best = Window.partitionBy(*keys).orderBy(F.struct(*order, *payload).desc())
    return obs.withColumn("_place", F.row_number().over(best)).where("_place = 1").drop("_place")


def join_with_nulls(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys``, where NULL equals NULL."""
    renamed = right.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return left.join(renamed, same).drop(*[f"_key_{k}" for k in keys])


def _differs(columns: list[str], before: Window) -> Column:
    """Whether a row differs from the one before it in any of ``columns``; the first row does."""
    now = F.struct(*columns)
    return ~now.eqNullSafe(F.lag(now).over(before))


def _in_buckets(obs: DataFrame, keys: list[str], ts: str, columns: list[str], tracked: list[str],
                dedup_order: list[str] | None, bucket_days: int) -> DataFrame:
    """The distinct observations with their time ``_bucket`` and the number of their ``_stretch`` in it."""
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_days * _DAY_MICROS))
    order = list(dedup_order or [])
    rows = obs.select(*keys, ts, *columns, *order, bucket.alias("_bucket")).repartition(*keys, "_bucket")
    if order:
        # The window below needs the same order, so that the observations are sorted once.
        rows = latest_per_key(rows, [*keys, "_bucket", ts], order)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    return (rows.withColumn("_changed", _differs(tracked, in_bucket).cast("int"))
            .withColumn("_stretch", F.sum("_changed").over(in_bucket)))


def _stretches(rows: DataFrame, keys: list[str], ts: str, tracked: list[str], carried: list[str]) -> DataFrame:
    """One row per stretch: its attributes, first and last ``ts``, and the version it belongs to.

    ``change_flag`` is 0 if the stretch goes on with the attributes of the one before it.
    """
    by_key = Window.partitionBy(*keys).orderBy("valid_from")
    return (rows.groupBy(*keys, "_bucket", "_stretch")
            .agg(F.min(ts).alias("valid_from"), F.max(ts).alias("last_seen"),
                 *[F.min(c).alias(c) for c in carried], *[F.first(c).alias(c) for c in tracked])
            .withColumn("change_flag", _differs(tracked, by_key).cast("int"))
            .withColumn("version_number", F.sum("change_flag").over(by_key).cast("int")))


def attribute_stretches(obs: DataFrame, keys: list[str], ts: str, tracked: list[str],
                        bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Stretches of equal ``tracked`` values in each entity's history, cut at bucket ends.

    ``obs`` must hold one row per ``keys + ts``.  See :func:`_stretches` for the columns.
    """
    return _stretches(_in_buckets(obs, keys, ts, tracked, tracked, None, bucket_days), keys, ts, tracked, [])


def change_flags(obs: DataFrame, keys: list[str], ts: str, tracked: list[str],
                 dedup_order: list[str] | None = ("_loaded_at", "_source_file"),
                 bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """The distinct observations with ``change_flag`` (1 when a version starts) and ``version_number``."""
    rows = _in_buckets(obs, keys, ts, tracked, tracked, dedup_order, bucket_days)
    stretches = _stretches(rows, keys, ts, tracked, []).select(
        *keys, "_bucket", "_stretch", "valid_from", "change_flag", "version_number")
    starts = F.when(F.col(ts) == F.col("valid_from"), F.col("change_flag")).otherwise(F.lit(0))
    return join_with_nulls(rows, stretches, [*keys, "_bucket", "_stretch"]).select(
        *keys, ts, *tracked, starts.alias("change_flag"), "version_number")


def with_validity(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``valid_to`` (next version's start) and ``is_current`` (no next version)."""
    w = Window.partitionBy(*keys).orderBy("version_number")
    return (versions.withColumn("valid_to", F.lead("valid_from").over(w))
            .withColumn("is_current", F.col("valid_to").isNull()))


def scd2(obs: DataFrame, keys: list[str], ts: str, tracked: list[str], carried: list[str],
         dedup_order: list[str] | None = ("_loaded_at", "_source_file"),
         bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Versions of each entity with ``version_number``, ``valid_from``, ``valid_to``, ``is_current``."""
    rows = _in_buckets(obs, keys, ts, [*tracked, *carried], tracked, dedup_order, bucket_days)
    versions = _stretches(rows, keys, ts, tracked, carried).groupBy(*keys, "version_number").agg(
        F.min("valid_from").alias("valid_from"), *[F.min(c).alias(c) for c in carried],
        *[F.first(c).alias(c) for c in tracked])
    return with_validity(versions, keys)
