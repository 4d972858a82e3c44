"""Time-zone-independent time text, UTC dates and hashed surrogate keys.

Every expression here works from ``unix_micros`` so the result is the UTC
value whatever the session time zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_SECOND_MICROS = 1_000_000

# Text that stands in for NULL fields in a surrogate key (dbt_utils convention).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def utc_parts(ts: Column) -> dict[str, Column]:
    """Zero-padded UTC calendar and clock fields of a timestamp, plus its microseconds."""
    m = F.unix_micros(ts)
    day_micros = F.pmod(m, F.lit(_DAY_MICROS))
    day = ((m - day_micros) / F.lit(_DAY_MICROS)).cast("int")
    date = F.date_from_unix_date(day)
    frac = F.pmod(m, F.lit(_SECOND_MICROS))
    secs = ((day_micros - frac) / F.lit(_SECOND_MICROS)).cast("int")
    return {
        "date": date,
        "yyyy": _pad(F.year(date), 4),
        "MM": _pad(F.month(date), 2),
        "dd": _pad(F.dayofmonth(date), 2),
        "HH": _pad(F.floor(secs / 3600), 2),
        "mm": _pad(F.pmod(F.floor(secs / 60), F.lit(60)), 2),
        "ss": _pad(F.pmod(secs, F.lit(60)), 2),
        "micros": frac,
    }


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC."""
    return utc_parts(ts)["date"]


def _clock(p: dict[str, Column], sep: str) -> Column:
    return F.concat(p["yyyy"], F.lit("-"), p["MM"], F.lit("-"), p["dd"], F.lit(sep),
                    p["HH"], F.lit(":"), p["mm"], F.lit(":"), p["ss"])


def utc_timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, plus ``.`` and the fraction without trailing zeros."""
    p = utc_parts(ts)
    fraction = F.regexp_replace(_pad(p["micros"], 6), "0+$", "")
    return F.when(ts.isNotNull(), F.concat(
        _clock(p, " "),
        F.when(p["micros"] != 0, F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    ))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text with a ``+00:00`` offset, microseconds shown when non-zero."""
    p = utc_parts(ts)
    return F.when(ts.isNotNull(), F.concat(
        _clock(p, "T"),
        F.when(p["micros"] != 0, F.concat(F.lit("."), _pad(p["micros"], 6))).otherwise(F.lit("")),
        F.lit("+00:00"),
    ))


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the fields as text joined by ``-``; NULL fields become a sentinel.

    Timestamps are rendered with :func:`utc_timestamp_text` so the key does not
    depend on the session time zone.
    """
    parts = [F.coalesce(c, F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def utc_timestamp_literal(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time such as ``'2027-01-01 00:00:00'``."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
