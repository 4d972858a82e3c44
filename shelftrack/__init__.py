"""shelftrack: retail listing and price-history analytics on Apache Spark.

The package turns archived search responses and snapshot CSV drops into a
day-partitioned raw snapshot table, and builds a type-2 product history,
price, stock and review facts and a price mart on top of it, guarded by
reusable data-quality checks.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions; jobs in :mod:`shelftrack.plans`
compose them and handle writes.
"""

__all__ = ["schemas", "session", "tables"]
