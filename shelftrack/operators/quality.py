"""Data-quality checks: each returns the violating rows, so no rows means pass.

Row-level checks over one model are evaluated in a single pass: every
(row, column) violation becomes an element of an array that is exploded,
instead of one scan per column.  :func:`quality_report` runs all declared
checks of the staging view and the five marts and reports one row per check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.keys import utc_timestamp_literal
from shelftrack.operators.incremental import hours_between
from shelftrack.schemas import STAR_COLUMNS


def _explode_violations(df: DataFrame, tests: list[tuple[str, Column]], carry: list[str],
                        value: dict[str, Column] | None = None) -> DataFrame:
    """One row per (row, test) whose condition is true, with ``column_name`` and ``carry``."""
    elems = []
    for name, failed in tests:
        fields = [F.lit(name).alias("column_name")]
        if value is not None:
            fields.append(value[name].alias("value"))
        elems.append(F.when(failed, F.struct(*fields)))
    hits = F.filter(F.array(*elems), lambda x: x.isNotNull())
    out = df.select(*carry, F.explode(hits).alias("_v"))
    cols = ["_v.column_name", *carry] + (["_v.value"] if value is not None else [])
    return out.select(*cols)


def check_not_null(df: DataFrame, columns: list[str], carry: list[str]) -> DataFrame:
    """Rows where a required column is NULL (an empty string is not NULL)."""
    return _explode_violations(df, [(c, F.col(c).isNull()) for c in columns], carry)


def check_accepted_range(df: DataFrame, bounds: dict[str, tuple], carry: list[str]) -> DataFrame:
    """Values outside inclusive ``(low, high)`` bounds, either optional; NULL passes."""
    tests = []
    for c, (lo, hi) in bounds.items():
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (F.col(c) < lo)
        if hi is not None:
            cond = cond | (F.col(c) > hi)
        tests.append((c, F.coalesce(cond, F.lit(False))))
    value = {c: F.col(c).cast("double") for c in bounds}
    return _explode_violations(df, tests, carry, value)


def check_accepted_values(df: DataFrame, allowed: dict[str, list]) -> DataFrame:
    """Distinct values outside the accepted list, with their row counts; NULL passes."""
    tests = [(c, F.col(c).isNotNull() & ~F.col(c).isin(vals)) for c, vals in allowed.items()]
    value = {c: F.col(c).cast("string") for c in allowed}
    return (_explode_violations(df, tests, [], value)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))


def check_expression(df: DataFrame, predicates: dict[str, Column], carry: list[str]) -> DataFrame:
    """Rows where a predicate is false; a NULL outcome passes."""
    return _explode_violations(df, [(n, F.coalesce(~p, F.lit(False))) for n, p in predicates.items()],
                               carry)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with ``n_rows``."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_rows")).filter("n_rows > 1"))


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Repeated combinations (NULLs group together), with ``n_rows``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).filter("n_rows > 1")


def check_relationship(children: dict[str, DataFrame], parent: DataFrame, key: str) -> DataFrame:
    """``(model, key)`` of non-NULL child keys without a parent row."""
    keys = parent.select(key).distinct()
    out = None
    for name, child in children.items():
        orphans = (child.select(key).filter(F.col(key).isNotNull()).distinct()
                   .join(keys, key, "left_anti")
                   .select(F.lit(name).alias("model"), key))
        out = orphans if out is None else out.unionByName(orphans)
    return out


def check_one_current_version(dim: DataFrame, key: str = "product_id") -> DataFrame:
    """Entities whose number of current rows is not exactly one, zero included."""
    return (dim.groupBy(key).agg(F.count_if("is_current").alias("current_row_count"))
            .filter("current_row_count != 1"))


def check_review_distribution(stg: DataFrame) -> DataFrame:
    """Rows whose star counts add up to more than ``reviews``; any NULL passes."""
    star_sum = sum((F.col(c) for c in STAR_COLUMNS[1:]), F.col(STAR_COLUMNS[0]))
    return (stg.withColumn("star_sum", star_sum.cast("int"))
            .filter(F.col("star_sum") > F.col("reviews"))
            .select("product_id", "scraped_at", "reviews", "star_sum"))


def check_source_freshness(raw: DataFrame, as_of="2026-12-29 00:00:00",
                           warn_hours: float = 26, error_hours: float = 50) -> DataFrame:
    """Age of the newest observation against ``as_of``: pass, warn or error."""
    now = as_of if isinstance(as_of, Column) else utc_timestamp_literal(as_of)
    age = hours_between(now, F.col("max_scraped_at"))
    return (raw.agg(F.max("scraped_at").alias("max_scraped_at"))
            .withColumn("age_hours", age)
            .withColumn("status", F.when(F.col("age_hours") > error_hours, F.lit("error"))
                        .when(F.col("age_hours") > warn_hours, F.lit("warn"))
                        .otherwise(F.lit("pass"))))


# Declared checks of the models ---------------------------------------------------------

_BOOL = [True, False]
_NON_NEG = (0, None)

# Per model: not-null columns, the unique combination, ranges, accepted values,
# ">= 0" expressions, and foreign keys to the dimension.
DECLARED = {
    "stg_products": {
        "not_null": ["product_id", "tsin", "title", "scraped_at", "_source_file", "_loaded_at"],
        "unique_combination": ["product_id", "scraped_at"],
        "range": {"price_min": _NON_NEG, "price_max": _NON_NEG, "listing_price": _NON_NEG,
                  "discount_pct": (0, 100), "rating": (0, 5), "reviews": _NON_NEG,
                  **{c: _NON_NEG for c in STAR_COLUMNS}},
        "values": {"is_multi_offer": _BOOL, "in_stock": _BOOL, "is_preorder": _BOOL},
    },
    "dim_products": {
        "not_null": ["product_key", "product_id", "title", "valid_from", "is_current"],
        "unique": ["product_key"],
        "unique_combination": ["product_id", "valid_from"],
    },
    "fct_price_snapshots": {
        "not_null": ["product_id", "scraped_at"],
        "unique_combination": ["product_id", "scraped_at"],
        "range": {"discount_pct": (0, 100)},
        "values": {"is_multi_offer": _BOOL},
        "non_negative": ["listing_price", "price_min", "price_max"],
        "relationship": "product_id",
    },
    "fct_stock_snapshots": {
        "not_null": ["product_id", "scraped_at"],
        "unique_combination": ["product_id", "scraped_at"],
        "values": {"in_stock": _BOOL, "is_preorder": _BOOL},
        "relationship": "product_id",
    },
    "fct_review_snapshots": {
        "not_null": ["product_id", "scraped_at"],
        "unique_combination": ["product_id", "scraped_at"],
        "range": {"rating": (0, 5), "reviews": _NON_NEG, **{c: _NON_NEG for c in STAR_COLUMNS}},
        "relationship": "product_id",
    },
    "price_intelli": {
        "not_null": ["product_id", "title", "scraped_at"],
        "unique_combination": ["product_id", "scraped_at"],
        "range": {"discount_pct": (0, 100)},
        "values": {"is_multi_offer": _BOOL},
        "non_negative": ["price_min"],
    },
}


def _row_checks(model: str, df: DataFrame, spec: dict) -> DataFrame:
    """Failure counts of every row-level check of one model, from one aggregate."""
    counts = []
    for c in spec.get("not_null", []):
        counts.append((f"not_null_{model}_{c}", F.count_if(F.col(c).isNull())))
    for c, (lo, hi) in spec.get("range", {}).items():
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (F.col(c) < lo)
        if hi is not None:
            cond = cond | (F.col(c) > hi)
        counts.append((f"accepted_range_{model}_{c}", F.count_if(F.coalesce(cond, F.lit(False)))))
    for c, vals in spec.get("values", {}).items():
        counts.append((f"accepted_values_{model}_{c}",
                       F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(vals))))
    for c in spec.get("non_negative", []):
        counts.append((f"expression_is_true_{model}_{c}", F.count_if(F.col(c) < 0)))
    if not counts:
        return None
    agg = df.agg(*[e.alias(f"c{i}") for i, (_, e) in enumerate(counts)])
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"),
                                         F.col(f"c{i}").cast("bigint").alias("failures"))
                                for i, (n, _) in enumerate(counts)]))
    return agg.select(stack.alias("r")).select(F.lit(model).alias("model"), "r.*")


def _count(model: str, name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(model).alias("model"), F.lit(name).alias("check_name"), "failures")


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """One row per declared check: model, check name, failure count and status."""
    parts = []
    dim = models["dim_products"]
    for model, spec in DECLARED.items():
        df = models[model]
        rows = _row_checks(model, df, spec)
        if rows is not None:
            parts.append(rows)
        combo = spec.get("unique_combination")
        if combo:
            name = f"unique_combination_{model}_{'_'.join(combo)}"
            parts.append(_count(model, name, check_unique_combination(df, combo)))
        for c in spec.get("unique", []):
            parts.append(_count(model, f"unique_{model}_{c}", check_unique(df, c)))
        key = spec.get("relationship")
        if key:
            parts.append(_count(model, f"relationships_{model}_{key}",
                                check_relationship({model: df}, dim, key)))
    parts.append(_count("dim_products", "assert_one_version_per_product",
                        check_one_current_version(dim)))
    parts.append(_count("stg_products", "assert_review_distribution_matches_total",
                        check_review_distribution(models["stg_products"])))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                             .otherwise(F.lit("fail")))
