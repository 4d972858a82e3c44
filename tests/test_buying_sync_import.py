"""Best buys, price outlook, search ranks, the synced dimension and imported history, by their own rules."""

import datetime as dt
import random
import re

import pytest
from shelftrack.plans import buying, extract, monitor, sync
from shelftrack.plans.marts import dim_products, split_at_cutoff
from shelftrack.plans.migrate import exported_history
from shelftrack.schemas import RAW_COLUMNS, RAW_SCHEMA


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def raw_rows(spark, rows: list[dict]):
    base = dict.fromkeys(RAW_COLUMNS) | {"_source_file": "a.csv", "_loaded_at": at(0)}
    return spark.createDataFrame([tuple((base | r)[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def test_best_buys_are_the_unbeaten_offers(spark):
    rng = random.Random(5)
    offers = [{"product_id": i, "category_slug": rng.choice("ab"), "scraped_at": at(0), "in_stock": True,
               "price_min": rng.randint(1, 12) / 1, "rating": rng.randint(1, 12) / 2, "reviews": rng.randint(0, 12)}
              for i in range(300)]

    def beaten(o):
        merits = [(-p["price_min"], p["rating"], p["reviews"]) for p in offers if p["category_slug"] == o["category_slug"]]
        own = (-o["price_min"], o["rating"], o["reviews"])
        return any(m != own and all(x >= y for x, y in zip(m, own)) for m in merits)
    got = {r.product_id for r in buying.best_buys(raw_rows(spark, offers)).collect()}
    assert got == {o["product_id"] for o in offers if not beaten(o)}
    assert buying.best_buys(raw_rows(spark, [])).count() == 0


def test_next_price_crosses_time_buckets(spark):
    days = {1: [0, 1, 27, 28, 90, 400], 2: [5], 3: [10, 300]}
    rows = [(p, at(d), float(d)) for p, of in days.items() for d in of]
    seen = spark.createDataFrame(rows, "product_id long, scraped_at timestamp, price double")
    got = {(r.product_id, r.price): r.next_price for r in buying.with_next_price(seen).collect()}
    assert got == {(p, float(d)): float(n) if n is not None else None
                   for p, of in days.items() for d, n in zip(of, [*of[1:], None])}


def test_price_outlook_holds_on_later_observations(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/raw_products.parquet")
    outlook = {r.product_id: r for r in buying.price_drop_outlook(raw).collect()}
    following = {}
    for r in raw.where("price_min is not null and scraped_at > '2026-08-01 00:00:00'").orderBy("scraped_at").collect():
        following.setdefault(r.product_id, r.price_min)
    errors = [(o.drop_probability - (following[p] < o.price)) ** 2 for p, o in outlook.items() if p in following]
    assert len(errors) > 500 and sum(errors) / len(errors) < 0.2
    earlier = buying.price_drop_outlook(raw.where("scraped_at <= '2026-08-01 00:00:00'"))
    assert {r.product_id: round(r.drop_probability, 12) for r in earlier.collect()} == {
        p: round(o.drop_probability, 12) for p, o in outlook.items()}


def test_price_outlook_without_any_history(spark):
    rows = [{"product_id": 1, "scraped_at": at(0), "price_min": 0.0}, {"product_id": 2, "scraped_at": at(0)}]
    assert [(r.product_id, r.drop_probability) for r in buying.price_drop_outlook(raw_rows(spark, rows)).collect()] == [
        (1, 0.5)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_ranks_follow_the_order_of_first_appearance(spark, data_root, folder):
    first = extract.run_dedup_first_seen(spark, f"{data_root}/{folder}").collect()
    ranks = {(r.run_id, r.product_id): r for r in monitor.run_search_rank_history(spark, f"{data_root}/{folder}").collect()}
    assert len(ranks) == len(first)
    runs, history = {}, {}
    for row in sorted(first, key=lambda r: (r.run_id, r.page_no, r.pos)):
        runs.setdefault(row.run_id, []).append(row.product_id)
    for run, products in runs.items():
        for place, product in enumerate(products, 1):
            row = ranks[run, product]
            assert row.rank == place
            history.setdefault((product, row.category_slug), []).append((row.scraped_at, run, place))
    for row in ranks.values():
        before = [h for h in history[row.product_id, row.category_slug] if h[0] < row.scraped_at]
        expected = max(before) if before else (None, None, None)
        assert (row.previous_at, row.previous_rank) == (expected[0], expected[2])
        assert row.rank_change == (expected[2] - row.rank if before else None)


def test_synced_copy_equals_the_new_dimension(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/odd/raw_products.parquet")
    old, new = dim_products(split_at_cutoff(raw)[0]), dim_products(raw)
    changes = sync.dimension_changes(old, new)
    assert {r.change for r in changes.select("change").distinct().collect()} >= {"insert", "update"}
    assert sorted(map(str, sync.apply_changes(old, changes).collect())) == sorted(map(str, new.collect()))
    for state, other in ((old, None), (new, old), (old, new)):  # the way back deletes versions
        done = sync.sync_copy(spark, state, f"{scratch}/copy").count()
        assert other is None or done == changes.count()
        assert sorted(map(str, sync.read_copy(spark, f"{scratch}/copy").collect())) == sorted(map(str, state.collect()))
    assert sync.sync_copy(spark, old, f"{scratch}/copy").count() == 0


def test_records_of_one_large_exported_file_are_spread_over_tasks(spark):
    lines = spark.createDataFrame([("a.csv", 1, ",".join(RAW_COLUMNS))], "file_name string, line_no long, line string")
    plan = exported_history(lines, 50)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(file_name" not in plan
    assert re.search(r"hashpartitioning\(product_id#\d+L?, scraped_at#\d+, 50\)", plan)
