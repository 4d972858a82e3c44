"""Type-2 history and the as-of join against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shelftrack.operators.asof import as_of_join
from shelftrack.operators.scd2 import _in_buckets, change_flags, scd2

BASE = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
SCHEMA = ("product_id bigint, scraped_at timestamp, title string, brand string, "
          "tsin bigint, offer_id bigint, _loaded_at timestamp, _source_file string")


def _observations(seed: int, n: int = 600):
    """Random observations: one hot product, NULL attributes, changes and changes back,
    the same key loaded twice with a later load."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        pid = 1 if rng.random() < 0.35 else rng.randint(2, 25)
        t = BASE + dt.timedelta(hours=rng.randint(0, 24 * 200))
        title = rng.choice(["A", "B", None])
        brand = rng.choice(["X", None])
        loaded = t + dt.timedelta(days=rng.randint(0, 30))
        rows.append((pid, t, title, brand, rng.choice([None, 10, 11, 12]), rng.randint(1, 5),
                     loaded, f"f{rng.randint(0, 3)}.csv"))
    for r in rows[:40]:
        rows.append((r[0], r[1], "LATE", r[3], r[4], r[5], r[6] + dt.timedelta(days=1), r[7]))
    return rows


def _brute_scd2(rows):
    latest = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in latest or (r[6], r[7]) > (latest[key][6], latest[key][7]):
            latest[key] = r
    by_product = {}
    for r in latest.values():
        by_product.setdefault(r[0], []).append(r)
    out = set()
    for pid, obs in by_product.items():
        obs.sort(key=lambda r: r[1])
        versions = []
        for r in obs:
            if not versions or (r[2], r[3]) != versions[-1]["attrs"]:
                versions.append({"attrs": (r[2], r[3]), "start": r[1], "tsin": [], "offer": []})
            versions[-1]["tsin"].append(r[4])
            versions[-1]["offer"].append(r[5])
        for i, v in enumerate(versions):
            end = versions[i + 1]["start"] if i + 1 < len(versions) else None
            tsins = [x for x in v["tsin"] if x is not None]
            out.add((pid, i + 1, v["start"], end, end is None, *v["attrs"],
                     min(tsins) if tsins else None, min(v["offer"])))
    return out


def test_scd2_matches_brute_force_across_buckets(spark):
    rows = _observations(1)
    df = spark.createDataFrame(rows, SCHEMA)
    want = _brute_scd2(rows)
    for bucket_days in (1, 7, 400):
        got = scd2(df, ["product_id"], "scraped_at", ["title", "brand"], ["tsin", "offer_id"],
                   bucket_days=bucket_days).collect()
        got = {(r.product_id, r.version_number, r.valid_from.replace(tzinfo=dt.timezone.utc),
                None if r.valid_to is None else r.valid_to.replace(tzinfo=dt.timezone.utc),
                r.is_current, r.title, r.brand, r.tsin, r.offer_id) for r in got}
        assert got == want, bucket_days


def test_flags_and_numbers_agree_with_the_versions(spark):
    rows = _observations(2)
    want = _brute_scd2(rows)
    starts = {(pid, start): number for pid, number, start, *_ in want}
    df = spark.createDataFrame(rows, SCHEMA)
    for bucket_days in (1, 28):
        got = change_flags(df, ["product_id"], "scraped_at", ["title", "brand"], bucket_days=bucket_days).collect()
        got = {(r.product_id, r.scraped_at.replace(tzinfo=dt.timezone.utc)): (r.change_flag, r.version_number) for r in got}
        assert set(got) == {(r[0], r[1]) for r in rows}
        assert {k: n for k, (flag, n) in got.items() if flag} == starts
        for (pid, at), (_, number) in got.items():
            assert number == max(n for (p, start), n in starts.items() if p == pid and start <= at)


def test_history_shuffles_observations_once(spark):
    df = spark.createDataFrame([], SCHEMA)
    plan = scd2(df, ["product_id"], "scraped_at", ["title"], ["tsin"])._jdf.queryExecution().executedPlan().toString()
    # The second exchange brings together each entity's stretches.
    assert plan.count("Exchange") == 2 and "Join" not in plan


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(3)
    versions, facts = [], []
    for pid in range(1, 8):
        starts = sorted({BASE + dt.timedelta(hours=rng.randint(0, 24 * 150)) for _ in range(5)})
        for i, s in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) else None
            versions.append((pid, s, end, f"v{pid}-{i}"))
    for _ in range(500):
        pid = rng.randint(1, 9)
        facts.append((pid, BASE + dt.timedelta(hours=rng.randint(-48, 24 * 200)), rng.random()))
    vdf = spark.createDataFrame(versions, "product_id bigint, valid_from timestamp, "
                                          "valid_to timestamp, label string")
    fdf = spark.createDataFrame(facts, "product_id bigint, scraped_at timestamp, price double")
    want = set()
    for pid, t, price in facts:
        for vpid, s, e, label in versions:
            if vpid == pid and s <= t and (e is None or t < e):
                want.add((pid, t, price, label))
    for bucket_days in (1, 28):
        got = as_of_join(fdf, vdf, ["product_id"], "scraped_at", bucket_days=bucket_days).collect()
        got = {(r.product_id, r.scraped_at.replace(tzinfo=dt.timezone.utc), r.price, r.label)
               for r in got}
        assert got == want, bucket_days


def test_as_of_join_open_interval_reaches_newest_fact(spark):
    vdf = spark.createDataFrame([(1, BASE, None, "only")],
                                "product_id bigint, valid_from timestamp, valid_to timestamp, "
                                "label string")
    far = BASE + dt.timedelta(days=700)
    fdf = spark.createDataFrame([(1, far)], "product_id bigint, scraped_at timestamp")
    got = as_of_join(fdf, vdf, ["product_id"], "scraped_at").select("label").collect()
    assert [r.label for r in got] == ["only"]


def test_observations_are_sorted_once(spark):
    obs = spark.createDataFrame(_observations(5), SCHEMA)
    rows = _in_buckets(obs, ["product_id"], "scraped_at", ["title"], ["title"], ["_loaded_at"], 28)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan
