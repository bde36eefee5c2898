"""Queries without reference SQL, checked against exact or brute-force versions on the test tables."""

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import stats
from marketlens.plans import experiments, favourites, kpis, listings, vault


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_hourly_favouriters_within_five_percent(spark, sf):
    approx = favourites.run_approx_hourly_favouriters(spark, sf)
    exact = (favourites.enriched_from_dir(spark, sf, actions=[favourites.FAV_ADD])
             .where(F.col("action") == favourites.FAV_ADD)
             .groupBy("action_date", "action_hour", "lvl_2_cat").agg(F.count_distinct("user_id").alias("exact")))
    keys = ["action_date", "action_hour", "lvl_2_cat"]
    joined = exact.join(approx, keys, "full").collect()
    assert joined
    for r in joined:
        assert r["exact"] is not None and r["users_approx"] is not None
        assert abs(r["users_approx"] - r["exact"]) <= math.ceil(0.05 * r["exact"])


def test_approx_daily_visitors_within_five_percent(spark, sf):
    approx = {r["event_date"]: r["visitors_approx"] for r in kpis.run_approx_daily_visitors(spark, sf).collect()}
    valid = kpis.filter_valid_events(spark.read.parquet(os.path.join(sf, "clickstream.parquet")))
    exact = {r[0]: r[1] for r in valid.groupBy(F.to_date(F.timestamp_seconds("timestamp"))).agg(
        F.count_distinct("partyId")).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= math.ceil(0.05 * n)


def test_approx_order_percentiles_within_rank_bound(spark, sf):
    orders = spark.read.parquet(os.path.join(sf, "ab_orders.parquet"))
    samples = {r["metric"]: [] for r in experiments.percentile_samples(orders).select("metric").distinct().collect()}
    for r in experiments.percentile_samples(orders).collect():
        samples[r["metric"]].append(r["value"])
    for r in experiments.run_approx_order_percentiles(spark, sf).collect():
        values = samples[r["metric"]]
        lo = np.percentile(values, (r["p"] - 0.01) * 100)
        hi = np.percentile(values, (r["p"] + 0.01) * 100)
        assert r["value"] in set(values)
        assert lo <= r["value"] <= hi


def test_lift_intervals_match_a_plain_bootstrap(spark, sf):
    got = {r["test"]: r for r in experiments.run_ab_lift_intervals(spark, sf).collect()}
    report = {r["test"]: r["lift"] for r in experiments.run_ab_report(spark, sf).collect()}
    samples = {}
    for r in experiments.ab_samples(*(spark.read.parquet(os.path.join(sf, f"{t}.parquet")) for t in ("ab_orders", "ab_visitors"))).collect():
        samples.setdefault((r["test"], r["group"]), []).append((r["value"], int(r["weight"])))
    assert got.keys() == report.keys() == {test for test, _ in samples}
    generator = np.random.default_rng(7)
    for test, row in got.items():
        means = []
        for group in "AB":
            values, weights = map(np.array, zip(*samples[test, group]))
            means.append(generator.multinomial(weights.sum(), weights / weights.sum(), 20_000) @ values / weights.sum())
        low, high = np.percentile(means[1] / means[0] - 1, [2.5, 97.5])
        assert math.isclose(row["lift"], report[test])
        assert abs(row["lift_low"] - low) < 0.05 * (high - low) and abs(row["lift_high"] - high) < 0.05 * (high - low)


def test_lift_intervals_of_small_samples(spark):
    rows = [("even", "A", 1.0, 1), ("even", "B", 1.0, 1), ("even", "B", 3.0, 1), ("no buyers", "A", 0.0, 5), ("no buyers", "B", 1.0, 5),
            ("empty", "B", 1.0, 5), ("some zero", "A", 0.0, 1), ("some zero", "A", 2.0, 1), ("some zero", "B", 1.0, 1)]
    found = {r["test"]: r[1:] for r in stats.lift_intervals(
        spark.createDataFrame(rows, "test string, arm string, x double, n long"), "test", "arm", "x", "n").collect()}
    # One of four draws of B has only ones, one only threes; a draw of A without its 2 is left out.
    assert found == {"even": (1.0, 0.0, 2.0), "no buyers": (None,) * 3, "empty": (None,) * 3, "some zero": (0.0, -0.5, 0.0)}


def test_price_regression_matches_numpy(spark, sf):
    got = {r["term"]: r["coefficient"] for r in listings.run_price_regression(spark, sf).collect()}
    rows = listings.run_prepare_listings(spark, sf)
    prepared = listings.prepare_listings(spark.read.parquet(os.path.join(sf, "listings.parquet")))
    cols = ["last_price", *listings.REGRESSION_FEATURES]
    data = np.array([[r[c] for c in cols] for r in prepared.select(*cols).dropna().collect()], dtype=float)
    x = np.column_stack([np.ones(len(data)), data[:, 1:]])
    ref = np.linalg.lstsq(x, data[:, 0], rcond=None)[0]
    assert rows.count() > 0
    for name, value in zip(["intercept", *listings.REGRESSION_FEATURES], ref):
        assert math.isclose(got[name], value, rel_tol=1e-6, abs_tol=1e-6)


def test_publish_user_rankings_lists_the_rankings(spark, sf):
    published = {r["serving_key"]: r["members"] for r in favourites.run_publish_user_rankings(spark, sf).collect()}
    favs = favourites.run_user_top_favourites(spark, sf).where(F.col("user_id").isNotNull()).collect()
    views = favourites.run_user_top_views(spark, sf).where(F.col("user_id").isNotNull()).collect()
    expect = {}
    for r in favs:
        key = f"user:{r['user_id']}:fav:level3:2024-3-5:{r['action_hour']:02d}h:top5"
        expect.setdefault(key, []).append((r["rank"], r["lvl_3_cat"], r["score"]))
    for r in views:
        key = f"user:{r['user_id']}:view:level3:2024-3-5:{r['action_hour']:02d}h:top10"
        expect.setdefault(key, []).append((r["rank"], r["lvl_3_cat"], r["views"]))
    assert {k: [tuple(m) for m in v] for k, v in published.items()} == {k: sorted(v) for k, v in expect.items()}


def test_vault_load_summary_counts_each_table(spark, sf):
    summary = {}
    for r in vault.run_vault_load(spark, sf).collect():
        summary[r["table_name"]] = summary.get(r["table_name"], 0) + r["row_count"]
    assert summary[vault.REPORTED_NAMES[vault.STAGE]] == vault.run_stage_posts(spark, sf).count()
    assert summary[vault.REPORTED_NAMES[vault.HUB_POST]] == vault.run_hub_posts(spark, sf).count()
    assert summary[vault.REPORTED_NAMES[vault.HUB_USER]] == vault.run_hub_users(spark, sf).count()
    assert summary[vault.REPORTED_NAMES[vault.LINK_POST_USER]] == vault.run_link_post_user(spark, sf).count()
    assert summary[vault.REPORTED_NAMES[vault.SAT_POST]] == vault.run_sat_posts(spark, sf).count()
