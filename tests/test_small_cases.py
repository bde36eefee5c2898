"""Small inputs with answers worked out by hand, and brute-force checks of the distributed operators."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.ids import extract_uuid, hash_key
from marketlens.functions.text import serving_key
from marketlens.operators.cleaning import bucket_ranges, classify_floor, replace_with_medians
from marketlens.operators.hierarchy import HierarchyTooDeep, flatten_hierarchy
from marketlens.operators.profiling import histogram, sorted_distinct
from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.stats import least_squares, mann_whitney, pearson, relative_lift
from marketlens.plans import catalog, experiments, favourites, kpis, listings

TREE = [(1, None, 0), (2, 1, 1), (3, 1, 2), (4, 2, 7), (5, 3, 7), (6, 4, 9), (8, 99, 5)]


def test_hierarchy_keeps_newest_row_and_old_child_paths(spark):
    tree = spark.createDataFrame(TREE, "id long, parent_id long, cat long")
    paths = {r["cat_id"]: r["cat_path"] for r in catalog.category_paths(tree).collect()}
    assert paths[7] == "0-2-7"
    assert paths[9] == "0-1-7-9"
    assert 5 not in paths
    assert paths[0] == "0"


def test_hierarchy_too_deep_raises(spark):
    rows = [(1, None, 0)] + [(i, i - 1, i) for i in range(2, 20)]
    tree = spark.createDataFrame(rows, "id long, parent_id long, cat long")
    with pytest.raises(HierarchyTooDeep):
        flatten_hierarchy(tree, max_depth=10)
    assert flatten_hierarchy(tree, max_depth=30).count() == 19


def test_catalog_levels_fill_missing_with_zero(spark):
    tree = spark.createDataFrame(TREE, "id long, parent_id long, cat long")
    skus = spark.createDataFrame([("ABC", 7), ("abc", 7), ("x", 1), ("y", 42)], "sku_id string, cat long")
    rows = {(r["cat_id"], r["sku_id"]): r for r in catalog.build_catalog(tree, skus).collect()}
    assert set(rows) == {(7, "abc"), (1, "x")}
    r = rows[(7, "abc")]
    assert (r["lvl_0_cat"], r["lvl_1_cat"], r["lvl_2_cat"], r["lvl_3_cat"], r["lvl_4_cat"]) == (0, 2, 7, 0, 0)


def _enriched(spark, rows):
    """rows: (action, 'HH:MM:SS' on 2024-03-05, item) for one user and category."""
    out = []
    for action, hms, item in rows:
        ts = dt.datetime.fromisoformat(f"2024-03-05T{hms}+00:00").timestamp()
        out.append(("u1", item, 20, 300, action, ts))
    df = spark.createDataFrame(out, "user_id string, item_id string, lvl_2_cat long, lvl_3_cat long, action string, timestamp double")
    df = df.withColumn("action_dt", F.timestamp_seconds(F.floor("timestamp")))
    return df.withColumn("action_date", F.to_date("action_dt")).withColumn("action_hour", F.hour("action_dt"))


@pytest.mark.parametrize("rows, score", [
    ([("favRemove", "10:00:00", "i"), ("favAdd", "10:01:00", "i")], 1),
    ([("favAdd", "10:00:00", "i"), ("favRemove", "10:01:00", "i"), ("favRemove", "10:02:00", "i")], -1),
    ([("favAdd", "10:00:00", "i"), ("favRemove", "10:00:00", "i")], 0),
])
def test_net_score(spark, rows, score):
    got = favourites.net_favourite_scores(_enriched(spark, rows)).collect()
    assert [r["score"] for r in got] == [score]


def test_net_score_hours_are_separate(spark):
    enr = _enriched(spark, [("favAdd", "10:59:00", "i"), ("favRemove", "11:01:00", "i")])
    scores = {r["action_hour"]: (r["score"], r["add_cnt"]) for r in favourites.net_favourite_scores(enr).collect()}
    assert scores == {10: (1, 1), 11: (0, 0)}
    top = favourites.user_top_favourites(favourites.net_favourite_scores(enr), "2024-03-05").collect()
    assert [(r["action_hour"], r["score"]) for r in top] == [(10, 1)]


def test_negative_score_still_ranks(spark):
    enr = _enriched(spark, [("favAdd", "10:00:00", "i"), ("favRemove", "10:01:00", "i"), ("favRemove", "10:02:00", "i")])
    top = favourites.user_top_favourites(favourites.net_favourite_scores(enr), "2024-03-05").collect()
    assert [(r["rank"], r["score"]) for r in top] == [(1, -1)]


def test_serving_key_padding(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 2, 3, 4, 5),)], "ts timestamp")
    got = df.select(serving_key("fav:level2:", "ts", F.hour("ts"), "top5")).first()[0]
    assert got == "fav:level2:2021-1-2:03h:top5"


def test_uuid_extraction(spark):
    df = spark.createDataFrame([("user:ABCDEF12-3456-7890-abcd-ef1234567890",), ("abcdef12-3456-7890-abcd-ef1234567890",),
                                ("sku:",), ("sku:abc:def",), (None,)], "v string")
    got = [r[0] for r in df.select(extract_uuid("v")).collect()]
    assert got == ["abcdef12-3456-7890-abcd-ef1234567890", None, None, None, None]


CLICKS = "timestamp long, partyId string, sessionId string, eventType string, item_price long, detectedDuplicate boolean, detectedCorruption boolean"


def test_shop_kpis_small_case(spark):
    rows = [(100, "p1", "s1", "itemBuyEvent", 100, False, False), (101, "p1", "s1", "itemBuyEvent", 51, False, False),
            (102, "p2", "s2", "pageViewEvent", None, False, False), (103, "p3", "s3", "itemBuyEvent", 999, True, False),
            (104, "p4", "s4", "itemBuyEvent", 5, None, False)]
    df = spark.createDataFrame(rows, CLICKS)
    r = kpis.shop_kpis(df, 100, 104).first()
    assert (r["revenue"], r["visitors"], r["purchases"], r["aov"]) == (151, 2, 1, 151.0)
    r = kpis.shop_kpis(df, 200, 300).first()
    assert (r["revenue"], r["visitors"], r["purchases"], r["aov"]) == (0, 0, 0, 0.0)
    assert kpis.shop_kpis(df, fields="aov,revenue").columns == ["aov", "revenue"]
    with pytest.raises(ValueError):
        kpis.shop_kpis(df, fields="revenue; drop table")


ORDERS = "transactionId long, visitorId long, date date, revenue long, group string"
VISITORS = "date date, group string, visitors long"


def test_cumulative_buyers_count_once(spark):
    d = [dt.date(2019, 8, i) for i in (1, 2, 3)]
    orders = spark.createDataFrame([(1, 1, d[0], 10, "A"), (2, 2, d[0], 10, "A"), (3, 2, d[1], 10, "A"),
                                    (4, 3, d[2], 10, "A"), (4, 3, d[2], 10, "A")], ORDERS)
    visitors = spark.createDataFrame([(x, "A", 5) for x in d], VISITORS)
    got = sorted((r["date"], r["buyers"], r["orders"], r["visitors"])
                 for r in experiments.cumulative_series(orders, visitors).collect())
    assert got == [(d[0], 2, 2, 5), (d[1], 2, 3, 10), (d[2], 3, 4, 15)]


def test_conversion_sample_keeps_zero_count(spark):
    d = dt.date(2019, 8, 1)
    orders = spark.createDataFrame([(1, 1, d, 10, "A"), (2, 2, d, 10, "A"), (3, 3, d, 10, "A"), (4, 3, d, 10, "A"),
                                    (5, 3, d, 10, "A")], ORDERS)
    visitors = spark.createDataFrame([(d, "A", 10)], VISITORS)
    rows = experiments.conversion_sample(orders, visitors).collect()
    for variant, mean in (("raw", 0.5), ("clean", 2 / 9)):
        sample = [(r["orders"], r["weight"]) for r in rows if r["variant"] == variant]
        assert dict(sample)[0] == 7
        assert math.isclose(sum(o * w for o, w in sample) / sum(w for _, w in sample), mean)


def test_mann_whitney_small_case(spark):
    a = [0] * 8 + [1, 2]
    b = [0] * 5 + [1, 1, 1, 2, 3]
    df = spark.createDataFrame([("t", "A", float(v)) for v in a] + [("t", "B", float(v)) for v in b],
                               "test string, group string, value double")
    r = mann_whitney(df, "test", "group", "value").first()
    assert r["u1"] == 35
    assert math.isclose(r["sigma"], 11.209723, rel_tol=1e-6)
    assert math.isclose(r["z"], 1.293520, rel_tol=1e-6)
    assert math.isclose(r["p_value"], 0.195831, rel_tol=1e-5)
    lift = relative_lift(df, "test", "group", "value").first()["lift"]
    assert math.isclose(lift, 1.666667, rel_tol=1e-6)


def test_mann_whitney_matches_pair_counting(spark):
    rnd = random.Random(7)
    a = [rnd.randint(0, 30) for _ in range(300)]
    b = [rnd.randint(0, 35) for _ in range(250)]
    df = spark.createDataFrame([("t", "A", float(v)) for v in a] + [("t", "B", float(v)) for v in b],
                               "test string, group string, value double")
    u1 = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)
    assert math.isclose(mann_whitney(df, "test", "group", "value").first()["u1"], u1)


def test_mann_whitney_empty_group_is_null(spark):
    df = spark.createDataFrame([("t", "A", 1.0), ("t", "A", 2.0)], "test string, group string, value double")
    assert mann_whitney(df, "test", "group", "value").first()["p_value"] is None


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(11)
    vals = {"a": [rnd.choice([1, 2, 2, 3, 10, 50]) for _ in range(501)], "b": [rnd.gauss(0, 1) for _ in range(200)],
            "c": [4.0]}
    df = spark.createDataFrame([(g, float(v)) for g, vs in vals.items() for v in vs] + [("a", None), ("b", float("nan"))],
                               "g string, v double")
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, "v", [0.25, 0.5, 0.95, 0.99], "g").collect()}
    for g, vs in vals.items():
        for p in (0.25, 0.5, 0.95, 0.99):
            assert math.isclose(got[(g, p)], float(np.percentile(vs, p * 100)), rel_tol=1e-9, abs_tol=1e-12)


def test_percentiles_small_case(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "v double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, "v", [0.95, 0.99]).collect()}
    assert math.isclose(got[0.95], 8.95) and math.isclose(got[0.99], 9.79)


def test_median_replacement_small_case(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([10.0, 12.0, 20.0, 40.0, 200.0, 300.0, None])],
                               "id long, living_area double")
    out = replace_with_medians(df, {"living_area": listings.OUTLIER_RULES["living_area"]})
    assert [r["living_area"] for r in out.orderBy("id").collect()] == [25.0, 25.0, 20.0, 40.0, 30.0, 30.0, 27.5]


def test_floor_type_and_buckets(spark):
    df = spark.createDataFrame([(1, 1.0), (5, 5.0), (3, 5.0), (3, None), (1, None)], "floor long, total double")
    assert [r[0] for r in df.select(classify_floor("floor", "total")).collect()] == ["first", "last", "other", None, "first"]
    days = spark.createDataFrame([(v,) for v in (230, 231, 730, 731, 1580, 1581)], "d long")
    got = [r[0] for r in days.select(bucket_ranges("d", listings.EXPOSURE_BUCKETS)).collect()]
    assert got == [None, "long", "long", "very long", "longest", None]


def test_histogram_small_case(spark):
    df = spark.createDataFrame([(0.0, 5.0), (2.0, 5.0), (4.0, None), (10.0, float("nan"))], "x double, c double")
    rows = histogram(df, ["x", "c"], 5).collect()
    assert [r["count"] for r in sorted(rows, key=lambda r: r["bin"]) if r["column_name"] == "x"] == [1, 1, 1, 0, 1]
    const = sorted((r for r in rows if r["column_name"] == "c"), key=lambda r: r["bin"])
    assert const[0]["lo"] == 4.5 and const[-1]["hi"] == 5.5 and sum(r["count"] for r in const) == 2


def test_hash_keys(spark):
    df = spark.createDataFrame([(1, 1, None)], "userId long, id long, missing long")
    r = df.select(hash_key("userId", "id").alias("p"), hash_key("userId").alias("u"), hash_key("userId", "missing").alias("n")).first()
    assert r["p"] == "ec308451c1d095c528cfa3c009ea7235"
    assert r["u"] == "c4ca4238a0b923820dcc509a6f75849b"
    assert r["n"] is None


def test_centre_km_rounds_half_to_even(spark):
    df = spark.createDataFrame([(500.0,), (1500.0,), (2500.0,)], "cityCenters_nearest double")
    got = [r[0] for r in df.select(F.bround(F.col("cityCenters_nearest") / 1000.0, 0)).collect()]
    assert got == [0.0, 2.0, 2.0]


def test_sorted_distinct_puts_missing_last(spark):
    df = spark.createDataFrame([(2.5,), (float("nan"),), (None,), (2.5,), (3.0,), (1.0,)], "v double")
    assert [(r["pos"], r["value"]) for r in sorted_distinct(df, "v").orderBy("pos").collect()] == [
        (1, 1.0), (2, 2.5), (3, 3.0), (4, None)]


def test_least_squares_matches_numpy(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(400, 3))
    y = 3 + x @ np.array([1.5, -2.0, 0.5]) + rnd.normal(scale=0.1, size=400)
    df = spark.createDataFrame([(float(y[i]), *map(float, x[i])) for i in range(400)], "y double, a double, b double, c double")
    got = {r["term"]: r["coefficient"] for r in least_squares(df, "y", ["a", "b", "c"]).collect()}
    ref = np.linalg.lstsq(np.column_stack([np.ones(400), x]), y, rcond=None)[0]
    for name, value in zip(["intercept", "a", "b", "c"], ref):
        assert math.isclose(got[name], value, rel_tol=1e-6, abs_tol=1e-9)


def test_pearson_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 6.0, 5.0)], "y double, x double, k double")
    got = {r["feature"]: r["correlation"] for r in pearson(df, "y", ["x", "k"]).collect()}
    assert got["k"] is None and got["x"] > 0.99


def test_sort_rows_puts_missing_last(spark):
    from marketlens.operators.topk import sort_rows
    df = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "id long, v long")
    assert [r["id"] for r in sort_rows(df, ["v"], [True]).collect()] == [3, 2, 1]
    assert [r["id"] for r in sort_rows(df, ["v"]).collect()] == [2, 3, 1]


def test_register_views_exposes_events_to_sql(spark):
    raw = spark.createDataFrame(
        [("user:aaaaaaaa-0000-0000-0000-000000000001", "sku:bbbbbbbb-0000-0000-0000-000000000002", "favAdd", 1709600000.5),
         ("user:bad", "sku:bbbbbbbb-0000-0000-0000-000000000002", "view", 1709600001.0),
         ("user:aaaaaaaa-0000-0000-0000-000000000001", "sku:cccccccc-0000-0000-0000-000000000003", "favAdd", 1709600002.0)],
        "userId string, itemId string, action string, timestamp double")
    tree = spark.createDataFrame(TREE, "id long, parent_id long, cat long")
    skus = spark.createDataFrame([("bbbbbbbb-0000-0000-0000-000000000002", 9)], "sku_id string, cat long")
    favourites.register_views(raw, catalog.build_catalog(tree, skus))
    assert spark.sql("SELECT count(*) FROM events_formatted WHERE user_id IS NULL").first()[0] == 1
    rows = spark.sql("SELECT lvl_2_cat, lvl_3_cat, action FROM events_enriched ORDER BY timestamp").collect()
    assert [(r[0], r[1], r[2]) for r in rows] == [(7, 9, "favAdd"), (7, 9, "view")]


def test_quantiles_of_any_doubles_match_numpy(spark):
    """Made-up values of both signs, all sizes and with repeats, also given as counts."""
    import numpy as np

    from marketlens.operators.quantiles import exact_quantiles

    r = np.random.default_rng(3)
    groups = {"wide": (r.standard_normal(900) * 10.0 ** r.integers(-300, 300, 900)).tolist(), "few": [2.0, -0.0, 0.0, 2.0, 1e-300, -1.7e308], "one": [7.5],
              "equal": [3.1] * 50, "near": (1 + r.random(500) * 1e-6).tolist()}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("few", None), ("few", float("nan")), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    ps = [0.0, 0.1, 0.5, 0.99, 1.0]
    for frame, count in ((df, None), (df.groupBy("g", "v").count(), "count")):
        found = {(x["g"], x["p"]): x["value"] for x in exact_quantiles(frame, "v", ps, "g", count).collect()}
        assert set(found) == {(g, p) for g in groups for p in ps}
        for (g, p), value in found.items():
            assert np.isclose(value, np.quantile(groups[g], p), rtol=1e-12, atol=0) or value == np.quantile(groups[g], p)
