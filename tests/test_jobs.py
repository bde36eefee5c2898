"""Jobs that write: repeated runs leave the same tables, streams survive restarts, and plans stay on the JVM."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.plans import favourites, kpis, receipts, vault
from marketlens.plans.favourites import FAV_ADD, enriched_from_dir, hourly_category_counts
from marketlens.streaming.favourites import read_hourly_result, stream_hourly_favourites
from marketlens.tables import ITEM_EVENTS_SCHEMA, read_table


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "sf0.001")
    return path


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_backfill_is_repeatable_and_replaces_only_its_days(spark, odd):
    start, end = dt.date(2024, 3, 1), dt.date(2024, 3, 14)
    enriched = enriched_from_dir(spark, odd, start, end, [FAV_ADD])
    first = _rows(favourites.backfill_favourites(enriched, start, end, table="t_fav_serving"))
    assert first
    spark.createDataFrame([("old-key", 1, [1], dt.date(2024, 2, 1))],
                          "serving_key string, action_hour int, members array<bigint>, action_date date"
                          ).write.insertInto("t_fav_serving")
    second = _rows(favourites.backfill_favourites(enriched, start, end, table="t_fav_serving"))
    assert first == second
    # A day whose events vanished loses its keys; other days stay.
    day = dt.date(2024, 3, 5)
    favourites.backfill_favourites(enriched.where(F.col("action_date") != F.lit(day)), day, day, table="t_fav_serving")
    table = spark.table("t_fav_serving")
    assert table.where(F.col("action_date") == F.lit(day)).count() == 0
    assert table.where(F.col("serving_key") == "old-key").count() == 1
    assert table.where(F.col("action_date") == F.lit(dt.date(2024, 3, 6))).count() == sum(1 for r in first if r[1] == "2024-03-06")


def test_publish_user_rankings_is_repeatable(spark, odd):
    enriched = enriched_from_dir(spark, odd, favourites.REPORT_DAY, favourites.REPORT_DAY)
    a = _rows(favourites.publish_user_rankings(enriched, favourites.REPORT_DAY, table="t_user_serving"))
    b = _rows(favourites.publish_user_rankings(enriched, favourites.REPORT_DAY, table="t_user_serving"))
    assert a == b and a
    key = a[0][0]
    assert key.startswith("user:") and ":level3:2024-3-5:" in key


def test_load_item_events_replaces_table(spark, odd):
    raw = favourites.read_raw_events(spark, odd)
    n = raw.count()
    favourites.load_item_events(raw, table="t_events")
    again = favourites.load_item_events(raw, table="t_events")
    assert again.count() == n
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES t_events").collect()}
    assert int(props["null_id_rows"]) == again.where(F.col("user_id").isNull() | F.col("item_id").isNull()).count()
    plan = again.where(F.col("action_date") == F.lit(dt.date(2024, 3, 5)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "action_date" in plan


def test_vault_load_is_repeatable(spark, odd):
    posts = vault._posts(spark, odd)
    first = _rows(vault.load_vault(posts))
    second = _rows(vault.load_vault(posts))
    assert first == second
    stage_rows = sum(int(r[2]) for r in first if r[0] == vault.REPORTED_NAMES[vault.STAGE])
    assert stage_rows == posts.count()


def test_receipt_load_adds_nothing_twice(spark, odd):
    lines = read_table(spark, odd, "receipt_csv")
    loaded = receipts.load_receipts(lines, table="t_receipts", rejects="t_rejects")
    n_valid = loaded.count()
    again = receipts.load_receipts(lines, table="t_receipts", rejects="t_rejects")
    assert again.count() == n_valid
    assert n_valid + spark.table("t_rejects").count() == lines.count()


def test_clear_kpi_table_keeps_schema(spark, odd):
    clicks = read_table(spark, odd, "clickstream")
    kpis.land_events(clicks, table="t_clicks")
    empty = kpis.clear_kpi_table(spark, "t_clicks")
    assert empty.count() == 0 and empty.schema == clicks.schema
    r = kpis.shop_kpis(empty).first()
    assert (r["revenue"], r["visitors"], r["purchases"], r["aov"]) == (0, 0, 0, 0.0)


def test_hourly_favourites_stream_over_several_batches_equals_batch(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_table(spark, odd, "item_events", ITEM_EVENTS_SCHEMA)
    # File order: later rows arrive in the second file, including rows hours late.
    ordered = raw.withColumn("_i", F.monotonically_increasing_id())
    cut = ordered.approxQuantile("_i", [0.5], 0.0)[0]
    ordered.where(F.col("_i") <= cut).drop("_i").coalesce(1).write.parquet(os.path.join(folder, "in", "a"))
    ordered.where(F.col("_i") > cut).drop("_i").coalesce(1).write.parquet(os.path.join(folder, "in", "b"))
    catalog, rows = favourites.materialized_catalog(spark, odd)
    events = (spark.readStream.schema(ITEM_EVENTS_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", True).parquet(os.path.join(folder, "in")))
    out = os.path.join(folder, "out")
    q = stream_hourly_favourites(events, catalog, out, os.path.join(folder, "ck"), rows)
    q.awaitTermination()
    assert q.lastProgress is not None
    batch = hourly_category_counts(enriched_from_dir(spark, odd, actions=[FAV_ADD]), FAV_ADD, 2)
    assert _rows(read_hourly_result(spark, out)) == _rows(batch)


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_plan_pushes_filters_and_stays_in_jvm(spark, odd):
    plan = _plan(favourites.run_hourly_top_categories(spark, odd))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


@pytest.mark.parametrize("run", [favourites.run_user_top_favourites, favourites.run_net_favourite_scores,
                                 kpis.run_shop_kpis, kpis.run_hourly_shop_kpis])
def test_plans_have_no_python_or_cartesian(spark, odd, run):
    plan = _plan(run(spark, odd))
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_tables_follow_the_workspace_setting(spark, odd):
    from marketlens.sources.tables import ensure_table, table_location
    first = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    second = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ensure_table(spark, "t_moving", os.path.join(first, "t"), "a int, d date", partition_by=["d"])
    ensure_table(spark, "t_moving", os.path.join(second, "t"), "a int, d date", partition_by=["d"])
    assert table_location(spark, "t_moving").rstrip("/").endswith(os.path.join(second, "t"))


def test_enrichment_beyond_the_broadcast_bound_gives_the_same_rows(spark, odd):
    catalog, rows = favourites.materialized_catalog(spark, odd)
    events = favourites.format_events(favourites.read_raw_events(spark, odd))
    small = favourites.enrich_events(events, catalog, rows)
    assert "BroadcastHashJoin" in _plan(small)
    # A count above the bound adds no broadcast hint; with Spark's own size-based
    # broadcasting off as well, the join is a sort-merge join.
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        large = favourites.enrich_events(events, catalog, 10**9)
        assert "SortMergeJoin" in _plan(large)
        assert _rows(small) == _rows(large)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
