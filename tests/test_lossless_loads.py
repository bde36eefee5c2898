"""Loads keep late records, later batches and odd characters. All rows here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.hierarchy import HierarchyTooDeep, flatten_hierarchy
from marketlens.plans import experiments, favourites, receipts, vault
from marketlens.session import source_tag
from marketlens.sources.files import export_csv, read_csv_by_position, read_json_array
from marketlens.sources.tables import write_table


def test_replaced_table_has_another_tag(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(path)
    first = source_tag(spark, path)
    assert source_tag(spark, path) == first
    spark.range(9).write.mode("overwrite").parquet(path)
    assert source_tag(spark, path) != first


def test_csv_keeps_values(spark, tmp_path):
    values = [(1, " a "), (2, 'q"x",\\'), (3, "two\nlines"), (4, "\ttab")]
    df = spark.createDataFrame(values, "k int, v string")
    back = read_csv_by_position(spark, export_csv(df, str(tmp_path / "csv")), "k int, v string")
    assert sorted(map(tuple, back.collect())) == values


def test_json_arrays_are_read_in_parts(spark, tmp_path):
    schema = T.StructType.fromDDL("id long, title string, more array<struct<k: int>>")
    folder = tmp_path / "some responses"
    folder.mkdir()
    posts = [{"id": k, "title": 'a "quote", {brace} [x],\n' + "long " * 20, "more": [{"k": k}]} for k in range(300)]
    (folder / "lines.json").write_text("[\n" + ",\n".join(map(json.dumps, posts[:200])) + "\n]\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_json_array(spark, str(folder), schema)
        assert rows.select(F.spark_partition_id().alias("part")).distinct().count() > 3
        (folder / "pretty.json").write_text(json.dumps(posts[200:250], indent=1))
        (folder / "one line.json").write_text(json.dumps(posts[250:]))
        (folder / "empty.json").write_text("[]")
        rows = read_json_array(spark, str(folder), schema).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted((r.asDict(recursive=True) for r in rows), key=lambda r: r["id"]) == posts


def test_event_load_moves_few_bytes(spark, tmp_path):
    """Ids cross the shuffle as bytes, and the columns that follow from the time are made after it."""
    ids = [f"{k:08x}-0000-4000-8000-00000000000{k}" for k in range(3)]
    raw = [(f"user:{ids[0].upper()}", f"sku:{ids[1]}", "favAdd", 1709251305.5), ("user:bad", f"sku:{ids[2]}", "", 1709337705.25)]
    events = spark.createDataFrame(raw, "userId string, itemId string, action string, timestamp double")
    seen = []

    def write(rows, *args, **options):
        seen.append(rows.dtypes)
        return write_table(rows, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(favourites, "write_table", write)
        loaded = favourites.load_item_events(events, "few_bytes_events", str(tmp_path / "events"))
    assert [kind for _, kind in seen[0]] == ["binary", "binary", "string", "double", "date"]
    expected = favourites.format_events(events)
    assert loaded.dtypes == expected.dtypes
    assert sorted(map(str, loaded.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("copies", [0, 1, 500])
def test_event_load_counts_null_ids_while_writing(spark, tmp_path, copies):
    """The written table isn't read for the count, and each row counts once, however many days and tasks there are."""
    good = "00000000-0000-4000-8000-000000000001"
    raw = [(f"user:{good}", f"sku:{good}", "view", 1709251305.5), ("user:bad", f"sku:{good}", "view", 1709337705.5),
           (None, None, None, 1709424105.5), (f"user:{good}", "", "view", None)]
    events = spark.createDataFrame(raw * copies, "userId string, itemId string, action string, timestamp double")
    table = f"null_id_events_{copies}"

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(favourites, "write_table", lambda *args, **options: write_table(*args, **options).limit(0))
        favourites.load_item_events(events, table, str(tmp_path / "events"))
    assert spark.sql(f"SHOW TBLPROPERTIES {table} ('null_id_rows')").first()["value"] == str(3 * copies)
    assert spark.table(table).count() == 4 * copies


def _line(number, amount="1"):
    return ("s", "1", "2024-03-01 10:00:00", amount, "1.00", "1.00", "1", "e", "0", "", "sale", "web", "f.csv", number)


def test_batches_of_one_receipt_file_add_up(spark):
    columns = receipts.OUTPUT_COLUMNS
    schema = ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in columns)

    def load(*lines):
        rows = receipts.load_receipts(spark.createDataFrame(list(lines), schema), "batch_receipts", "batch_rejects")
        return sorted(r["line_no"] for r in rows.collect())

    assert load(_line(1), _line(2)) == [1, 2]
    assert load(_line(3), _line(4, "12\n")) == [1, 2, 3]
    assert load(_line(3)) == [1, 2, 3]
    assert spark.table("batch_rejects").count() == 1


def test_vault_loads_late_posts_with_their_day(spark):
    def posts(*numbers):
        rows = [(1, k, "title", "body", dt.datetime(2024, 3, 1 + k // 10, 8)) for k in numbers]
        return spark.createDataFrame(rows, "userId long, id long, title string, body string, fetched_at timestamp")

    def hubs(loaded):
        return sorted(r["row_count"] for r in loaded.where(F.col("table_name") == vault.REPORTED_NAMES[vault.HUB_POST]).collect())

    assert hubs(vault.load_vault(posts(1, 2, 11), "_late")) == [1, 2]
    assert hubs(vault.load_vault(posts(1, 2, 3, 4, 11), "_late")) == [1, 4]
    with pytest.raises(vault.PartialBatch, match="2024-03-01"):
        vault.load_vault(posts(5), "_late")
    assert vault.read_vault_table(spark, vault.STAGE, "_late").count() == 5


def test_vault_stops_on_a_missing_key(spark):
    schema = "post_hash_key string, user_hash_key string, load_dt timestamp"
    good, bad = (spark.createDataFrame([(k, "u", dt.datetime(2024, 3, 1))], schema) for k in ("p", None))
    check = dict.fromkeys(vault.TARGET_KEYS, good)
    vault.check_target_keys(check)
    with pytest.raises(vault.KeyViolation):
        vault.check_target_keys(check | {vault.HUB_POST: bad})
    with pytest.raises(vault.KeyViolation):
        vault.check_target_keys(check | {vault.HUB_POST: good.union(good)})


def test_group_without_buyers_has_its_zeros(spark):
    day = dt.date(2019, 8, 1)
    orders = spark.createDataFrame([(1, 1, day, 100, "A")], "transactionId long, visitorId long, date date, revenue long, group string")
    visitors = spark.createDataFrame([(day, "A", 5), (day, "B", 7)], "date date, group string, visitors long")
    rows = experiments.conversion_sample(orders, visitors).where(F.col("variant") == "raw").collect()
    assert {(r["group"], r["orders"], r["weight"]) for r in rows} == {("A", 1, 1), ("A", 0, 4), ("B", 0, 7)}


def test_deepest_allowed_level(spark):
    tree = spark.createDataFrame([(0, None, 0), *((k, k - 1, k) for k in range(1, 6))], "id long, parent_id long, cat long")
    assert flatten_hierarchy(tree, max_depth=5).count() == 6
    with pytest.raises(HierarchyTooDeep):
        flatten_hierarchy(tree, max_depth=4)
