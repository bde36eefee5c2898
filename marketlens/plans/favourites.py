"""Favourites analytics over the item events log.

Raw events ``(userId, itemId, action, timestamp)`` carry prefixed UUID ids and
fractional epoch seconds. Formatting parses the ids (a malformed id becomes
NULL, the row stays) and derives UTC time parts; enrichment joins the flat
catalog on the SKU to add level 2 and level 3 categories. On top of that:

* hourly counts of one action per category, and the top five level 2
  categories of each hour (the daily ranking job, republished as keyed sets);
* per-user net favourite scores (adds minus removes, where a user's first
  action on an item in an hour scores nothing when it is a remove) and the
  per-user top five categories, plus the per-user top ten viewed categories;
* the whole-history ranking through the SKU path dimension.

Day-bounded jobs filter the raw ``timestamp`` to the day's epoch range, which
Parquet can push down, before any parsing or joining.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.ids import extract_uuid, uuid_bytes, uuid_text
from marketlens.functions.text import serving_key
from marketlens.functions.time import epoch_to_timestamp, event_time_parts
from marketlens.operators.joins import broadcast_if_small
from marketlens.operators.running import global_row_number
from marketlens.operators.topk import top_k_per_group
from marketlens.plans.catalog import CATALOG_CTES_SQL, build_catalog, sku_paths
from marketlens.session import checkpoint_dir, configure, table_path
from marketlens.sources.files import read_json_lines
from marketlens.sources.tables import ensure_table, replace_partitions, write_table
from marketlens.tables import ITEM_EVENTS_SCHEMA, read_table

log = logging.getLogger(__name__)

FAV_ADD = "favAdd"
FAV_REMOVE = "favRemove"
VIEW = "view"
FAV_ACTIONS = (FAV_ADD, FAV_REMOVE)

EVENTS_TABLE = "item_events_formatted"
EVENT_LINES_TABLE = "item_event_lines_formatted"
FAV_SERVING_TABLE = "serving_fav_top"
USER_SERVING_TABLE = "serving_user_rankings"

FORMATTED_COLUMNS = ["user_id", "item_id", "action", "timestamp", "action_dt", "action_date",
                     "action_year", "action_month", "action_day", "action_hour"]
ENRICHED_COLUMNS = ["user_id", "item_id", "lvl_2_cat", "lvl_3_cat", "action", "timestamp", "action_dt",
                    "action_date", "action_hour"]


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _epoch(d: dt.date) -> int:
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())


def restrict_days(raw: DataFrame, start=None, end=None, actions=None) -> DataFrame:
    """Keep raw events of UTC days ``start..end`` (inclusive) and the listed actions.

    ``floor(ts)`` falls on day d exactly when ``ts`` lies in [d 00:00, d+1 00:00),
    so the test is a plain range on the stored column and reaches the Parquet scan.
    """
    out = raw
    if start is not None:
        out = out.where(F.col("timestamp") >= F.lit(float(_epoch(_day(start)))))
    if end is not None:
        out = out.where(F.col("timestamp") < F.lit(float(_epoch(_day(end) + dt.timedelta(days=1)))))
    if actions is not None:
        out = out.where(F.col("action").isin(list(actions)))
    return out


def format_events(raw: DataFrame) -> DataFrame:
    """Parsed ids (NULL when not a UUID), the action unchanged, and UTC time parts of ``floor(timestamp)``."""
    out = raw.select(extract_uuid("userId").alias("user_id"), extract_uuid("itemId").alias("item_id"),
                     "action", "timestamp", epoch_to_timestamp("timestamp").alias("action_dt"))
    return out.withColumns(event_time_parts("action_dt")).select(*FORMATTED_COLUMNS)


def enrich_events(events: DataFrame, catalog: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Inner join of formatted events to the catalog on the SKU, adding level 2 and 3 categories.

    Unknown or NULL items drop; a SKU placed in k categories yields k rows. The
    catalog is a dimension: it is broadcast when its row count is within the
    bound, which also sidesteps the skew of a hot SKU; above it the join is a
    sort-merge join whose hot partitions adaptive execution splits.
    """
    dim = catalog.select("sku_id", "lvl_2_cat", "lvl_3_cat")
    dim = broadcast_if_small(dim, rows=catalog_rows)
    joined = events.join(dim, events["item_id"] == dim["sku_id"], "inner")
    return joined.select(*ENRICHED_COLUMNS)


def hourly_category_counts(enriched: DataFrame, action: str = FAV_ADD, level: int = 2) -> DataFrame:
    """Rows of one action per (UTC date, hour, category): count and first timestamp."""
    cat = f"lvl_{level}_cat"
    return (enriched.where(F.col("action") == action)
            .groupBy("action_date", "action_hour", F.col(cat).alias("category"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("timestamp").alias("first_ts")))


def rank_hourly(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` categories per (date, hour): count descending, then earlier first event, then category."""
    return top_k_per_group(counts, ["action_date", "action_hour"],
                           [F.col("cnt").desc(), F.col("first_ts").asc(), F.col("category").asc()], k)


def hourly_top_categories(enriched: DataFrame, day, k: int = 5, action: str = FAV_ADD) -> DataFrame:
    counts = hourly_category_counts(enriched.where(F.col("action_date") == F.lit(_day(day))), action, 2)
    return rank_hourly(counts, k).select("action_hour", "rank", F.col("category").alias("lvl_2_cat"),
                                         "cnt", "first_ts")


def events_with_sku_paths(raw: DataFrame, paths: DataFrame, prefix_len: int = 4, paths_rows: int | None = None) -> DataFrame:
    """Raw events joined to the path dimension on the item id without its prefix (exact text match).

    ``paths_rows`` may pass a known upper bound of the dimension's rows (the path
    dimension has at most one row per catalog row) to skip counting it.
    """
    dim = broadcast_if_small(paths.select("sku_id", "lv3"), rows=paths_rows)
    key = F.substr(F.col("itemId"), F.lit(prefix_len + 1))
    return raw.join(dim, key == dim["sku_id"], "inner").select("userId", "itemId", "action", "timestamp", "lv3")


def hourly_top_categories_history(events_paths: DataFrame, k: int = 5, action: str = FAV_ADD) -> DataFrame:
    """Top ``k`` level 2 categories of every hour of the history; ties on whole-second first time, then category."""
    ts = epoch_to_timestamp("timestamp")
    counts = (events_paths.where(F.col("action") == action)
              .select(F.date_trunc("hour", ts).alias("tm"), F.get(F.split("lv3", "-"), 2).cast("bigint").alias("cat"),
                      ts.alias("_ts"))
              .groupBy("tm", "cat").agg(F.count(F.lit(1)).alias("c"), F.min("_ts").alias("m")))
    ranked = top_k_per_group(counts, ["tm"], [F.col("c").desc(), F.col("m").asc(), F.col("cat").asc()], k, "rn")
    return ranked.select("tm", "rn", "cat", "c", "m")


def favourite_actions(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("action").isin(*FAV_ACTIONS))


def sequence_item_actions(enriched: DataFrame) -> DataFrame:
    """Number a user's adds and removes per (date, hour, level 3 category, item) in time order."""
    keys = ["user_id", "action_date", "action_hour", "lvl_3_cat", "item_id"]
    fav = favourite_actions(enriched)
    w = Window.partitionBy(*keys).orderBy("timestamp", "action")
    return fav.withColumn("seq", F.row_number().over(w)).select(
        "user_id", "item_id", "lvl_3_cat", "action_date", "action_hour", "seq", "action", "timestamp")


def net_favourite_scores(enriched: DataFrame) -> DataFrame:
    """Net score per (user, date, hour, level 3 category).

    Per item, adds score +1 and removes -1, except that a remove which is the
    item's first add-or-remove in that hour scores 0. This is computed with two
    hash aggregations instead of a numbering window: the first action is a
    remove exactly when the earliest remove is earlier than the earliest add
    (at equal times the add comes first). Both aggregations combine map-side,
    so hot users or SKUs are reduced before the shuffle.
    """
    fav = favourite_actions(enriched)
    is_add = F.col("action") == FAV_ADD
    per_item = fav.groupBy("user_id", "action_date", "action_hour", "lvl_3_cat", "item_id").agg(
        F.count_if(is_add).alias("_adds"), F.count_if(~is_add).alias("_removes"),
        F.min(F.when(is_add, F.col("timestamp"))).alias("_first_add"),
        F.min(F.when(~is_add, F.col("timestamp"))).alias("_first_remove"))
    first_is_remove = (F.col("_removes") > 0) & (F.col("_first_add").isNull() | (F.col("_first_remove") < F.col("_first_add")))
    per_item = per_item.withColumn(
        "_score", F.col("_adds") - F.col("_removes") + F.when(first_is_remove, 1).otherwise(0))
    return per_item.groupBy("user_id", "action_date", "action_hour", "lvl_3_cat").agg(
        F.sum("_score").cast("long").alias("score"), F.sum("_adds").cast("long").alias("add_cnt"),
        F.sum("_removes").cast("long").alias("remove_cnt"), F.min("_first_add").alias("first_add_ts"))


def first_event_time(enriched: DataFrame) -> DataFrame:
    """Each favourite action with the earliest action time of its (user, date, hour, level 3 category).

    The minimum is an aggregation (combined map-side, so a hot user or category
    is reduced before the shuffle) joined back on the group keys, NULL keys
    included; unlike a window partition, the join's hot partitions can be split
    by adaptive execution.
    """
    keys = ["user_id", "action_date", "action_hour", "lvl_3_cat"]
    fav = favourite_actions(enriched)
    firsts = fav.groupBy(*keys).agg(F.min("timestamp").alias("first_ts"))
    firsts = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "first_ts")
    cond = [fav[k].eqNullSafe(firsts[f"_k_{k}"]) for k in keys]
    return fav.join(firsts, cond, "inner").select("user_id", "item_id", "lvl_3_cat", "action", "timestamp", "first_ts")


def user_top_favourites(scores: DataFrame, day, k: int = 5) -> DataFrame:
    """Per (user, hour) of ``day``: top ``k`` level 3 categories by score, then first add, then category.

    A category needs at least one add; a zero or negative score still ranks.
    """
    day_scores = scores.where((F.col("action_date") == F.lit(_day(day))) & (F.col("add_cnt") > 0))
    ranked = top_k_per_group(day_scores, ["user_id", "action_hour"],
                             [F.col("score").desc(), F.col("first_add_ts").asc(), F.col("lvl_3_cat").asc()], k)
    return ranked.select("user_id", "action_hour", "rank", "lvl_3_cat", "score", "first_add_ts")


def user_top_views_history(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Per (user, date, hour): top ``k`` viewed level 3 categories by views, then first view, then category."""
    views = (enriched.where(F.col("action") == VIEW).groupBy("user_id", "action_date", "action_hour", "lvl_3_cat")
             .agg(F.count(F.lit(1)).alias("views"), F.min("timestamp").alias("first_ts")))
    ranked = top_k_per_group(views, ["user_id", "action_date", "action_hour"],
                             [F.col("views").desc(), F.col("first_ts").asc(), F.col("lvl_3_cat").asc()], k)
    return ranked.select("user_id", "action_date", "action_hour", "rank", "lvl_3_cat", "views", "first_ts")


def user_top_views(enriched: DataFrame, day, k: int = 10) -> DataFrame:
    """One day of :func:`user_top_views_history`."""
    return user_top_views_history(enriched.where(F.col("action_date") == F.lit(_day(day))), k).drop("action_date")


def current_favourites(events: DataFrame) -> DataFrame:
    """Each (user, item) that is a favourite at the end of the log, and since when.

    An item is one when it was added after its latest removal (at equal times the
    removal wins); ``since`` is the first add after that removal. Both steps
    aggregate before they shuffle, and the join between them can be split where
    one user or item is hot.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    removed = (known.where(F.col("action") == FAV_REMOVE).groupBy("user_id", "item_id")
               .agg(F.max("timestamp").alias("removed_at")))
    added = known.where(F.col("action") == FAV_ADD).join(removed, ["user_id", "item_id"], "left")
    return (added.where(F.col("removed_at").isNull() | (F.col("timestamp") > F.col("removed_at")))
            .groupBy("user_id", "item_id").agg(F.min("timestamp").alias("since")))


def related_categories(enriched: DataFrame, k: int = 10) -> DataFrame:
    """For each level 3 category the ``k`` others whose favouriting users overlap most with its own.

    Similarity is shared users over users of either category. Repeated adds are
    reduced to one row per user and category first, so a user yields at most one
    pair per two categories of the catalog, however many events they have.
    """
    users = (enriched.where((F.col("action") == FAV_ADD) & F.col("user_id").isNotNull() & (F.col("lvl_3_cat") != 0))
             .select("user_id", "lvl_3_cat").distinct())
    sizes = users.groupBy("lvl_3_cat").agg(F.count(F.lit(1)).alias("users"))
    others = users.select("user_id", F.col("lvl_3_cat").alias("related_cat"))
    shared = (users.join(others, "user_id").where(F.col("lvl_3_cat") < F.col("related_cat"))
              .groupBy("lvl_3_cat", "related_cat").agg(F.count(F.lit(1)).alias("shared_users")))
    rated = (shared.join(sizes, "lvl_3_cat")
             .join(sizes.select(F.col("lvl_3_cat").alias("related_cat"), F.col("users").alias("related_users")), "related_cat")
             .withColumn("similarity", F.col("shared_users") / (F.col("users") + F.col("related_users") - F.col("shared_users"))))
    # Similarity is the same in both directions, so each pair is counted once and listed twice.
    ends = F.array(F.struct(F.col("lvl_3_cat").alias("a"), F.col("related_cat").alias("b")),
                   F.struct(F.col("related_cat").alias("a"), F.col("lvl_3_cat").alias("b")))
    both = rated.select(F.explode(ends).alias("pair"), "shared_users", "similarity").select(
        F.col("pair.a").alias("lvl_3_cat"), F.col("pair.b").alias("related_cat"), "shared_users", "similarity")
    ranked = top_k_per_group(both, ["lvl_3_cat"], [F.col("similarity").desc(), F.col("related_cat").asc()], k)
    return ranked.select("lvl_3_cat", "rank", "related_cat", "shared_users", "similarity")


def day_fav_actions(events: DataFrame, day, actions=FAV_ACTIONS) -> DataFrame:
    """One calendar day's rows of the listed actions from the formatted events; all rows stay."""
    return events.where((F.col("action_date") == F.lit(_day(day))) & F.col("action").isin(list(actions))).select(
        "user_id", "item_id", "action", "timestamp", "action_date", "action_hour")


def user_timeline(enriched: DataFrame, day, hour: int, user_id: str | None = None) -> DataFrame:
    """One user's categorised favourite actions in one hour, numbered in time order.

    Without ``user_id`` the user with most such rows in that hour is taken (ties:
    smallest id); the choice stays a one-row DataFrame joined back, not a driver value.
    """
    rows = favourite_actions(enriched).where(
        (F.col("action_date") == F.lit(_day(day))) & (F.col("action_hour") == hour))
    if user_id is None:
        chosen = (rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
                  .orderBy(F.col("_n").desc(), F.col("user_id").asc()).limit(1).select("user_id"))
    else:
        chosen = rows.sparkSession.createDataFrame([(user_id,)], "user_id string")
    picked = rows.join(F.broadcast(chosen), "user_id", "left_semi")
    numbered = global_row_number(picked, ["timestamp", "action", "item_id", "lvl_3_cat"], "pos")
    return numbered.select(F.col("pos").cast("int"), "user_id", "item_id", "lvl_3_cat", "action", "timestamp")


def malformed_event_ids(raw: DataFrame) -> DataFrame:
    """Raw events whose user or item id does not yield a valid UUID, with flags saying which."""
    flagged = raw.select("userId", "itemId", "action", "timestamp",
                         extract_uuid("userId").isNull().alias("bad_user"),
                         extract_uuid("itemId").isNull().alias("bad_item"))
    return flagged.where(F.col("bad_user") | F.col("bad_item"))


def event_losses(events: DataFrame, sku_cat: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many formatted events reach the category rankings per day and action, and why the others do not.

    An event's item has no valid id (bad_item), no category (no_category), only
    categories missing in the tree (unknown_category), or it is categorised, once
    for each of its categories. Events are counted per item before the join, so a
    popular item is one row per day and action.
    """
    items = events.groupBy("action_date", "action", "item_id").agg(F.count(F.lit(1)).alias("events"))
    placed = sku_cat.select(F.lower("sku_id").alias("item_id")).distinct()
    known = catalog.groupBy(F.col("sku_id").alias("item_id")).agg(F.count(F.lit(1)).alias("categories"))
    skus = placed.join(known, "item_id", "left").select("item_id", F.coalesce("categories", F.lit(0)).alias("categories"))
    outcome = (F.when(F.col("item_id").isNull(), "bad_item").when(F.col("categories").isNull(), "no_category")
               .when(F.col("categories") == 0, "unknown_category").otherwise("categorised"))
    return (items.join(skus, "item_id", "left").groupBy("action_date", "action", outcome.alias("outcome"))
            .agg(F.sum("events").alias("events"),
                 F.sum(F.col("events") * F.coalesce("categories", F.lit(0))).alias("enriched_rows")))


def approx_hourly_favouriters(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users adding favourites per (date, hour, level 2 category).

    HyperLogLog++ sketches merge map-side, so memory per group is fixed whatever
    the number of users; ``rsd`` 0.01 keeps a 5% error bound about five standard
    errors away.
    """
    return (enriched.where(F.col("action") == FAV_ADD)
            .groupBy("action_date", "action_hour", "lvl_2_cat")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users_approx")))


def register_views(raw: DataFrame, catalog: DataFrame, formatted_view: str = "events_formatted",
                   enriched_view: str = "events_enriched") -> None:
    """Expose formatted and catalog-enriched events to SQL as temporary views."""
    formatted = format_events(raw)
    formatted.createOrReplaceTempView(formatted_view)
    enrich_events(formatted, catalog).createOrReplaceTempView(enriched_view)


# ----------------------------------------------------------------------------- tables and serving

def load_item_events(raw: DataFrame, table: str = EVENTS_TABLE, path: str | None = None) -> DataFrame:
    """Write formatted events as a table partitioned by ``action_date``, sorted by time within each day.

    A re-run replaces the table. The number of rows with a NULL id is logged
    and kept in the table's ``null_id_rows`` property.
    """
    spark = raw.sparkSession
    path = path or table_path(spark, table)
    moved = format_events(raw).select(uuid_bytes("user_id").alias("user_id"), uuid_bytes("item_id").alias("item_id"), "action", "timestamp", "action_date")

    def finish(rows: DataFrame) -> DataFrame:
        parts = {name: part for name, part in event_time_parts("action_dt").items() if name not in rows.columns}
        return (rows.withColumns({"user_id": uuid_text("user_id"), "item_id": uuid_text("item_id"), "action_dt": epoch_to_timestamp("timestamp")})
                .withColumns(parts).select(*FORMATTED_COLUMNS))

    # Ids hardly repeat within a file of a large table; as text they take twice their bytes unless compressed well.
    null_ids = Observation()
    written = write_table(moved, table, path, partition_by=["action_date"], sort_by=["timestamp"], cluster=True, finish=finish, compression="zstd",
                          measure=(null_ids, F.count_if(F.col("user_id").isNull() | F.col("item_id").isNull()).alias("rows")))
    nulls = null_ids.get["rows"]
    log.info("formatted events: %d rows with a NULL id", nulls)
    spark.sql(f"ALTER TABLE `{table}` SET TBLPROPERTIES ('null_id_rows' = '{nulls}')")
    return written.select(*FORMATTED_COLUMNS)


def load_event_lines(spark: SparkSession, path: str, table: str = EVENT_LINES_TABLE) -> DataFrame:
    """Load files of one JSON object per event, in any field order, as :func:`load_item_events` does."""
    return load_item_events(read_json_lines(spark, path, ITEM_EVENTS_SCHEMA), table)


def fav_serving_rows(enriched: DataFrame, start, end, k: int = 5) -> DataFrame:
    """Hourly top ``k`` level 2 categories of days ``start..end`` as keyed, unordered sets."""
    counts = hourly_category_counts(enriched, FAV_ADD, 2)
    ranked = rank_hourly(counts, k)
    return ranked.groupBy("action_date", "action_hour").agg(
        F.sort_array(F.collect_list("category")).alias("members")).select(
        serving_key("fav:level2:", "action_date", "action_hour", f"top{k}").alias("serving_key"),
        "action_date", "action_hour", "members")


def backfill_favourites(enriched: DataFrame, start, end, k: int = 5, table: str = FAV_SERVING_TABLE,
                        path: str | None = None) -> DataFrame:
    """Recompute days ``start..end`` and replace exactly those days in the serving table.

    Days outside the range stay untouched; a day that no longer has any ranked
    hour loses its old keys; repeating the call leaves the same table.
    """
    spark = enriched.sparkSession
    path = path or table_path(spark, table)
    ensure_table(spark, table, path, "serving_key string, action_hour int, members array<bigint>, action_date date",
                 partition_by=["action_date"])
    start_d, end_d = _day(start), _day(end)
    rows = fav_serving_rows(enriched.where(F.col("action_date").between(F.lit(start_d), F.lit(end_d))), start_d, end_d, k)
    checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    days = [start_d + dt.timedelta(days=i) for i in range((end_d - start_d).days + 1)]
    replace_partitions(rows.select("serving_key", "action_hour", "members", "action_date"), table, "action_date", days)
    return (spark.table(table).where(F.col("action_date").between(F.lit(start_d), F.lit(end_d)))
            .select("serving_key", "action_date", "action_hour", "members"))


def user_ranking_rows(enriched: DataFrame, day) -> DataFrame:
    """Scored member lists keyed per user and hour: favourites top 5 and views top 10 of ``day``."""
    d = _day(day)
    favs = user_top_favourites(net_favourite_scores(enriched.where(F.col("action_date") == F.lit(d))), d, 5)
    views = user_top_views(enriched, d, 10)
    fav_rows = favs.select("user_id", "action_hour", "rank", F.col("lvl_3_cat").alias("category"),
                           F.col("score").cast("long").alias("score"), F.lit("fav").alias("_kind"), F.lit(5).alias("_k"))
    view_rows = views.select("user_id", "action_hour", "rank", F.col("lvl_3_cat").alias("category"),
                             F.col("views").cast("long").alias("score"), F.lit("view").alias("_kind"), F.lit(10).alias("_k"))
    both = fav_rows.unionByName(view_rows).where(F.col("user_id").isNotNull())
    key = F.format_string("user:%s:%s:level3:%d-%d-%d:%02dh:top%d", F.col("user_id"), F.col("_kind"),
                          F.lit(d.year), F.lit(d.month), F.lit(d.day), F.col("action_hour"), F.col("_k"))
    return (both.groupBy(key.alias("serving_key"))
            .agg(F.sort_array(F.collect_list(F.struct("rank", "category", "score"))).alias("members"))
            .withColumn("serving_date", F.lit(d)))


def publish_user_rankings(enriched: DataFrame, day, table: str = USER_SERVING_TABLE, path: str | None = None) -> DataFrame:
    """Replace the day's per-user keys in the serving table; repeating it leaves the same table."""
    spark = enriched.sparkSession
    path = path or table_path(spark, table)
    ensure_table(spark, table, path,
                 "serving_key string, members array<struct<rank:int,category:bigint,score:bigint>>, serving_date date",
                 partition_by=["serving_date"])
    d = _day(day)
    checkpoint_dir(spark)
    rows = user_ranking_rows(enriched, d).checkpoint(eager=True)
    replace_partitions(rows, table, "serving_date", [d])
    return spark.table(table).where(F.col("serving_date") == F.lit(d)).select("serving_key", "members")


# ----------------------------------------------------------------------------- jobs over a data folder

REPORT_DAY = dt.date(2024, 3, 5)
TIMELINE_HOUR = 18
BACKFILL_START = dt.date(2024, 3, 1)
BACKFILL_END = dt.date(2024, 3, 14)


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_events", ITEM_EVENTS_SCHEMA)


def materialized_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The flat catalog of a data folder, checkpointed, with its row count (for the broadcast check)."""
    checkpoint_dir(spark)
    catalog = build_catalog(read_table(spark, data_dir, "category_tree"), read_table(spark, data_dir, "sku_cat"))
    catalog = catalog.checkpoint(eager=True)
    return catalog, catalog.count()


def enriched_from_dir(spark: SparkSession, data_dir: str, start=None, end=None, actions=None) -> DataFrame:
    configure(spark)
    catalog, rows = materialized_catalog(spark, data_dir)
    raw = restrict_days(read_raw_events(spark, data_dir), start, end, actions)
    return enrich_events(format_events(raw), catalog, rows)


def run_load_item_events(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load_item_events(read_raw_events(spark, data_dir))


def run_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_from_dir(spark, data_dir)


def run_hourly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_category_counts(enriched_from_dir(spark, data_dir, actions=[FAV_ADD]), FAV_ADD, 2)


def run_hourly_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_from_dir(spark, data_dir, REPORT_DAY, REPORT_DAY, [FAV_ADD])
    return hourly_top_categories(enriched, REPORT_DAY, 5)


def run_events_with_sku_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    catalog, rows = materialized_catalog(spark, data_dir)
    return events_with_sku_paths(read_raw_events(spark, data_dir), sku_paths(catalog), paths_rows=rows)


def run_hourly_top_categories_history(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    catalog, rows = materialized_catalog(spark, data_dir)
    raw = read_raw_events(spark, data_dir).where(F.col("action") == FAV_ADD)
    return hourly_top_categories_history(events_with_sku_paths(raw, sku_paths(catalog), paths_rows=rows))


def run_net_favourite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_favourite_scores(enriched_from_dir(spark, data_dir, actions=FAV_ACTIONS))


def run_sequence_item_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_item_actions(enriched_from_dir(spark, data_dir, actions=FAV_ACTIONS))


def run_first_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_event_time(enriched_from_dir(spark, data_dir, actions=FAV_ACTIONS))


def run_user_top_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_from_dir(spark, data_dir, REPORT_DAY, REPORT_DAY, FAV_ACTIONS)
    return user_top_favourites(net_favourite_scores(enriched), REPORT_DAY, 5)


def run_user_top_views(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_from_dir(spark, data_dir, REPORT_DAY, REPORT_DAY, [VIEW])
    return user_top_views(enriched, REPORT_DAY, 10)


def run_user_top_views_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_top_views_history(enriched_from_dir(spark, data_dir, actions=[VIEW]))


def run_current_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return current_favourites(format_events(restrict_days(read_raw_events(spark, data_dir), actions=FAV_ACTIONS)))


def run_related_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_categories(enriched_from_dir(spark, data_dir, actions=[FAV_ADD]))


def run_day_fav_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    raw = restrict_days(read_raw_events(spark, data_dir), REPORT_DAY, REPORT_DAY, FAV_ACTIONS)
    return day_fav_actions(format_events(raw), REPORT_DAY)


def run_user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_from_dir(spark, data_dir, REPORT_DAY, REPORT_DAY, FAV_ACTIONS)
    return user_timeline(enriched, REPORT_DAY, TIMELINE_HOUR)


def run_malformed_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return malformed_event_ids(read_raw_events(spark, data_dir))


def run_event_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    catalog, _ = materialized_catalog(spark, data_dir)
    return event_losses(format_events(read_raw_events(spark, data_dir)), read_table(spark, data_dir, "sku_cat"), catalog)


def run_approx_hourly_favouriters(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_hourly_favouriters(enriched_from_dir(spark, data_dir, actions=[FAV_ADD]))


def run_backfill_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_from_dir(spark, data_dir, BACKFILL_START, BACKFILL_END, [FAV_ADD])
    return backfill_favourites(enriched, BACKFILL_START, BACKFILL_END)


def run_publish_user_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_from_dir(spark, data_dir, REPORT_DAY, REPORT_DAY, [*FAV_ACTIONS, VIEW])
    return publish_user_rankings(enriched, REPORT_DAY)


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

_UUID_RE = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def _uuid_sql(col: str) -> str:
    tail = f"lower(substr({col}, strpos({col}, ':') + 1))"
    return f"CASE WHEN strpos({col}, ':') > 0 AND regexp_full_match({tail}, '{_UUID_RE}') THEN {tail} END"


# Formatted events and their catalog enrichment, as SQL common table expressions.
EVENTS_CTES_SQL = f"""
fmt0 AS (
  SELECT {_uuid_sql('userId')} AS user_id, {_uuid_sql('itemId')} AS item_id, action, timestamp,
    make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000) AS action_dt
  FROM item_events
),
fmt AS (
  SELECT user_id, item_id, action, timestamp, action_dt, CAST(action_dt AS DATE) AS action_date,
    CAST(year(action_dt) AS INTEGER) AS action_year, CAST(month(action_dt) AS INTEGER) AS action_month,
    CAST(day(action_dt) AS INTEGER) AS action_day, CAST(hour(action_dt) AS INTEGER) AS action_hour
  FROM fmt0
),
enr AS (
  SELECT f.user_id, f.item_id, c.lvl_2_cat, c.lvl_3_cat, f.action, f.timestamp, f.action_dt, f.action_date, f.action_hour
  FROM fmt f JOIN catalog c ON f.item_id = c.sku_id
),
fav AS (SELECT * FROM enr WHERE action IN ('favAdd', 'favRemove')),
seqd AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id, action_date, action_hour, lvl_3_cat, item_id
                                    ORDER BY timestamp, action) AS INTEGER) AS seq
  FROM fav
),
scores AS (
  SELECT user_id, action_date, action_hour, lvl_3_cat,
    CAST(sum(CASE WHEN action = 'favAdd' THEN 1 WHEN seq = 1 THEN 0 ELSE -1 END) AS BIGINT) AS score,
    CAST(count_if(action = 'favAdd') AS BIGINT) AS add_cnt, CAST(count_if(action = 'favRemove') AS BIGINT) AS remove_cnt,
    min(CASE WHEN action = 'favAdd' THEN timestamp END) AS first_add_ts
  FROM seqd GROUP BY user_id, action_date, action_hour, lvl_3_cat
),
counts AS (
  SELECT action_date, action_hour, lvl_2_cat AS category, count(*) AS cnt, min(timestamp) AS first_ts
  FROM enr WHERE action = 'favAdd' GROUP BY action_date, action_hour, lvl_2_cat
)"""

_WITH = f"WITH RECURSIVE {CATALOG_CTES_SQL},{EVENTS_CTES_SQL}"

LOAD_ITEM_EVENTS_SQL = f"{_WITH}\nSELECT * FROM fmt"

ENRICHED_EVENTS_SQL = f"{_WITH}\nSELECT * FROM enr"

HOURLY_CATEGORY_COUNTS_SQL = f"{_WITH}\nSELECT * FROM counts"

HOURLY_TOP_CATEGORIES_SQL = f"""{_WITH}
SELECT action_hour, rank, category AS lvl_2_cat, cnt, first_ts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY action_date, action_hour ORDER BY cnt DESC, first_ts, category) AS INTEGER) AS rank
  FROM counts WHERE action_date = DATE '2024-03-05')
WHERE rank <= 5"""

EVENTS_WITH_SKU_PATHS_SQL = f"""{_WITH},
skup AS (SELECT DISTINCT sku_id, CAST(lvl_0_cat AS VARCHAR) || '-' || CAST(lvl_1_cat AS VARCHAR) || '-' || CAST(lvl_2_cat AS VARCHAR) AS lv3 FROM catalog)
SELECT e.userId, e.itemId, e.action, e.timestamp, p.lv3 FROM item_events e JOIN skup p ON substr(e.itemId, 5) = p.sku_id"""

HOURLY_TOP_CATEGORIES_HISTORY_SQL = f"""{_WITH},
skup AS (SELECT DISTINCT sku_id, CAST(lvl_0_cat AS VARCHAR) || '-' || CAST(lvl_1_cat AS VARCHAR) || '-' || CAST(lvl_2_cat AS VARCHAR) AS lv3 FROM catalog),
ev AS (
  SELECT make_timestamp(CAST(floor(e.timestamp) AS BIGINT) * 1000000) AS ts, CAST(split_part(p.lv3, '-', 3) AS BIGINT) AS cat
  FROM item_events e JOIN skup p ON substr(e.itemId, 5) = p.sku_id WHERE e.action = 'favAdd'
),
agg AS (SELECT date_trunc('hour', ts) AS tm, cat, count(*) AS c, min(ts) AS m FROM ev GROUP BY 1, 2)
SELECT tm, rn, cat, c, m FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tm ORDER BY c DESC, m, cat) AS INTEGER) AS rn FROM agg)
WHERE rn <= 5"""

NET_FAVOURITE_SCORES_SQL = f"{_WITH}\nSELECT * FROM scores"

SEQUENCE_ITEM_ACTIONS_SQL = f"""{_WITH}
SELECT user_id, item_id, lvl_3_cat, action_date, action_hour, seq, action, timestamp FROM seqd"""

FIRST_EVENT_TIME_SQL = f"""{_WITH}
SELECT user_id, item_id, lvl_3_cat, action, timestamp,
  min(timestamp) OVER (PARTITION BY user_id, action_date, action_hour, lvl_3_cat) AS first_ts
FROM fav"""

USER_TOP_FAVOURITES_SQL = f"""{_WITH}
SELECT user_id, action_hour, rank, lvl_3_cat, score, first_add_ts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id, action_hour ORDER BY score DESC, first_add_ts, lvl_3_cat) AS INTEGER) AS rank
  FROM scores WHERE action_date = DATE '2024-03-05' AND add_cnt > 0)
WHERE rank <= 5"""

USER_TOP_VIEWS_SQL = f"""{_WITH},
v AS (
  SELECT user_id, action_hour, lvl_3_cat, count(*) AS views, min(timestamp) AS first_ts
  FROM enr WHERE action = 'view' AND action_date = DATE '2024-03-05' GROUP BY 1, 2, 3
)
SELECT user_id, action_hour, rank, lvl_3_cat, views, first_ts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id, action_hour ORDER BY views DESC, first_ts, lvl_3_cat) AS INTEGER) AS rank FROM v)
WHERE rank <= 10"""

USER_TOP_VIEWS_HISTORY_SQL = f"""{_WITH},
v AS (
  SELECT user_id, action_date, action_hour, lvl_3_cat, count(*) AS views, min(timestamp) AS first_ts
  FROM enr WHERE action = 'view' GROUP BY 1, 2, 3, 4
)
SELECT user_id, action_date, action_hour, CAST(rank AS INTEGER) AS rank, lvl_3_cat, views, first_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, action_date, action_hour ORDER BY views DESC, first_ts, lvl_3_cat) AS rank FROM v)
WHERE rank <= 10"""

CURRENT_FAVOURITES_SQL = f"""{_WITH},
f AS (
  SELECT user_id, item_id, action, timestamp, max(CASE WHEN action = 'favRemove' THEN timestamp END) OVER (PARTITION BY user_id, item_id) AS removed_at
  FROM fmt WHERE action IN ('favAdd', 'favRemove') AND user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT user_id, item_id, min(timestamp) AS since FROM f
WHERE action = 'favAdd' AND (removed_at IS NULL OR timestamp > removed_at) GROUP BY user_id, item_id"""

RELATED_CATEGORIES_SQL = f"""{_WITH},
u AS (SELECT DISTINCT user_id, lvl_3_cat AS cat FROM enr WHERE action = 'favAdd' AND user_id IS NOT NULL AND lvl_3_cat <> 0),
n AS (SELECT cat, count(*) AS users FROM u GROUP BY cat),
s AS (SELECT a.cat AS cat, b.cat AS other, count(*) AS shared FROM u a JOIN u b ON a.user_id = b.user_id AND a.cat <> b.cat GROUP BY 1, 2),
r AS (
  SELECT s.cat, s.other, s.shared, CAST(s.shared AS DOUBLE) / (x.users + y.users - s.shared) AS similarity
  FROM s JOIN n x ON x.cat = s.cat JOIN n y ON y.cat = s.other
)
SELECT cat AS lvl_3_cat, CAST(rank AS INTEGER) AS rank, other AS related_cat, shared AS shared_users, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY cat ORDER BY similarity DESC, other) AS rank FROM r)
WHERE rank <= 10"""

DAY_FAV_ACTIONS_SQL = f"""{_WITH}
SELECT user_id, item_id, action, timestamp, action_date, action_hour FROM fmt
WHERE action_date = DATE '2024-03-05' AND action IN ('favAdd', 'favRemove')"""

USER_TIMELINE_SQL = f"""{_WITH},
hour_rows AS (SELECT * FROM fav WHERE action_date = DATE '2024-03-05' AND action_hour = 18),
top_user AS (
  SELECT user_id FROM hour_rows WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1
)
SELECT CAST(row_number() OVER (ORDER BY timestamp, action, item_id, lvl_3_cat) AS INTEGER) AS pos,
  user_id, item_id, lvl_3_cat, action, timestamp
FROM hour_rows WHERE user_id = (SELECT user_id FROM top_user)"""

MALFORMED_EVENT_IDS_SQL = f"""WITH x AS (
  SELECT userId, itemId, action, timestamp, ({_uuid_sql('userId')}) IS NULL AS bad_user, ({_uuid_sql('itemId')}) IS NULL AS bad_item
  FROM item_events)
SELECT * FROM x WHERE bad_user OR bad_item"""

BACKFILL_FAVOURITES_SQL = f"""{_WITH},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY action_date, action_hour ORDER BY cnt DESC, first_ts, category) AS rank
  FROM counts WHERE action_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-14'
)
SELECT 'fav:level2:' || CAST(year(action_date) AS VARCHAR) || '-' || CAST(month(action_date) AS VARCHAR) || '-'
    || CAST(day(action_date) AS VARCHAR) || ':' || lpad(CAST(action_hour AS VARCHAR), 2, '0') || 'h:top5' AS serving_key,
  action_date, action_hour, list_sort(list(category)) AS members
FROM ranked WHERE rank <= 5 GROUP BY action_date, action_hour"""

EVENT_LOSSES_SQL = f"""{_WITH},
o AS (
  SELECT action_date, action, CASE WHEN item_id IS NULL THEN 'bad_item'
      WHEN item_id NOT IN (SELECT lower(sku_id) FROM sku_cat) THEN 'no_category'
      WHEN item_id NOT IN (SELECT sku_id FROM catalog) THEN 'unknown_category' ELSE 'categorised' END AS outcome,
    (SELECT count(*) FROM catalog c WHERE c.sku_id = fmt.item_id) AS n
  FROM fmt)
SELECT action_date, action, outcome, count(*) AS events, CAST(sum(n) AS BIGINT) AS enriched_rows FROM o GROUP BY 1, 2, 3"""
