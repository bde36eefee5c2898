"""Data Vault load of landed post records.

Each fetch of the posts service is one batch with one load time (the UTC date
of the fetch at midnight). A batch lands in staging unchanged, then feeds a
post hub and a user hub (MD5 hash keys), the post-user link and the post
satellite. There is no change detection: every load snapshots every post.

Target keys are checked before any write, and a batch is recorded in the load log
after all its tables: readers that go through :func:`read_vault_table` only see
batches whose load finished. A finished batch is not loaded again; one that broke
off is written anew, replacing its ``load_date`` partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.ids import hash_key
from marketlens.session import configure, source_tag, table_path
from marketlens.sources.tables import ensure_table, replace_partitions
from marketlens.tables import POSTS_SCHEMA, read_table, table_file

STAGE = "stg_post"
HUB_POST = "dds_hub_post"
HUB_USER = "dds_hub_user"
LINK_POST_USER = "dds_lnk_post_user"
SAT_POST = "dds_sat_post"
LOAD_LOG = "dds_load_log"

TABLE_SCHEMAS = {
    STAGE: "user_id bigint, id bigint, title string, body string, load_dt timestamp, load_date date",
    HUB_POST: "post_hash_key string, load_dt timestamp, load_date date",
    HUB_USER: "user_hash_key string, load_dt timestamp, load_date date",
    LINK_POST_USER: "post_hash_key string, user_hash_key string, load_dt timestamp, load_date date",
    SAT_POST: "post_hash_key string, load_dt timestamp, title string, body string, load_date date",
    LOAD_LOG: "load_dt timestamp, stage_rows bigint, load_date date",
}

TARGET_KEYS = {
    HUB_POST: ["post_hash_key", "load_dt"],
    HUB_USER: ["user_hash_key", "load_dt"],
    LINK_POST_USER: ["post_hash_key", "user_hash_key", "load_dt"],
    SAT_POST: ["post_hash_key", "load_dt"],
}

# The tables' names in the vault's model, by their names in the catalog.
REPORTED_NAMES = {STAGE: "stg.post", HUB_POST: "dds.hub_post", HUB_USER: "dds.hub_user", LINK_POST_USER: "dds.lnk_post_user",
                  SAT_POST: "dds.sat_post"}


def stage_records(posts: DataFrame) -> DataFrame:
    """Every landed record with its batch load time (UTC date of the fetch at 00:00)."""
    return posts.select(F.col("userId").alias("user_id"), "id", "title", "body",
                        F.date_trunc("day", F.col("fetched_at")).alias("load_dt"))


def hub_posts(stage: DataFrame) -> DataFrame:
    return stage.select(hash_key("user_id", "id").alias("post_hash_key"), "load_dt").distinct()


def hub_users(stage: DataFrame) -> DataFrame:
    return stage.select(hash_key("user_id").alias("user_hash_key"), "load_dt").distinct()


def link_post_user(stage: DataFrame) -> DataFrame:
    return stage.select(hash_key("user_id", "id").alias("post_hash_key"), hash_key("user_id").alias("user_hash_key"),
                        "load_dt").distinct()


def sat_posts(stage: DataFrame, posts: DataFrame | None = None) -> DataFrame:
    """Title and body per post and load; when a batch disagrees, the latest fetch wins, then the greatest text.

    ``posts`` (the landed records) supplies the fetch time; without it staging
    rows are compared on title and body only.
    """
    if posts is not None:
        rows = posts.select(hash_key("userId", "id").alias("post_hash_key"),
                            F.date_trunc("day", F.col("fetched_at")).alias("load_dt"), "fetched_at", "title", "body")
    else:
        rows = stage.select(hash_key("user_id", "id").alias("post_hash_key"), "load_dt",
                            F.lit(None).cast("timestamp").alias("fetched_at"), "title", "body")
    # Struct ordering puts NULL fields lowest, matching the tie rule.
    best = rows.groupBy("post_hash_key", "load_dt").agg(F.max(F.struct("fetched_at", "title", "body")).alias("_b"))
    return best.select("post_hash_key", "load_dt", F.col("_b.title").alias("title"), F.col("_b.body").alias("body"))


def post_versions(satellite: DataFrame) -> DataFrame:
    """Versions of each post's text with the time span in which they held, from its rows per load.

    A version starts at the first load and wherever title or body differ from the
    load before. A post has one row per load, which bounds the windows.
    """
    loads = Window.partitionBy("post_hash_key").orderBy("load_dt")
    text = F.struct("title", "body")
    starts = (satellite.withColumn("_before", F.lag(text).over(loads))
              .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(text)))
    return starts.select("post_hash_key", F.col("load_dt").alias("valid_from"), F.lead("load_dt").over(loads).alias("valid_to"),
                         "title", "body")


def key_violations(stage: DataFrame, key=("id", "load_dt")) -> DataFrame:
    """Key values that repeat or have a NULL part, with their row counts."""
    keys = list(key)
    has_null = None
    for k in keys:
        cond = F.col(k).isNull()
        has_null = cond if has_null is None else has_null | cond
    counted = stage.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counted.where((F.col("n") > 1) | has_null)


def vault_tables(posts: DataFrame) -> dict[str, DataFrame]:
    stage = stage_records(posts)
    return {
        STAGE: stage,
        HUB_POST: hub_posts(stage),
        HUB_USER: hub_users(stage),
        LINK_POST_USER: link_post_user(stage),
        SAT_POST: sat_posts(stage, posts),
    }


class PartialBatch(ValueError):
    """A loaded day comes with fewer posts than it was loaded with."""


class KeyViolation(ValueError):
    """A vault table would get a key twice or without a value."""


def check_target_keys(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`KeyViolation` when rows for a hub, the link or the satellite repeat a key or lack one."""
    for name, keys in TARGET_KEYS.items():
        missing = F.greatest(*(F.col(k).isNull() for k in keys))
        if not tables[name].groupBy(*keys).count().where((F.col("count") > 1) | missing).isEmpty():
            raise KeyViolation(f"{REPORTED_NAMES[name]}: repeated or missing keys in {', '.join(keys)}")


def load_vault(posts: DataFrame, vault: str = "") -> DataFrame:
    """Load the batches in ``posts`` that no finished load has whole; returns (table_name, load_dt, row_count) for all of them.

    A batch is a day. One that has more posts than when it was loaded is loaded
    anew, late ones included; one that has fewer raises :class:`PartialBatch`,
    since posts that came late must come with the rest of their day. ``vault`` ends
    the names of the tables, for vaults kept apart. Nothing is written when a
    check fails, and a batch is logged after all its tables.
    """
    spark = posts.sparkSession
    for name, schema in TABLE_SCHEMAS.items():
        ensure_table(spark, name + vault, table_path(spark, "vault", name + vault), schema, partition_by=["load_date"])
    day = F.to_date("fetched_at")
    # One row per batch, not per post.
    dates = {r[0]: r[1] for r in posts.groupBy(day).count().collect()}
    loaded = {r[0]: r[1] for r in spark.table(LOAD_LOG + vault).groupBy("load_date").agg(F.sum("stage_rows")).collect()}
    partial = sorted(str(d) for d, n in dates.items() if n < loaded.get(d, 0))
    if partial:
        raise PartialBatch(f"Fewer posts than were loaded: {', '.join(partial)}")
    new = [d for d, n in dates.items() if n != loaded.get(d)]
    if new:
        tables = vault_tables(posts.where(day.isin(new)))
        check_target_keys(tables)
        # Readers leave a batch out while it is loaded anew.
        replace_partitions(spark.table(LOAD_LOG + vault).where("false"), LOAD_LOG + vault, "load_date", [d for d in new if d in loaded])
        batches = tables[STAGE].groupBy("load_dt").agg(F.count(F.lit(1)).alias("stage_rows"))
        for name, df in (*tables.items(), (LOAD_LOG, batches)):
            replace_partitions(df.withColumn("load_date", F.to_date("load_dt")), name + vault, "load_date", new)
    counts = [read_vault_table(spark, name, vault).where(F.col("load_date").isin(list(dates))).groupBy("load_dt")
              .agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(shown).alias("table_name"), "load_dt", "row_count")
              for name, shown in REPORTED_NAMES.items()]
    return reduce(DataFrame.unionByName, counts)


def read_vault_table(spark: SparkSession, name: str, vault: str = "") -> DataFrame:
    """A vault table restricted to loads recorded as finished in the load log."""
    done = spark.table(LOAD_LOG + vault).select("load_date").distinct()
    return spark.table(name + vault).join(F.broadcast(done), "load_date", "left_semi")


# ----------------------------------------------------------------------------- jobs over a data folder

def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "posts", POSTS_SCHEMA)


def run_stage_posts(spark, data_dir):
    return stage_records(_posts(spark, data_dir))


def run_hub_posts(spark, data_dir):
    return hub_posts(stage_records(_posts(spark, data_dir)))


def run_hub_users(spark, data_dir):
    return hub_users(stage_records(_posts(spark, data_dir)))


def run_link_post_user(spark, data_dir):
    return link_post_user(stage_records(_posts(spark, data_dir)))


def run_sat_posts(spark, data_dir):
    posts = _posts(spark, data_dir)
    return sat_posts(stage_records(posts), posts)


def run_post_versions(spark, data_dir):
    return post_versions(run_sat_posts(spark, data_dir))


def run_key_violations(spark, data_dir):
    return key_violations(stage_records(_posts(spark, data_dir)))


def run_vault_load(spark, data_dir):
    # Another table's loads have the same dates, so each table fills a vault of its own.
    return load_vault(_posts(spark, data_dir), f"_{source_tag(spark, table_file(data_dir, 'posts'))}")


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

_STAGE_SQL = """stage AS (
  SELECT userId AS user_id, id, title, body, CAST(date_trunc('day', fetched_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS load_dt FROM posts)"""

STAGE_POSTS_SQL = f"WITH {_STAGE_SQL} SELECT * FROM stage"

HUB_POSTS_SQL = f"WITH {_STAGE_SQL} SELECT DISTINCT md5(CAST(user_id AS VARCHAR) || '_' || CAST(id AS VARCHAR)) AS post_hash_key, load_dt FROM stage"

HUB_USERS_SQL = f"WITH {_STAGE_SQL} SELECT DISTINCT md5(CAST(user_id AS VARCHAR)) AS user_hash_key, load_dt FROM stage"

LINK_POST_USER_SQL = f"""WITH {_STAGE_SQL}
SELECT DISTINCT md5(CAST(user_id AS VARCHAR) || '_' || CAST(id AS VARCHAR)) AS post_hash_key, md5(CAST(user_id AS VARCHAR)) AS user_hash_key, load_dt FROM stage"""

SAT_POSTS_SQL = """WITH r AS (
  SELECT md5(CAST(userId AS VARCHAR) || '_' || CAST(id AS VARCHAR)) AS post_hash_key,
    CAST(date_trunc('day', fetched_at AT TIME ZONE 'UTC') AS TIMESTAMP) AS load_dt, fetched_at, title, body FROM posts)
SELECT post_hash_key, load_dt, title, body FROM r
QUALIFY row_number() OVER (PARTITION BY post_hash_key, load_dt ORDER BY fetched_at DESC, title DESC NULLS LAST, body DESC NULLS LAST) = 1"""

POST_VERSIONS_SQL = f"""WITH s AS ({SAT_POSTS_SQL}),
p AS (
  SELECT *, row_number() OVER w AS nth, lag(title) OVER w AS old_title, lag(body) OVER w AS old_body FROM s
  WINDOW w AS (PARTITION BY post_hash_key ORDER BY load_dt)
)
SELECT post_hash_key, load_dt AS valid_from, lead(load_dt) OVER (PARTITION BY post_hash_key ORDER BY load_dt) AS valid_to, title, body
FROM p WHERE nth = 1 OR title IS DISTINCT FROM old_title OR body IS DISTINCT FROM old_body"""

KEY_VIOLATIONS_SQL = f"""WITH {_STAGE_SQL}
SELECT id, load_dt, count(*) AS n FROM stage GROUP BY id, load_dt HAVING count(*) > 1 OR id IS NULL OR load_dt IS NULL"""

VAULT_LOAD_SQL = f"""WITH {_STAGE_SQL},
hp AS (SELECT DISTINCT md5(CAST(user_id AS VARCHAR) || '_' || CAST(id AS VARCHAR)) AS k, load_dt FROM stage),
hu AS (SELECT DISTINCT md5(CAST(user_id AS VARCHAR)) AS k, load_dt FROM stage),
ln AS (SELECT DISTINCT md5(CAST(user_id AS VARCHAR) || '_' || CAST(id AS VARCHAR)) AS k, md5(CAST(user_id AS VARCHAR)) AS u, load_dt FROM stage),
sp AS (SELECT DISTINCT md5(CAST(user_id AS VARCHAR) || '_' || CAST(id AS VARCHAR)) AS k, load_dt FROM stage)
SELECT '{REPORTED_NAMES[STAGE]}' AS table_name, load_dt, count(*) AS row_count FROM stage GROUP BY load_dt
UNION ALL SELECT '{REPORTED_NAMES[HUB_POST]}', load_dt, count(*) FROM hp GROUP BY load_dt
UNION ALL SELECT '{REPORTED_NAMES[HUB_USER]}', load_dt, count(*) FROM hu GROUP BY load_dt
UNION ALL SELECT '{REPORTED_NAMES[LINK_POST_USER]}', load_dt, count(*) FROM ln GROUP BY load_dt
UNION ALL SELECT '{REPORTED_NAMES[SAT_POST]}', load_dt, count(*) FROM sp GROUP BY load_dt"""
