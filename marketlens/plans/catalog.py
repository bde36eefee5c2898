"""The flat SKU catalog: category tree walk, SKU placements and the path dimension.

The tree is an adjacency list ``(id, parent_id, cat)``. The walk starts at the
root row (``cat = 0``), follows children by *row id*, and afterwards keeps, per
category, the reached row with the highest id (a newer row moves a category under
another parent). Children keep the path they got through older rows. The
catalog then gets one row per (category, SKU) with the first five path levels.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import path_levels
from marketlens.operators.hierarchy import flatten_hierarchy
from marketlens.operators.topk import latest_per_key
from marketlens.session import configure, table_path, workspace_path
from marketlens.sources.files import export_csv, read_csv_by_position
from marketlens.sources.tables import full_refresh, write_table
from marketlens.tables import read_table

CATALOG_TABLE = "catalog_flat"

CATALOG_SCHEMA = T.StructType([
    T.StructField("cat_level", T.IntegerType()),
    T.StructField("cat_id", T.LongType()),
    T.StructField("parent_cat_id", T.LongType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("cat_path", T.StringType()),
    *[T.StructField(f"lvl_{i}_cat", T.LongType()) for i in range(5)],
])


def category_paths(tree: DataFrame, root_cat: int = 0, max_depth: int = 100) -> DataFrame:
    """One row per reachable category: cat_id, row_id, cat_level, parent_cat_id, cat_path."""
    walked = flatten_hierarchy(tree, root_cat=root_cat, max_depth=max_depth)
    latest = latest_per_key(walked, "cat_id", "row_id")
    return latest.select("cat_id", "row_id", "cat_level", "parent_cat_id", "cat_path")


def attach_skus(paths: DataFrame, sku_cat: DataFrame) -> DataFrame:
    """Category paths joined to their SKU placements: one row per distinct (category, lower-cased SKU).

    SKUs of unknown categories and categories without SKUs drop; repeated
    placements count once.
    """
    placements = sku_cat.select(F.col("cat").cast("long").alias("cat_id"),
                                F.lower("sku_id").alias("sku_id")).distinct()
    return paths.join(placements, "cat_id", "inner")


def build_catalog(tree: DataFrame, sku_cat: DataFrame, root_cat: int = 0, max_depth: int = 100) -> DataFrame:
    """The flat catalog: one row per distinct (cat_id, lower-cased sku_id) of reachable categories."""
    joined = attach_skus(category_paths(tree, root_cat, max_depth), sku_cat)
    levels = path_levels("cat_path", "-", 5)
    return joined.select(
        F.col("cat_level").cast("int"), "cat_id", "parent_cat_id", "sku_id", "cat_path",
        *[lv.alias(f"lvl_{i}_cat") for i, lv in enumerate(levels)])


def sku_paths(catalog: DataFrame) -> DataFrame:
    """SKU to level-3 path text such as ``0-4512-3307`` (levels 0-2 joined by '-')."""
    lv3 = F.concat_ws("-", *[F.col(f"lvl_{i}_cat").cast("string") for i in range(3)])
    return catalog.select("sku_id", lv3.alias("lv3")).distinct()


def run_folder(export_root: str, run_id: str) -> str:
    """The export folder of one run. Characters that Hadoop paths cannot hold (such as ':') become '_'."""
    safe = re.sub(r"[^A-Za-z0-9._+=-]", "_", run_id)
    return f"{export_root.rstrip('/')}/run_id={safe}"


def refresh_catalog(tree: DataFrame, sku_cat: DataFrame, run_id: str, table: str = CATALOG_TABLE,
                    path: str | None = None, export_root: str | None = None) -> DataFrame:
    """Rebuild the catalog table in full and export it as headerless CSV into the run's folder."""
    spark = tree.sparkSession
    path = path or table_path(spark, table)
    export_root = export_root or workspace_path(spark, "exports", "catalog")
    catalog = build_catalog(tree, sku_cat)
    written = write_table(catalog, table, path)
    export_csv(written, run_folder(export_root, run_id))
    return written


def reload_catalog_from_csv(spark: SparkSession, csv_path: str, table: str = CATALOG_TABLE) -> DataFrame:
    """Truncate-and-load the catalog table from a headerless CSV export, by column position."""
    rows = read_csv_by_position(spark, csv_path, CATALOG_SCHEMA)
    return full_refresh(rows, table)


# ----------------------------------------------------------------------------- jobs over a data folder

EXPORT_RUN_ID = "manual__2024-03-05T00:00:00"


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return build_catalog(read_table(spark, data_dir, "category_tree"), read_table(spark, data_dir, "sku_cat"))


def run_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return category_paths(read_table(spark, data_dir, "category_tree"))


def run_refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return refresh_catalog(read_table(spark, data_dir, "category_tree"), read_table(spark, data_dir, "sku_cat"),
                           run_id=EXPORT_RUN_ID)


def run_export_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rebuilt catalog under the run's folder, then reload the table from that CSV."""
    configure(spark)
    export_root = workspace_path(spark, "exports", "catalog")
    refresh_catalog(read_table(spark, data_dir, "category_tree"), read_table(spark, data_dir, "sku_cat"),
                    run_id=EXPORT_RUN_ID, export_root=export_root)
    return reload_catalog_from_csv(spark, run_folder(export_root, EXPORT_RUN_ID))


def run_sku_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return sku_paths(load_catalog(spark, data_dir))


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

# The walk, the per-category latest row and the flat catalog, as SQL common table expressions.
CATALOG_CTES_SQL = """
walk(row_id, cat_id, cat_level, parent_cat_id, cat_path) AS (
  SELECT id, cat, 0, CAST(0 AS BIGINT), CAST(cat AS VARCHAR) FROM category_tree WHERE cat = 0
  UNION ALL
  SELECT t.id, t.cat, w.cat_level + 1, w.cat_id, w.cat_path || '-' || CAST(t.cat AS VARCHAR)
  FROM category_tree t JOIN walk w ON t.parent_id = w.row_id
),
paths AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY cat_id ORDER BY row_id DESC) = 1
),
catalog AS (
  SELECT DISTINCT CAST(p.cat_level AS INTEGER) AS cat_level, p.cat_id, p.parent_cat_id, lower(s.sku_id) AS sku_id,
    p.cat_path,
    coalesce(try_cast(split_part(p.cat_path, '-', 1) AS BIGINT), 0) AS lvl_0_cat,
    coalesce(try_cast(split_part(p.cat_path, '-', 2) AS BIGINT), 0) AS lvl_1_cat,
    coalesce(try_cast(split_part(p.cat_path, '-', 3) AS BIGINT), 0) AS lvl_2_cat,
    coalesce(try_cast(split_part(p.cat_path, '-', 4) AS BIGINT), 0) AS lvl_3_cat,
    coalesce(try_cast(split_part(p.cat_path, '-', 5) AS BIGINT), 0) AS lvl_4_cat
  FROM paths p JOIN sku_cat s ON s.cat = p.cat_id
)"""

CATEGORY_PATHS_SQL = f"""WITH RECURSIVE {CATALOG_CTES_SQL}
SELECT cat_id, row_id, CAST(cat_level AS INTEGER) AS cat_level, parent_cat_id, cat_path FROM paths"""

REFRESH_CATALOG_SQL = f"""WITH RECURSIVE {CATALOG_CTES_SQL}
SELECT * FROM catalog"""

SKU_PATHS_SQL = f"""WITH RECURSIVE {CATALOG_CTES_SQL}
SELECT DISTINCT sku_id, CAST(lvl_0_cat AS VARCHAR) || '-' || CAST(lvl_1_cat AS VARCHAR) || '-' || CAST(lvl_2_cat AS VARCHAR) AS lv3
FROM catalog"""

# The export's read-back holds exactly the catalog rows.
EXPORT_CATALOG_CSV_SQL = REFRESH_CATALOG_SQL
