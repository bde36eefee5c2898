"""Flattening an adjacency list into levelled paths with a recursive query.

Spark evaluates ``WITH RECURSIVE`` as a loop of joins, one per tree level,
each joining the rows reached at the previous level to the edge table on
``parent_id = id``. The loop runs once per level, not per row. A walk that is
still growing after ``max_depth`` levels (a cycle through reached rows, or a
degenerate tree) fails with :class:`HierarchyTooDeep` instead of running forever.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

# Spark caps the rows a recursive query may produce; a category tree has far fewer.
RECURSION_ROW_LIMIT = 2_147_483_647


class HierarchyTooDeep(RuntimeError):
    """The walk did not finish within the allowed number of levels."""


def flatten_hierarchy(tree: DataFrame, root_cat: int = 0, max_depth: int = 100,
                      id_col: str = "id", parent_col: str = "parent_id", cat_col: str = "cat") -> DataFrame:
    """Every row reachable from the rows with ``cat = root_cat``.

    Result columns: row_id, cat_id, cat_level, parent_cat_id, cat_path. Roots are
    at level 0 with parent category ``root_cat`` and path ``'<root_cat>'``; a child
    of a reached row gets level + 1, the parent's category and the parent's path
    plus ``'-' + cat``. Rows under a missing parent and closed cycles are never
    reached. The result is evaluated once here so that an over-deep walk fails
    at this call, and returned checkpointed.
    """
    spark = tree.sparkSession
    spark.conf.set("spark.sql.cteRecursionRowLimit", str(RECURSION_ROW_LIMIT))
    view = f"_edges_{uuid.uuid4().hex}"
    tree.select(F.col(id_col).cast("long").alias("row_id"), F.col(parent_col).cast("long").alias("parent_id"),
                F.col(cat_col).cast("long").alias("cat_id")).createOrReplaceTempView(view)
    walked = spark.sql(f"""
        WITH RECURSIVE walk(row_id, cat_id, cat_level, parent_cat_id, cat_path) MAX RECURSION LEVEL {int(max_depth) + 2} AS (
          SELECT row_id, cat_id, 0, CAST({int(root_cat)} AS BIGINT), CAST(cat_id AS STRING)
          FROM {view} WHERE cat_id = {int(root_cat)}
          UNION ALL
          SELECT e.row_id, e.cat_id, w.cat_level + 1, w.cat_id, concat(w.cat_path, '-', CAST(e.cat_id AS STRING))
          FROM {view} e JOIN walk w ON e.parent_id = w.row_id
        )
        SELECT row_id, cat_id, CAST(cat_level AS INT) AS cat_level, parent_cat_id, cat_path FROM walk""")
    checkpoint_dir(spark)
    try:
        reached = walked.checkpoint(eager=True)
        if not reached.where(F.col("cat_level") > max_depth).isEmpty():
            raise HierarchyTooDeep(f"category walk exceeds {max_depth} levels")
        return reached
    except Exception as err:
        if "RECURSION_LEVEL_LIMIT_EXCEEDED" in str(err):
            raise HierarchyTooDeep(f"category walk exceeds {max_depth} levels") from err
        raise
    finally:
        spark.catalog.dropTempView(view)
