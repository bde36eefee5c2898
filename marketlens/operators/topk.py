"""Top-k per group and latest-row-per-key, expressed as ranked windows.

Spark plans ``row_number() <= k`` over a partitioned window as a window group
limit, so each partition keeps only ``k`` rows per group before the final sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_by``; the order must end in a unique key."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def latest_per_key(df: DataFrame, key: Sequence[str] | str, version: str) -> DataFrame:
    """Keep the row with the highest ``version`` for each key."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def sort_rows(df: DataFrame, keys: Sequence[str | Column], descending: Sequence[bool] | None = None) -> DataFrame:
    """Sort on several keys; missing values sort last in both directions."""
    desc = list(descending) if descending is not None else [False] * len(keys)
    cols = []
    for k, d in zip(keys, desc):
        c = F.col(k) if isinstance(k, str) else k
        cols.append(c.desc_nulls_last() if d else c.asc_nulls_last())
    return df.orderBy(*cols)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()
