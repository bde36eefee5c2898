"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) this package broadcasts to every executor. A flat
# catalog row is about 100 bytes, so the bound keeps a broadcast near 100 MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is at most ``max_rows``.

    ``rows`` may pass a count the caller already knows (for example of a
    checkpointed dimension). Above the bound the plan is left to the sort-merge
    join, whose hot keys adaptive execution splits at run time.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
