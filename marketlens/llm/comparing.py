"""Compare all members of each group with each other, however large a group is.

A group is dealt into blocks of bounded size, and every pair of blocks is a task
of its own, so no task or machine ever holds a large group. Tasks return summaries per
member, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.workers import lean

BLOCK_ROWS = 512


def deal_groups(members: DataFrame, weight: str | None = None, block_weight: int = 1) -> DataFrame:
    """(node, task, side) for ``members`` (node, bucket), leaving out groups of one.

    A task with side 0 compares its rows with each other, one with sides 1 and 2
    compares those of different sides. Blocks hold about BLOCK_ROWS rows, or fewer
    where their ``weight`` would add up to more than ``block_weight``.
    """
    blocks = F.ceil(F.count("*") / BLOCK_ROWS)
    if weight:
        blocks = F.greatest(blocks, F.ceil(F.sum(weight) / block_weight))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"), blocks.alias("blocks")).where("n > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (members.join(sizes, "bucket").select("node", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
            .select("node", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                    F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side")))


def _whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no task is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        task = table.column("task").to_numpy()
        cut = int(np.searchsorted(task, task[-1]))
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def run_comparisons(rows: DataFrame, prepare: Callable, compare: Callable, schema: str) -> DataFrame:
    """Run ``compare`` on each task of ``rows`` (task, side and what it needs).

    ``prepare(table)`` turns many tasks' rows into arrays once; ``compare(arrays,
    left, right)`` gets the row numbers to compare, the same ones twice for a task
    that compares its rows with each other, and returns columns of ``schema`` or None.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        for table in _whole_tasks(batches):
            task, side = table.column("task").to_numpy(), table.column("side").to_numpy()
            arrays = prepare(table.combine_chunks())
            cuts = np.flatnonzero(np.diff(task)) + 1
            found = []
            for first, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(task)]):
                if end - first < 2:
                    continue
                members = np.arange(first, end)
                if side[first] == 0:
                    left = right = members
                else:
                    left, right = members[side[first:end] == 1], members[side[first:end] == 2]
                    if not len(left) or not len(right):
                        continue
                if (out := compare(arrays, left, right)) is not None:
                    found.append(out)
            if found:
                yield pa.record_batch([pa.array(np.concatenate(column)) for column in zip(*found)], names=names)

    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(lean(run), schema)
