"""Session settings and the shared folders jobs write to.

Jobs never invent machine-local folders. Tables go under the *workspace*, which
is the session setting ``spark.marketlens.workspace`` when present and otherwise
the session's ``spark.sql.warehouse.dir`` (shared storage on a cluster).
Checkpoints go to ``spark.checkpoint.dir``; only when the cluster names none is
one derived from the workspace.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.marketlens.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC times and adaptive execution.

    Times in all tables are UTC, so the session time zone must be UTC for
    ``to_date``/``hour`` to give UTC calendar parts. AQE re-plans joins and
    coalesces shuffle partitions at run time; skew-join splitting handles hot
    keys (one SKU or one visitor can hold a large share of events).
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables and stream outputs the jobs maintain."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(workspace(spark), *parts)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set once if the cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    target = named or workspace_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def source_tag(spark: SparkSession, path: str) -> str:
    """A short name for the files at ``path`` as they are now: it changes when one is replaced."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files, found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True), []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join([path, *sorted(found)]).encode()).hexdigest()[:12]


def stream_state_path(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one streaming job's checkpoint and outputs, keyed by its source.

    A restart against the same source resumes from the checkpoint; a different
    source path gets its own folder, so runs over different inputs never mix.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return workspace_path(spark, "streams", job, digest)


def table_path(spark: SparkSession, *parts: str) -> str:
    return workspace_path(spark, "tables", *parts)


def state_partitions(spark: SparkSession) -> int:
    """Partitions for a new stateful stream: one per core the cluster offers.

    Structured Streaming fixes a stateful query's shuffle partitions (its state
    store partitions) at the first start and keeps them in the checkpoint, and
    adaptive execution cannot coalesce them, so the number is chosen for the
    cluster rather than taken from a batch-oriented default.
    """
    return max(1, int(spark.sparkContext.defaultParallelism))


@contextmanager
def stream_start_conf(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Start a streaming query with ``partitions`` shuffle partitions, restoring the session setting afterwards.

    A query copies the session settings when it starts, so the restore does not
    affect it; a restart from a checkpoint keeps the partitions recorded there.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or state_partitions(spark)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
