"""Files and tables that jobs of this package leave in the cluster's shared folder.

Everything goes below the session's checkpoint folder (``spark.checkpoint.dir``),
which the driver and all executors see. Each call takes a folder of its own, so
nothing is ever overwritten; the folder is a working area that its owner may
expire, like any checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from marketlens.session import checkpoint_dir

# Spark and Python each hold a batch several times over, in every running task.
BATCH_BYTES = 4 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name in the shared area that no other run uses."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python functions batches of about BATCH_BYTES, or of one row where it is larger, in jobs run inside."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared area and read it back, cutting its lineage.

    Later steps reread the table instead of repeating the work, also after
    executors are lost.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name)
    with small_batches(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def open_store(url: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``url`` and the path in it; local files are memory-mapped when read."""
    scheme, colon, rest = url.partition(":")
    if not colon or scheme == "file":
        path = rest if colon else url
        return fs.LocalFileSystem(use_mmap=True), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(url.replace("s3a:", "s3:", 1))
