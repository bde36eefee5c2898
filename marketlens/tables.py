"""Reading the input tables of a data folder.

Every input is one Parquet dataset named ``<name>.parquet`` inside a folder. The
folder is always an argument; nothing here names a particular location.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the favourites log (JSON-lines load of the event table).
ITEM_EVENTS_SCHEMA = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("itemId", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
])

# Shop clickstream as landed from the topic.
CLICKSTREAM_SCHEMA = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("partyId", T.StringType()),
    T.StructField("sessionId", T.StringType()),
    T.StructField("eventType", T.StringType()),
    T.StructField("item_price", T.LongType()),
    T.StructField("detectedDuplicate", T.BooleanType()),
    T.StructField("detectedCorruption", T.BooleanType()),
])

# Records as a topic reader returns them.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def table_file(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read input table ``name`` from ``data_dir``; with ``schema``, read exactly those columns and types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_file(data_dir, name))
