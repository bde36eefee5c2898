"""Relational databases over JDBC: reading a table or a query, and appending rows in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a table, or the result of a query (text starting with SELECT/WITH), from a database.

    With ``partition_column`` and bounds, the read is split into ``num_partitions``
    range queries that run in parallel; a query is pushed to the database whole,
    so filtering and recursion can happen at the source.
    """
    reader = spark.read.format("jdbc").option("url", url)
    text = table_or_query.strip()
    if text.split(None, 1)[0].upper() in ("SELECT", "WITH"):
        reader = reader.option("query", text) if partition_column is None else reader.option("dbtable", f"({text}) q")
    else:
        reader = reader.option("dbtable", text)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 8)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000, num_partitions: int | None = None) -> None:
    """Bulk-insert ``df`` into an existing table, ``batch_size`` rows per insert batch.

    Each partition writes over its own connection; ``num_partitions`` caps the
    number of concurrent connections the database sees.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option(
        "batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
