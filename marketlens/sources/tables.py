"""Catalog tables kept under the workspace.

Tables are external Parquet tables with an explicit location, so they survive a
new session: re-registering a table over existing files picks the data up
again. Writes that replace data either overwrite the whole table or named
partitions only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def write_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), mode: str = "overwrite", cluster: bool = False,
                finish: Callable[[DataFrame], DataFrame] | None = None, compression: str | None = None,
                measure: tuple[Observation, Column] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` at ``path`` (by default replacing it) and return the table.

    ``partition_by`` lays the files out by those columns (queries filtering on
    them read only matching folders); ``sort_by`` sorts rows within each file,
    so Parquet min/max statistics skip row groups on range filters. With
    ``cluster``, rows are first range-partitioned on the partition and sort
    columns: each task then writes a contiguous range, so a folder gets few
    files with disjoint ranges instead of one small file per task. ``finish`` turns
    the sorted rows into those of the table: columns that follow from others
    need not be moved and sorted with them. ``measure`` takes a figure of the rows of
    ``df`` while they are written, so the table need not be read for it.
    """
    out = df
    if cluster and (partition_by or sort_by):
        out = out.repartitionByRange(*partition_by, *sort_by)
    if measure:
        # Not before the range partitioning, which runs its input twice; not after the sort, whose order the writer would lose sight of.
        out = out.observe(*measure)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    if finish:
        out = finish(out)
    writer = out.write.mode(mode).format("parquet").option("path", path)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _same_path(a: str | None, b: str) -> bool:
    def norm(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")
    return a is not None and norm(a) == norm(b)


def ensure_table(spark: SparkSession, name: str, path: str, schema: str, partition_by: Sequence[str] = ()) -> None:
    """Register an external Parquet table at ``path`` unless it is registered there, recovering partitions.

    A table registered at another location (the workspace setting changed) is
    re-registered at ``path``; dropping an external table keeps its files.
    """
    if spark.catalog.tableExists(name):
        if _same_path(table_location(spark, name), path):
            return
        spark.sql(f"DROP TABLE {_quote(name)}")
    parts = f" PARTITIONED BY ({', '.join(_quote(p) for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({schema}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        try:
            spark.sql(f"ALTER TABLE {_quote(name)} RECOVER PARTITIONS")
        except Exception as err:
            # A new table has no folder yet, so there is nothing to recover.
            if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
                raise


def full_refresh(df: DataFrame, name: str) -> DataFrame:
    """Replace all rows of an existing table, matching columns by position."""
    df.write.insertInto(name, overwrite=True)
    spark = df.sparkSession
    spark.catalog.refreshTable(name)
    return spark.table(name)


def truncate_table(spark: SparkSession, name: str) -> DataFrame:
    """Empty a table in place, keeping its schema and location.

    Managed tables use ``TRUNCATE TABLE``; Spark refuses that on external
    tables, which are instead overwritten with no rows.
    """
    if spark.catalog.getTable(name).tableType == "MANAGED":
        spark.sql(f"TRUNCATE TABLE {_quote(name)}")
    else:
        schema = spark.table(name).schema
        spark.createDataFrame([], schema).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_partitions(df: DataFrame, name: str, partition_col: str, values: Sequence) -> None:
    """Make the table's ``partition_col`` partitions listed in ``values`` hold exactly the rows of ``df``.

    Partitions with rows are rewritten in one dynamic overwrite; listed
    partitions for which ``df`` has no rows are emptied with a static overwrite,
    so keys no longer produced disappear. Other partitions stay untouched, and
    repeating the call leaves the same table.
    """
    spark = df.sparkSession
    table = spark.table(name)
    cols = table.columns
    present = {r[0] for r in df.select(partition_col).distinct().collect()}
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        if present:
            df.select(*cols).write.insertInto(name, overwrite=True)
        data_cols = [c for c in cols if c != partition_col]
        empty = spark.createDataFrame([], table.select(*data_cols).schema)
        view = f"_empty_{abs(hash(name))}"
        empty.createOrReplaceTempView(view)
        for v in values:
            if v in present:
                continue
            literal = f"DATE'{v}'" if hasattr(v, "isoformat") else repr(v)
            spark.sql(f"INSERT OVERWRITE TABLE {_quote(name)} PARTITION ({_quote(partition_col)} = {literal}) "
                      f"SELECT * FROM {view}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    spark.catalog.refreshTable(name)
