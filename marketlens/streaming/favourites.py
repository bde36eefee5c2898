"""Hourly level 2 favourite-add counts kept current as item events stream in.

Events are formatted and joined to the (static, broadcast when small) catalog
as they arrive, then counted per one-hour event-time window and category. A
48-hour watermark accepts rows up to two days late and lets the state of older
hours go. Each micro-batch emits the full current counts of the hours it
touched (update mode); they replace those keys in the result table, which is
rewritten only for the affected days. Replacing rather than adding makes a
replayed batch harmless, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans.favourites import FAV_ADD, enrich_events, format_events
from marketlens.session import checkpoint_dir, stream_start_conf

LATENESS = "48 hours"
KEY = ["action_date", "action_hour", "category"]
RESULT_COLUMNS = ["action_date", "action_hour", "category", "cnt", "first_ts"]


def hourly_counts_stream(events: DataFrame, catalog: DataFrame, catalog_rows: int | None = None,
                         lateness: str = LATENESS) -> DataFrame:
    """Streaming aggregate of favourite adds per hour window and level 2 category."""
    enriched = enrich_events(format_events(events), catalog, catalog_rows).where(F.col("action") == FAV_ADD)
    return (enriched.withWatermark("action_dt", lateness)
            .groupBy(F.window("action_dt", "1 hour"), F.col("lvl_2_cat").alias("category"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.min("timestamp").alias("first_ts")))


def _read_result(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def upsert_hourly(batch: DataFrame, path: str) -> None:
    """Replace the batch's keys in the result table at ``path``, rewriting only the days it touches."""
    spark = batch.sparkSession
    rows = batch.select(F.to_date(F.col("window.start")).alias("action_date"),
                        F.hour(F.col("window.start")).alias("action_hour"), "category", "cnt", "first_ts")
    checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    days = [r[0] for r in rows.select("action_date").distinct().collect()]
    if not days:
        return
    existing = _read_result(spark, path)
    merged = rows
    if existing is not None:
        kept = existing.where(F.col("action_date").isin(days)).select(*RESULT_COLUMNS).join(rows.select(*KEY), KEY, "left_anti")
        merged = kept.unionByName(rows)
    # Materialise before overwriting the partitions the merge read from.
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("action_date").parquet(path))


def stream_hourly_favourites(events: DataFrame, catalog: DataFrame, path: str, checkpoint: str,
                             catalog_rows: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    counts = hourly_counts_stream(events, catalog, catalog_rows)
    with stream_start_conf(events.sparkSession):
        return (counts.writeStream.outputMode("update").foreachBatch(lambda b, _id: upsert_hourly(b, path))
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_hourly_result(spark: SparkSession, path: str) -> DataFrame:
    existing = _read_result(spark, path)
    if existing is None:
        return spark.createDataFrame([], "action_date date, action_hour int, category bigint, cnt bigint, first_ts double")
    return existing.select(*RESULT_COLUMNS)
