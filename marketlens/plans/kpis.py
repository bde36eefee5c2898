"""Shop KPIs over the clickstream.

Only rows that upstream checks flagged neither duplicate nor corrupt count; a
missing flag fails the check. Revenue sums ``item_price`` of buy events,
visitors are distinct parties over all kept events, purchases are distinct
buying sessions, and the average order value is revenue per purchase rounded
half to even to one decimal (0.0 without purchases).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.cleaning import select_fields
from marketlens.session import configure, table_path
from marketlens.sources.tables import truncate_table, write_table
from marketlens.tables import CLICKSTREAM_SCHEMA, read_table

VIEW = "itemViewEvent"
CART = "addToCartEvent"
BUY = "itemBuyEvent"
KPI_FIELDS = ("revenue", "visitors", "purchases", "aov")
PURCHASE_FIELDS = ("revenue", "purchases", "aov")
LANDED_TABLE = "clickstream_landed"


def filter_valid_events(df: DataFrame, event_type: str | None = None) -> DataFrame:
    """Rows flagged neither duplicate nor corrupt (NULL flags fail), optionally of one event type."""
    out = df.where((F.col("detectedDuplicate") == F.lit(False)) & (F.col("detectedCorruption") == F.lit(False)))
    return out.where(F.col("eventType") == event_type) if event_type else out


def filter_time_range(df: DataFrame, start_ts: int | None = None, end_ts: int | None = None, column: str = "timestamp") -> DataFrame:
    """Optional bounds on epoch seconds, both inclusive."""
    out = df
    if start_ts is not None:
        out = out.where(F.col(column) >= F.lit(int(start_ts)))
    if end_ts is not None:
        out = out.where(F.col(column) <= F.lit(int(end_ts)))
    return out


def aov(revenue: Column, purchases: Column) -> Column:
    return F.when(purchases > 0, F.bround(revenue / purchases, 1)).otherwise(F.lit(0.0))


def kpi_aggregates(buy: Column) -> list[Column]:
    return [
        F.coalesce(F.sum(F.when(buy, F.col("item_price"))), F.lit(0)).cast("long").alias("revenue"),
        F.count_distinct("partyId").alias("visitors"),
        F.count_distinct(F.when(buy, F.col("sessionId"))).alias("purchases"),
    ]


def shop_kpis(events: DataFrame, start_ts: int | None = None, end_ts: int | None = None,
              fields: str | Sequence[str] | None = None) -> DataFrame:
    """One row of the requested KPIs over valid events in the inclusive time range."""
    kept = filter_time_range(filter_valid_events(events), start_ts, end_ts)
    row = kept.agg(*kpi_aggregates(F.col("eventType") == BUY))
    row = row.withColumn("aov", aov(F.col("revenue"), F.col("purchases")))
    return select_fields(row, fields, KPI_FIELDS)


def purchase_kpis(events: DataFrame, start_ts: int | None = None, end_ts: int | None = None,
                  fields: str | Sequence[str] | None = ("purchases", "aov")) -> DataFrame:
    """Purchases and average order value over valid buy events only (no visitors)."""
    kept = filter_time_range(filter_valid_events(events, BUY), start_ts, end_ts)
    row = kept.agg(F.coalesce(F.sum("item_price"), F.lit(0)).cast("long").alias("revenue"),
                   F.count_distinct("sessionId").alias("purchases"))
    row = row.withColumn("aov", aov(F.col("revenue"), F.col("purchases")))
    return select_fields(row, fields, PURCHASE_FIELDS)


def hourly_shop_kpis(events: DataFrame) -> DataFrame:
    """The four KPIs per UTC hour holding at least one valid row."""
    kept = filter_valid_events(events).withColumn("hour_start", F.date_trunc("hour", F.timestamp_seconds("timestamp")))
    out = kept.groupBy("hour_start").agg(*kpi_aggregates(F.col("eventType") == BUY))
    return out.withColumn("aov", aov(F.col("revenue"), F.col("purchases")))


def approx_daily_visitors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors per UTC day over valid events (HyperLogLog++, merged map-side)."""
    kept = filter_valid_events(events)
    return kept.groupBy(F.to_date(F.timestamp_seconds("timestamp")).alias("event_date")).agg(
        F.approx_count_distinct("partyId", rsd).alias("visitors_approx"))


def land_events(events: DataFrame, table: str = LANDED_TABLE, path: str | None = None) -> DataFrame:
    """Land clickstream rows as the table KPIs are computed from."""
    spark = events.sparkSession
    return write_table(events.select(*CLICKSTREAM_SCHEMA.fieldNames()), table, path or table_path(spark, table))


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Sessions per day, and how many of them viewed an item, then put one in the cart, then bought.

    A session counts on the UTC date of its first event; rows without a session
    id belong to none. A step counts at or after the first time of the step before
    it. Sessions are aggregated before they are joined, so a long one stays small.
    """
    valid = filter_valid_events(events).where(F.col("sessionId").isNotNull())
    first_view = F.min(F.when(F.col("eventType") == VIEW, F.col("timestamp")))
    last_buy = F.max(F.when(F.col("eventType") == BUY, F.col("timestamp")))
    sessions = valid.groupBy("sessionId").agg(
        F.min("timestamp").alias("started"), first_view.alias("viewed_at"), last_buy.alias("last_buy"))
    carts = valid.where(F.col("eventType") == CART).select("sessionId", "timestamp").distinct()
    carted = (carts.join(sessions.select("sessionId", "viewed_at"), "sessionId").where(F.col("timestamp") >= F.col("viewed_at"))
              .groupBy("sessionId").agg(F.min("timestamp").alias("carted_at")))
    return (sessions.join(carted, "sessionId", "left")
            .groupBy(F.to_date(F.timestamp_seconds("started")).alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("viewed_at").alias("viewed"), F.count("carted_at").alias("carted"),
                 F.count_if(F.col("last_buy") >= F.col("carted_at")).alias("bought")))


def visitor_retention(events: DataFrame) -> DataFrame:
    """Of the visitors who first came on each UTC day, how many came on each later day, and their share.

    Events are reduced to one row per visitor and day before anything is joined, so
    a busy visitor has as many rows as there are days.
    """
    days = filter_valid_events(events).select("partyId", F.to_date(F.timestamp_seconds("timestamp")).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("partyId"))
    came = (days.select(first.alias("first_date"), "day").groupBy("first_date", F.date_diff("day", "first_date").alias("days_after"))
            .agg(F.count(F.lit(1)).alias("visitors")))
    # One row per two days: day 0 has all visitors of a first date.
    everyone = F.max("visitors").over(Window.partitionBy("first_date"))
    return came.select("first_date", "days_after", "visitors", (F.col("visitors") / everyone).alias("share"))


def clear_kpi_table(spark: SparkSession, table: str = LANDED_TABLE) -> DataFrame:
    """Empty the landed events table in place; its schema and location stay."""
    return truncate_table(spark, table)


# ----------------------------------------------------------------------------- jobs over a data folder

RANGE_START = 1709424000
RANGE_END = 1709683199


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "clickstream", CLICKSTREAM_SCHEMA)


def run_shop_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_kpis(_clicks(spark, data_dir), RANGE_START, RANGE_END)


def run_purchase_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_kpis(_clicks(spark, data_dir), RANGE_START, RANGE_END)


def run_valid_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_events(_clicks(spark, data_dir))


def run_hourly_shop_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_shop_kpis(_clicks(spark, data_dir))


def run_approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_visitors(_clicks(spark, data_dir))


def run_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_funnel(_clicks(spark, data_dir))


def run_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_retention(_clicks(spark, data_dir))


def run_clear_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    land_events(_clicks(spark, data_dir))
    return clear_kpi_table(spark)


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

_VALID = "detectedDuplicate = false AND detectedCorruption = false"

SHOP_KPIS_SQL = f"""WITH v AS (
  SELECT * FROM clickstream WHERE {_VALID} AND timestamp >= 1709424000 AND timestamp <= 1709683199),
a AS (
  SELECT CAST(coalesce(sum(CASE WHEN eventType = 'itemBuyEvent' THEN item_price END), 0) AS BIGINT) AS revenue,
    count(DISTINCT partyId) AS visitors,
    count(DISTINCT CASE WHEN eventType = 'itemBuyEvent' THEN sessionId END) AS purchases FROM v)
SELECT revenue, visitors, purchases,
  CASE WHEN purchases > 0 THEN round_even(revenue / purchases, 1) ELSE 0.0 END AS aov FROM a"""

PURCHASE_KPIS_SQL = f"""WITH v AS (
  SELECT * FROM clickstream WHERE {_VALID} AND eventType = 'itemBuyEvent'
    AND timestamp >= 1709424000 AND timestamp <= 1709683199),
a AS (SELECT CAST(coalesce(sum(item_price), 0) AS BIGINT) AS revenue, count(DISTINCT sessionId) AS purchases FROM v)
SELECT purchases, CASE WHEN purchases > 0 THEN round_even(revenue / purchases, 1) ELSE 0.0 END AS aov FROM a"""

VALID_CLICK_EVENTS_SQL = f"SELECT * FROM clickstream WHERE {_VALID}"

HOURLY_SHOP_KPIS_SQL = f"""WITH v AS (
  SELECT *, date_trunc('hour', make_timestamp(timestamp * 1000000)) AS hour_start FROM clickstream WHERE {_VALID}),
a AS (
  SELECT hour_start, CAST(coalesce(sum(CASE WHEN eventType = 'itemBuyEvent' THEN item_price END), 0) AS BIGINT) AS revenue,
    count(DISTINCT partyId) AS visitors,
    count(DISTINCT CASE WHEN eventType = 'itemBuyEvent' THEN sessionId END) AS purchases FROM v GROUP BY hour_start)
SELECT hour_start, revenue, visitors, purchases,
  CASE WHEN purchases > 0 THEN round_even(revenue / purchases, 1) ELSE 0.0 END AS aov FROM a"""

PURCHASE_FUNNEL_SQL = f"""WITH v AS (SELECT * FROM clickstream WHERE {_VALID} AND sessionId IS NOT NULL),
a AS (SELECT sessionId, min(timestamp) AS started, min(timestamp) FILTER (eventType = 'itemViewEvent') AS viewed_at FROM v GROUP BY sessionId),
b AS (SELECT sessionId, min(v.timestamp) AS carted_at FROM v JOIN a USING (sessionId)
      WHERE eventType = 'addToCartEvent' AND v.timestamp >= viewed_at GROUP BY sessionId),
c AS (SELECT DISTINCT sessionId, true AS bought FROM v JOIN b USING (sessionId) WHERE eventType = 'itemBuyEvent' AND v.timestamp >= carted_at)
SELECT CAST(make_timestamp(started * 1000000) AS DATE) AS session_date, count(*) AS sessions, count(viewed_at) AS viewed,
  count(carted_at) AS carted, count(bought) AS bought
FROM a LEFT JOIN b USING (sessionId) LEFT JOIN c USING (sessionId) GROUP BY 1"""

VISITOR_RETENTION_SQL = f"""WITH v AS (SELECT DISTINCT partyId, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day FROM clickstream WHERE {_VALID}),
f AS (SELECT partyId, min(day) AS first_date FROM v GROUP BY partyId),
s AS (SELECT first_date, count(*) AS n FROM f GROUP BY first_date)
SELECT first_date, CAST(day - first_date AS INTEGER) AS days_after, count(*) AS visitors, count(*) / any_value(n) AS share
FROM v JOIN f USING (partyId) JOIN s USING (first_date) GROUP BY 1, 2"""

CLEAR_KPI_TABLE_SQL = "SELECT * FROM clickstream WHERE false"
