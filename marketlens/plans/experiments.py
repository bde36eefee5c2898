"""A/B-test evaluation over experiment orders and daily visitors.

Orders are counted once per ``transactionId`` (a repeated row is a copy).
Cumulative series run over dates per group; the rank test and the lifts run
as aggregations over weighted samples, where a non-buying visitor is one unit
of weight on the value 0 rather than a row of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.profiling import count_duplicates, date_span
from marketlens.operators.quantiles import approx_quantiles, exact_quantiles
from marketlens.operators.running import global_row_number
from marketlens.operators.stats import lift_intervals, mann_whitney, relative_lift
from marketlens.operators.topk import top_k_per_group
from marketlens.session import checkpoint_dir, configure
from marketlens.tables import read_table

CONTROL = "A"
TREATMENT = "B"
MAX_ORDERS = 2
MAX_REVENUE = 28000
TESTS = ("conversion_raw", "order_value_raw", "conversion_clean", "order_value_clean")


def unique_orders(orders: DataFrame) -> DataFrame:
    return orders.dropDuplicates(["transactionId"])


def unique_visitors(visitors: DataFrame) -> DataFrame:
    return visitors.dropDuplicates(["date", "group"])


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Lower snake-case column names; all rows kept."""
    return orders.withColumnsRenamed({"transactionId": "transaction_id", "visitorId": "visitor_id"}).select(
        "transaction_id", "visitor_id", "date", "revenue", "group")


def group_sizes(orders: DataFrame) -> DataFrame:
    return orders.groupBy("group").agg(F.count_distinct("transactionId").alias("orders"),
                                       F.count_distinct("visitorId").alias("buyers"))


def group_overlap(orders: DataFrame) -> DataFrame:
    """Distinct (visitor, group) pairs minus distinct visitors: with two groups, visitors in both."""
    return orders.agg((F.count_distinct("visitorId", "group") - F.count_distinct("visitorId")).alias("users_in_both"))


def orders_per_user(orders: DataFrame, by_group: bool = True) -> DataFrame:
    grp = F.col("group") if by_group else F.lit(None).cast("string").alias("group")
    return orders.groupBy("visitorId", grp).agg(F.count_distinct("transactionId").alias("orders"))


def daily_group_totals(orders: DataFrame) -> DataFrame:
    return unique_orders(orders).groupBy("date", "group").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("long").alias("revenue"))


def abnormal_users(orders: DataFrame, max_orders: int = MAX_ORDERS, max_revenue: int = MAX_REVENUE) -> DataFrame:
    """Visitors with more than ``max_orders`` orders in one group, or any order above ``max_revenue``."""
    o = unique_orders(orders)
    many = (o.groupBy("visitorId", "group").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > max_orders).select("visitorId"))
    dear = o.where(F.col("revenue") > max_revenue).select("visitorId")
    return many.unionByName(dear).distinct()


def exclude_users(df: DataFrame, users: DataFrame, key: str = "visitorId") -> DataFrame:
    return df.join(users.select(key), key, "left_anti")


def exclude_abnormal_orders(orders: DataFrame, max_orders: int = MAX_ORDERS, max_revenue: int = MAX_REVENUE) -> DataFrame:
    return exclude_users(unique_orders(orders), abnormal_users(orders, max_orders, max_revenue)).select(
        "transactionId", "visitorId", "date", "revenue", "group")


def cumulative_series(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """Per (date, group) with orders: cumulative orders, buyers (counted once), revenue and visitors.

    Buyers use each visitor's first order date in the group, so a running sum of
    first-date counts is a running distinct count without a distinct window.
    """
    o = unique_orders(orders)
    daily = o.groupBy("group", "date").agg(F.count(F.lit(1)).alias("_orders"), F.sum("revenue").alias("_revenue"))
    first = (o.groupBy("group", "visitorId").agg(F.min("date").alias("date"))
             .groupBy("group", "date").agg(F.count(F.lit(1)).alias("_buyers")))
    visits = unique_visitors(visitors).select("group", "date", F.col("visitors").alias("_visitors"))
    zero = F.lit(0).cast("long")
    parts = [
        daily.select("group", "date", "_orders", "_revenue", zero.alias("_buyers"), zero.alias("_visitors"),
                     F.lit(True).alias("_has")),
        first.select("group", "date", zero.alias("_orders"), zero.alias("_revenue"), "_buyers", zero.alias("_visitors"),
                     F.lit(False).alias("_has")),
        visits.select("group", "date", zero.alias("_orders"), zero.alias("_revenue"), zero.alias("_buyers"), "_visitors",
                      F.lit(False).alias("_has")),
    ]
    per_day = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("group", "date").agg(
        *[F.sum(c).alias(c) for c in ("_orders", "_revenue", "_buyers", "_visitors")], F.max("_has").alias("_has"))
    # One row per (group, calendar day): the window holds days, not orders.
    w = Window.partitionBy("group").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_day.select("date", "group", "_has", *[F.sum(c).over(w).cast("long").alias(c[1:]) for c in
                                                    ("_orders", "_buyers", "_revenue", "_visitors")])
    cum = cum.where("_has")
    return cum.select("date", "group", "orders", "buyers", "revenue", "visitors",
                      F.try_divide(F.col("revenue").cast("double"), F.col("orders")).alias("avg_check"),
                      F.when(F.col("visitors") != 0, F.col("orders") / F.col("visitors")).alias("conversion"))


def cumulative_lift(series: DataFrame, control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """B / A - 1 of cumulative average check and conversion, per date with an A row."""
    a = series.where(F.col("group") == control).select("date", F.col("avg_check").alias("_ca"), F.col("conversion").alias("_va"))
    b = series.where(F.col("group") == treatment).select("date", F.col("avg_check").alias("_cb"), F.col("conversion").alias("_vb"))
    j = a.join(b, "date", "left")
    return j.select("date", (F.try_divide(F.col("_cb"), F.col("_ca")) - 1.0).alias("avg_check_lift"),
                    (F.try_divide(F.col("_vb"), F.col("_va")) - 1.0).alias("conversion_lift"))


def daily_experiment_table(orders: DataFrame, visitors: DataFrame, control: str = CONTROL,
                           treatment: str = TREATMENT) -> DataFrame:
    """Daily and cumulative orders, revenue and visitors of both groups on the control group's order dates."""
    o = unique_orders(orders)
    w = Window.partitionBy("group").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = (o.groupBy("group", "date").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("long").alias("revenue"))
             .withColumn("orders_cum", F.sum("orders").over(w)).withColumn("revenue_cum", F.sum("revenue").over(w)))
    visits = (unique_visitors(visitors).select("group", "date", "visitors")
              .withColumn("visitors_cum", F.sum("visitors").over(w)))

    def side(df: DataFrame, g: str, cols: dict[str, str]) -> DataFrame:
        return df.where(F.col("group") == g).select("date", *[F.col(k).alias(v) for k, v in cols.items()])

    sfx = {control: "a", treatment: "b"}
    out = side(daily, control, {"orders": "orders_per_date_a", "revenue": "revenue_per_date_a",
                                "orders_cum": "orders_cumulative_a", "revenue_cum": "revenue_cumulative_a"})
    out = out.join(side(daily, treatment, {"orders": "orders_per_date_b", "revenue": "revenue_per_date_b",
                                           "orders_cum": "orders_cumulative_b", "revenue_cum": "revenue_cumulative_b"}),
                   "date", "left")
    for g, s in sfx.items():
        out = out.join(side(visits, g, {"visitors": f"visitors_per_date_{s}", "visitors_cum": f"visitors_cumulative_{s}"}),
                       "date", "left")
    cols = ["orders_per_date_a", "revenue_per_date_a", "orders_per_date_b", "revenue_per_date_b",
            "orders_cumulative_a", "revenue_cumulative_a", "orders_cumulative_b", "revenue_cumulative_b",
            "visitors_per_date_a", "visitors_per_date_b", "visitors_cumulative_a", "visitors_cumulative_b"]
    return out.select("date", *[F.col(c).cast("long") for c in cols])


def conversion_sample(orders: DataFrame, visitors: DataFrame, abnormal: DataFrame | None = None,
                      control: str = CONTROL) -> DataFrame:
    """Weighted samples of orders per visitor: (variant, group, orders, weight).

    A group's visitor total covers the dates on which the control group has
    orders; the visitors who did not buy add that many zeros. The clean variant
    drops abnormal buyers' values and keeps the same number of zeros.
    """
    o = unique_orders(orders)
    per_buyer = o.groupBy("group", "visitorId").agg(F.count(F.lit(1)).alias("orders"))
    control_dates = o.where(F.col("group") == control).select("date").distinct()
    totals = (unique_visitors(visitors).join(control_dates, "date", "left_semi")
              .groupBy("group").agg(F.sum("visitors").alias("_v")))
    zeros = (per_buyer.groupBy("group").agg(F.count(F.lit(1)).alias("_buyers"))
             .join(totals, "group", "full")
             .select("group", F.lit(0).cast("long").alias("orders"),
                     (F.coalesce(F.col("_v"), F.lit(0)) - F.coalesce(F.col("_buyers"), F.lit(0))).cast("long").alias("weight"))
             .where(F.col("weight") > 0))
    abnormal = abnormal if abnormal is not None else abnormal_users(orders)

    def variant(name: str, buyers: DataFrame) -> DataFrame:
        values = buyers.groupBy("group", "orders").agg(F.count(F.lit(1)).alias("weight"))
        return values.unionByName(zeros).select(F.lit(name).alias("variant"), "group",
                                                F.col("orders").cast("long"), F.col("weight").cast("long"))

    return variant("raw", per_buyer).unionByName(variant("clean", exclude_users(per_buyer, abnormal)))


def ab_samples(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """All four test samples as (test, group, value, weight)."""
    abnormal = abnormal_users(orders)
    conv = conversion_sample(orders, visitors, abnormal).select(
        F.concat(F.lit("conversion_"), F.col("variant")).alias("test"), "group",
        F.col("orders").cast("double").alias("value"), F.col("weight").cast("double").alias("weight"))
    o = unique_orders(orders)

    def order_values(test: str, rows: DataFrame) -> DataFrame:
        return rows.groupBy("group", F.col("revenue").cast("double").alias("value")).agg(
            F.count(F.lit(1)).cast("double").alias("weight")).select(F.lit(test).alias("test"), "group", "value", "weight")

    return (conv.unionByName(order_values("order_value_raw", o))
            .unionByName(order_values("order_value_clean", exclude_users(o, abnormal))))


def ab_report(orders: DataFrame, visitors: DataFrame, control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """Four rows (conversion and order value, raw and clean) with the rank-test p-value and the lift."""
    # The reduced samples (one row per test, group and value) feed both the test
    # and the lift; materialise them once instead of re-deriving them twice.
    checkpoint_dir(orders.sparkSession)
    samples = ab_samples(orders, visitors).checkpoint(eager=True)
    tests = mann_whitney(samples, "test", "group", "value", "weight", control, treatment)
    lifts = relative_lift(samples, "test", "group", "value", "weight", control, treatment)
    names = samples.sparkSession.createDataFrame([(test,) for test in TESTS], "test string")
    return names.join(tests, "test", "left").join(lifts, "test", "left").select("test", "p_value", "lift")


def ab_lift_intervals(orders: DataFrame, visitors: DataFrame, control: str = CONTROL, treatment: str = TREATMENT) -> DataFrame:
    """The lift of each test of :func:`ab_report` with its 95 % bootstrap interval."""
    checkpoint_dir(orders.sparkSession)
    samples = ab_samples(orders, visitors).checkpoint(eager=True)
    names = samples.sparkSession.createDataFrame([(test,) for test in TESTS], "test string")
    return names.join(lift_intervals(samples, "test", "group", "value", "weight", control, treatment), "test", "left")


def percentile_samples(orders: DataFrame) -> DataFrame:
    o = unique_orders(orders)
    per_user = o.groupBy("visitorId").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("orders_per_user").alias("metric"), "value")
    revenue = o.select(F.lit("revenue").alias("metric"), F.col("revenue").cast("double").alias("value"))
    return per_user.unionByName(revenue)


def order_percentiles(orders: DataFrame, ps=(0.95, 0.99)) -> DataFrame:
    return exact_quantiles(percentile_samples(orders), "value", ps, group_col="metric").select("metric", "p", "value")


def approx_order_percentiles(orders: DataFrame, ps=(0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    return approx_quantiles(percentile_samples(orders), "value", ps, "metric", accuracy).select("metric", "p", "value")


def top_buyers(orders: DataFrame, n: int = 10) -> DataFrame:
    per_user = unique_orders(orders).groupBy("visitorId").agg(F.count(F.lit(1)).alias("orders"))
    return top_k_per_group(per_user, [], [F.col("orders").desc(), F.col("visitorId").asc()], n).select(
        "rank", "visitorId", "orders")


def largest_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    return top_k_per_group(unique_orders(orders), [], [F.col("revenue").desc(), F.col("transactionId").asc()], n).select(
        "rank", "transactionId", "visitorId", "date", "revenue", "group")


def experiment_duplicates(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    return (count_duplicates(orders).select(F.lit("ab_orders").alias("table_name"), "duplicates")
            .unionByName(count_duplicates(visitors).select(F.lit("ab_visitors").alias("table_name"), "duplicates")))


def experiment_date_span(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    return (date_span(orders, "date").select(F.lit("ab_orders").alias("table_name"), "first_date", "last_date")
            .unionByName(date_span(visitors, "date").select(F.lit("ab_visitors").alias("table_name"), "first_date", "last_date")))


def hypothesis_priorities(hypotheses: DataFrame) -> DataFrame:
    """ICE and RICE scores with ranks (score descending, missing scores last, then name).

    A zero or missing effort gives a NULL score rather than an infinity.
    """
    efforts = F.when(F.col("Efforts") != 0, F.col("Efforts").cast("double"))
    scored = hypotheses.select(
        "Hypothesis",
        (F.col("Impact") * F.col("Confidence") / efforts).alias("ice"),
        (F.col("Reach") * F.col("Impact") * F.col("Confidence") / efforts).alias("rice"))
    ranked = global_row_number(scored, [F.col("ice").desc_nulls_last(), F.col("Hypothesis").asc()], "ice_rank")
    ranked = global_row_number(ranked, [F.col("rice").desc_nulls_last(), F.col("Hypothesis").asc()], "rice_rank")
    return ranked.select("Hypothesis", "ice", "rice", F.col("ice_rank").cast("int"), F.col("rice_rank").cast("int"))


# ----------------------------------------------------------------------------- jobs over a data folder

def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "ab_orders")


def _visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ab_visitors")


def run_ab_orders_normalized(spark, data_dir):
    return normalize_orders(_orders(spark, data_dir))


def run_group_sizes(spark, data_dir):
    return group_sizes(_orders(spark, data_dir))


def run_group_overlap(spark, data_dir):
    return group_overlap(_orders(spark, data_dir))


def run_orders_per_user(spark, data_dir):
    return orders_per_user(_orders(spark, data_dir), by_group=True)


def run_daily_group_totals(spark, data_dir):
    return daily_group_totals(_orders(spark, data_dir))


def run_abnormal_users(spark, data_dir):
    return abnormal_users(_orders(spark, data_dir))


def run_exclude_abnormal_orders(spark, data_dir):
    return exclude_abnormal_orders(_orders(spark, data_dir))


def run_cumulative_series(spark, data_dir):
    return cumulative_series(_orders(spark, data_dir), _visitors(spark, data_dir))


def run_cumulative_lift(spark, data_dir):
    return cumulative_lift(cumulative_series(_orders(spark, data_dir), _visitors(spark, data_dir)))


def run_daily_experiment_table(spark, data_dir):
    return daily_experiment_table(_orders(spark, data_dir), _visitors(spark, data_dir))


def run_conversion_sample(spark, data_dir):
    return conversion_sample(_orders(spark, data_dir), _visitors(spark, data_dir))


def run_ab_report(spark, data_dir):
    return ab_report(_orders(spark, data_dir), _visitors(spark, data_dir))


def run_ab_lift_intervals(spark, data_dir):
    return ab_lift_intervals(_orders(spark, data_dir), _visitors(spark, data_dir))


def run_order_percentiles(spark, data_dir):
    return order_percentiles(_orders(spark, data_dir))


def run_approx_order_percentiles(spark, data_dir):
    return approx_order_percentiles(_orders(spark, data_dir))


def run_top_buyers(spark, data_dir):
    return top_buyers(_orders(spark, data_dir))


def run_largest_orders(spark, data_dir):
    return largest_orders(_orders(spark, data_dir))


def run_experiment_duplicates(spark, data_dir):
    return experiment_duplicates(_orders(spark, data_dir), _visitors(spark, data_dir))


def run_experiment_date_span(spark, data_dir):
    return experiment_date_span(_orders(spark, data_dir), _visitors(spark, data_dir))


def run_hypothesis_priorities(spark, data_dir):
    configure(spark)
    return hypothesis_priorities(read_table(spark, data_dir, "hypotheses"))


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

# Unique orders, abnormal users and the conversion samples, as SQL common table expressions.
_EXPERIMENT_CTES_SQL = """WITH o AS (SELECT DISTINCT * FROM ab_orders),
vis AS (SELECT DISTINCT * FROM ab_visitors),
ab AS (
  SELECT visitorId FROM (SELECT visitorId, "group", count(*) AS n FROM o GROUP BY 1, 2) WHERE n > 2
  UNION SELECT visitorId FROM o WHERE revenue > 28000
),
pb AS (SELECT "group", visitorId, count(*) AS orders FROM o GROUP BY 1, 2),
adates AS (SELECT DISTINCT date FROM o WHERE "group" = 'A'),
vg AS (SELECT v."group", sum(v.visitors) AS vt FROM vis v JOIN adates d ON v.date = d.date GROUP BY 1),
nb AS (SELECT "group", count(*) AS nb FROM pb GROUP BY 1),
zeros AS (
  SELECT nb."group", CAST(0 AS BIGINT) AS orders, CAST(coalesce(vg.vt, 0) - nb.nb AS BIGINT) AS weight
  FROM nb LEFT JOIN vg ON nb."group" = vg."group"
),
cs AS (
  SELECT 'raw' AS variant, "group", orders, CAST(count(*) AS BIGINT) AS weight FROM pb GROUP BY 2, 3
  UNION ALL SELECT 'raw', "group", orders, weight FROM zeros WHERE weight > 0
  UNION ALL SELECT 'clean', "group", orders, CAST(count(*) AS BIGINT) FROM pb
    WHERE visitorId NOT IN (SELECT visitorId FROM ab) GROUP BY 2, 3
  UNION ALL SELECT 'clean', "group", orders, weight FROM zeros WHERE weight > 0
),
cum AS (
  SELECT date, "group", has,
    sum(d_orders) OVER w AS orders, sum(d_buyers) OVER w AS buyers, sum(d_revenue) OVER w AS revenue,
    sum(d_visitors) OVER w AS visitors
  FROM (
    SELECT "group", date, sum(d_orders) AS d_orders, sum(d_revenue) AS d_revenue, sum(d_buyers) AS d_buyers,
      sum(d_visitors) AS d_visitors, bool_or(has) AS has
    FROM (
      SELECT "group", date, count(*) AS d_orders, sum(revenue) AS d_revenue, 0 AS d_buyers, 0 AS d_visitors, true AS has
      FROM o GROUP BY 1, 2
      UNION ALL SELECT "group", date, 0, 0, count(*), 0, false FROM (
        SELECT "group", visitorId, min(date) AS date FROM o GROUP BY 1, 2) GROUP BY 1, 2
      UNION ALL SELECT "group", date, 0, 0, 0, visitors, false FROM vis
    ) GROUP BY 1, 2
  )
  WINDOW w AS (PARTITION BY "group" ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
series AS (
  SELECT date, "group", CAST(orders AS BIGINT) AS orders, CAST(buyers AS BIGINT) AS buyers,
    CAST(revenue AS BIGINT) AS revenue, CAST(visitors AS BIGINT) AS visitors,
    revenue / orders AS avg_check, CASE WHEN visitors <> 0 THEN orders / visitors END AS conversion
  FROM cum WHERE has
)"""

AB_ORDERS_NORMALIZED_SQL = 'SELECT transactionId AS transaction_id, visitorId AS visitor_id, date, revenue, "group" FROM ab_orders'

GROUP_SIZES_SQL = 'SELECT "group", count(DISTINCT transactionId) AS orders, count(DISTINCT visitorId) AS buyers FROM ab_orders GROUP BY 1'

GROUP_OVERLAP_SQL = """SELECT (SELECT count(*) FROM (SELECT DISTINCT visitorId, "group" FROM ab_orders))
  - (SELECT count(DISTINCT visitorId) FROM ab_orders) AS users_in_both"""

ORDERS_PER_USER_SQL = 'SELECT visitorId, "group", count(DISTINCT transactionId) AS orders FROM ab_orders GROUP BY 1, 2'

DAILY_GROUP_TOTALS_SQL = f"""{_EXPERIMENT_CTES_SQL}
SELECT date, "group", count(*) AS orders, CAST(sum(revenue) AS BIGINT) AS revenue FROM o GROUP BY 1, 2"""

ABNORMAL_USERS_SQL = f"{_EXPERIMENT_CTES_SQL}\nSELECT visitorId FROM ab"

EXCLUDE_ABNORMAL_ORDERS_SQL = f"""{_EXPERIMENT_CTES_SQL}
SELECT transactionId, visitorId, date, revenue, "group" FROM o WHERE visitorId NOT IN (SELECT visitorId FROM ab)"""

CUMULATIVE_SERIES_SQL = f"{_EXPERIMENT_CTES_SQL}\nSELECT * FROM series"

CUMULATIVE_LIFT_SQL = f"""{_EXPERIMENT_CTES_SQL}
SELECT a.date, b.avg_check / nullif(a.avg_check, 0) - 1 AS avg_check_lift,
  b.conversion / nullif(a.conversion, 0) - 1 AS conversion_lift
FROM series a LEFT JOIN series b ON a.date = b.date AND b."group" = 'B' WHERE a."group" = 'A'"""

DAILY_EXPERIMENT_TABLE_SQL = f"""{_EXPERIMENT_CTES_SQL},
d AS (
  SELECT "group", date, count(*) AS orders, sum(revenue) AS revenue,
    sum(count(*)) OVER (PARTITION BY "group" ORDER BY date) AS orders_cum,
    sum(sum(revenue)) OVER (PARTITION BY "group" ORDER BY date) AS revenue_cum
  FROM o GROUP BY 1, 2
),
v AS (SELECT "group", date, visitors, sum(visitors) OVER (PARTITION BY "group" ORDER BY date) AS visitors_cum FROM vis)
SELECT a.date,
  CAST(a.orders AS BIGINT) AS orders_per_date_a, CAST(a.revenue AS BIGINT) AS revenue_per_date_a,
  CAST(b.orders AS BIGINT) AS orders_per_date_b, CAST(b.revenue AS BIGINT) AS revenue_per_date_b,
  CAST(a.orders_cum AS BIGINT) AS orders_cumulative_a, CAST(a.revenue_cum AS BIGINT) AS revenue_cumulative_a,
  CAST(b.orders_cum AS BIGINT) AS orders_cumulative_b, CAST(b.revenue_cum AS BIGINT) AS revenue_cumulative_b,
  CAST(va.visitors AS BIGINT) AS visitors_per_date_a, CAST(vb.visitors AS BIGINT) AS visitors_per_date_b,
  CAST(va.visitors_cum AS BIGINT) AS visitors_cumulative_a, CAST(vb.visitors_cum AS BIGINT) AS visitors_cumulative_b
FROM d a
LEFT JOIN d b ON b.date = a.date AND b."group" = 'B'
LEFT JOIN v va ON va.date = a.date AND va."group" = 'A'
LEFT JOIN v vb ON vb.date = a.date AND vb."group" = 'B'
WHERE a."group" = 'A'"""

CONVERSION_SAMPLE_SQL = f"{_EXPERIMENT_CTES_SQL}\nSELECT * FROM cs"

# erfc by the Chebyshev fit of Numerical Recipes (fractional error below 1.2e-7).
_ERFC_SQL = """(CASE WHEN {x} >= 0 THEN 1 ELSE -1 END) * (
  (1.0 / (1.0 + 0.5 * abs({x}))) * exp(-abs({x}) * abs({x}) - 1.26551223 + (1.0 / (1.0 + 0.5 * abs({x}))) * (1.00002368
  + (1.0 / (1.0 + 0.5 * abs({x}))) * (0.37409196 + (1.0 / (1.0 + 0.5 * abs({x}))) * (0.09678418
  + (1.0 / (1.0 + 0.5 * abs({x}))) * (-0.18628806 + (1.0 / (1.0 + 0.5 * abs({x}))) * (0.27886807
  + (1.0 / (1.0 + 0.5 * abs({x}))) * (-1.13520398 + (1.0 / (1.0 + 0.5 * abs({x}))) * (1.48851587
  + (1.0 / (1.0 + 0.5 * abs({x}))) * (-0.82215223 + (1.0 / (1.0 + 0.5 * abs({x}))) * 0.17087277)))))))))
) + (CASE WHEN {x} >= 0 THEN 0 ELSE 2 END)"""

AB_REPORT_SQL = f"""{_EXPERIMENT_CTES_SQL},
samples AS (
  SELECT 'conversion_' || variant AS test, "group", CAST(orders AS DOUBLE) AS value, CAST(weight AS DOUBLE) AS w FROM cs
  UNION ALL SELECT 'order_value_raw', "group", CAST(revenue AS DOUBLE), 1.0 FROM o
  UNION ALL SELECT 'order_value_clean', "group", CAST(revenue AS DOUBLE), 1.0 FROM o
    WHERE visitorId NOT IN (SELECT visitorId FROM ab)
),
pv AS (
  SELECT test, value, sum(CASE WHEN "group" = 'A' THEN w ELSE 0 END) AS a, sum(CASE WHEN "group" = 'B' THEN w ELSE 0 END) AS b
  FROM samples GROUP BY 1, 2
),
rk AS (SELECT *, a + b AS t, sum(a + b) OVER (PARTITION BY test ORDER BY value ROWS UNBOUNDED PRECEDING) - (a + b - 1) / 2 AS mid FROM pv),
st AS (SELECT test, sum(a) AS n1, sum(b) AS n2, sum(a * mid) AS r1, sum(t * t * t - t) AS ties FROM rk GROUP BY 1),
zt AS (
  SELECT test, n1, n2, r1 - n1 * (n1 + 1) / 2 AS u1,
    CASE WHEN n1 > 0 AND n2 > 0 THEN sqrt(n1 * n2 / 12 * (n1 + n2 + 1 - ties / ((n1 + n2) * (n1 + n2 - 1)))) END AS sigma
  FROM st
),
zz AS (SELECT test, (abs(u1 - n1 * n2 / 2) - 0.5) / nullif(sigma, 0) / sqrt(2) AS x FROM zt),
lift AS (
  SELECT test, (sum(CASE WHEN "group" = 'B' THEN w * value END) / sum(CASE WHEN "group" = 'B' THEN w END))
    / nullif(sum(CASE WHEN "group" = 'A' THEN w * value END) / sum(CASE WHEN "group" = 'A' THEN w END), 0) - 1 AS lift
  FROM samples GROUP BY 1
)
SELECT zz.test, least(1.0, {_ERFC_SQL.format(x='zz.x')}) AS p_value, lift.lift
FROM zz JOIN lift ON zz.test = lift.test"""

ORDER_PERCENTILES_SQL = f"""{_EXPERIMENT_CTES_SQL},
s AS (
  SELECT 'orders_per_user' AS metric, CAST(count(*) AS DOUBLE) AS value FROM o GROUP BY visitorId
  UNION ALL SELECT 'revenue', CAST(revenue AS DOUBLE) FROM o
)
SELECT metric, CAST(0.95 AS DOUBLE) AS p, quantile_cont(value, 0.95) AS value FROM s GROUP BY metric
UNION ALL SELECT metric, CAST(0.99 AS DOUBLE), quantile_cont(value, 0.99) FROM s GROUP BY metric"""

TOP_BUYERS_SQL = f"""{_EXPERIMENT_CTES_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, visitorId) AS INTEGER) AS rank, visitorId, count(*) AS orders
FROM o GROUP BY visitorId ORDER BY rank LIMIT 10"""

LARGEST_ORDERS_SQL = f"""{_EXPERIMENT_CTES_SQL}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, transactionId) AS INTEGER) AS rank,
  transactionId, visitorId, date, revenue, "group"
FROM o ORDER BY rank LIMIT 10"""

EXPERIMENT_DUPLICATES_SQL = """SELECT 'ab_orders' AS table_name, (SELECT count(*) FROM ab_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ab_orders)) AS duplicates
UNION ALL SELECT 'ab_visitors', (SELECT count(*) FROM ab_visitors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ab_visitors))"""

EXPERIMENT_DATE_SPAN_SQL = """SELECT 'ab_orders' AS table_name, min(date) AS first_date, max(date) AS last_date FROM ab_orders
UNION ALL SELECT 'ab_visitors', min(date), max(date) FROM ab_visitors"""

HYPOTHESIS_PRIORITIES_SQL = """WITH s AS (
  SELECT Hypothesis, Impact * Confidence / CAST(nullif(Efforts, 0) AS DOUBLE) AS ice,
    Reach * Impact * Confidence / CAST(nullif(Efforts, 0) AS DOUBLE) AS rice FROM hypotheses)
SELECT Hypothesis, ice, rice,
  CAST(row_number() OVER (ORDER BY ice DESC NULLS LAST, Hypothesis) AS INTEGER) AS ice_rank,
  CAST(row_number() OVER (ORDER BY rice DESC NULLS LAST, Hypothesis) AS INTEGER) AS rice_rank
FROM s"""
