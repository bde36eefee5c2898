"""Exact and approximate quantiles.

Exact quantiles use the linear interpolation of NumPy's default: the element at
position ``p * (n - 1)`` of the sorted sample, interpolated between neighbours.
Values are first reduced to (value, count) pairs. Counts of coarse value ranges
then say in which range each wanted position lies, and only the values of these
ranges are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

# Ranges of values that differ by at most a two-thousandth; every double has a logarithm between -800 and 800.
_RANGES_PER_E = 2000
_LARGEST_LOG = 800


def value_range(v: Column) -> Column:
    """The number of the range that holds a value; it never falls as values grow."""
    size = F.floor((F.least(F.ln(F.abs(v)), F.lit(float(_LARGEST_LOG))) + _LARGEST_LOG) * _RANGES_PER_E).cast("long") + 1
    return F.when(v == 0, F.lit(0).cast("long")).when(v > 0, size).otherwise(-size)


def exact_quantiles(df: DataFrame, value_col: str, ps: Sequence[float], group_col: str | None = None,
                    count_col: str | None = None) -> DataFrame:
    """Rows ``(group, p, value)``: exact quantiles of ``value_col`` per group.

    NULL and NaN values are left out. A group without values has no rows. With
    ``count_col`` a row stands for so many equal values. Without ``group_col`` the
    result has no group column. The input is read once.
    """
    g = group_col or "_group"
    base = df if group_col else df.withColumn(g, F.lit("all"))
    values = base.select(F.col(g), F.col(value_col).cast("double").alias("_v"), (F.col(count_col) if count_col else F.lit(1)).cast("long").alias("_c"))
    checkpoint_dir(df.sparkSession)
    counts = (values.where(F.col("_v").isNotNull() & ~F.isnan("_v")).groupBy(g, "_v").agg(F.sum("_c").alias("_c"))
              .withColumn("_range", value_range(F.col("_v"))).checkpoint())

    def places(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
        """``rows`` with the number of values before each, in their group."""
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.withColumn("_before", F.sum("_c").over(before) - F.col("_c"))

    inside = (F.col("_wanted") >= F.col("_before")) & (F.col("_wanted") < F.col("_before") + F.col("_c"))
    ranges = places(counts.groupBy(g, "_range").agg(F.sum("_c").alias("_c")), [g], "_range").withColumn("_n", F.sum("_c").over(Window.partitionBy(g)))
    position = F.col("p") * (F.col("_n") - 1)
    wanted = (ranges.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in ps]))).withColumn("_position", position)
              .withColumn("_wanted", F.explode(F.array_distinct(F.array(F.floor("_position"), F.ceil("_position"))))).where(inside)
              .select(g, "_range", "p", "_position", "_wanted", (F.col("_wanted") - F.col("_before")).alias("_place")))
    found = places(counts.join(wanted, [g, "_range"]), [g, "p", "_wanted"], "_v").withColumn("_wanted", F.col("_place")).where(inside)
    low, high = F.min("_v"), F.max("_v")
    out = found.groupBy(g, "p", "_position").agg((low + (F.col("_position") - F.floor("_position")) * (high - low)).alias("value")).select(g, "p", "value")
    return out if group_col else out.drop(g)


def approx_quantiles(df: DataFrame, value_col: str, ps: Sequence[float], group_col: str | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from Spark's bounded-error sketch: rank error at most ``n / accuracy``."""
    v = F.col(value_col).cast("double")
    vals = df.where(v.isNotNull() & ~F.isnan(v))
    keys = [group_col] if group_col else []
    agg = vals.groupBy(*keys).agg(F.percentile_approx(v, [float(p) for p in ps], accuracy).alias("_qs"))
    out = agg.select(*keys, F.posexplode("_qs").alias("_i", "value"))
    p_arr = F.array(*[F.lit(float(p)) for p in ps])
    return out.select(*keys, F.element_at(p_arr, F.col("_i") + 1).alias("p"), F.col("value"))
