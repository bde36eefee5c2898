"""Statistics as aggregations: rank test, lift, correlation and least squares.

Everything that grows with the data runs as Spark aggregations; only fixed-size
results (a handful of sums) reach the driver, for example to solve a 6 x 6
system of normal equations.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.running import running_sum

DRAWS = 10_000
# Distinct values of a sample are dealt to so many tasks, each of which draws its share.
BLOCKS = 16
COUNTS_AT_ONCE = 1_000_000


def erfc(z: Column) -> Column:
    """Complementary error function, evaluated in the JVM by the bundled commons-math."""
    return F.when(z.isNotNull(), F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"),
                                           z.cast("double")).cast("double"))


def mann_whitney(samples: DataFrame, test_col: str, group_col: str, value_col: str, weight_col: str | None = None,
                 control: str = "A", treatment: str = "B") -> DataFrame:
    """Two-sided Mann-Whitney U test per ``test_col``, normal approximation with tie and continuity corrections.

    ``samples`` holds (test, group, value[, weight]); a weight is how many sample
    elements carry that value. Values are reduced to per-value group weights and
    ranked with a distributed running sum, so a million-row sample costs one
    aggregation, not a sort in one task. Result columns: test, n1, n2, u1,
    sigma, z, p_value; p_value is NULL for an empty group or zero sigma.
    """
    w = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    g = F.col(group_col)
    per_value = (samples.where(F.col(value_col).isNotNull() & g.isin(control, treatment))
                 .groupBy(test_col, value_col)
                 .agg(F.sum(F.when(g == control, w).otherwise(0.0)).alias("_a"),
                      F.sum(F.when(g == treatment, w).otherwise(0.0)).alias("_b"))
                 .withColumn("_t", F.col("_a") + F.col("_b")))
    ranked = running_sum(per_value, [value_col], "_t", [test_col], "_cum")
    ranked = ranked.withColumn("_mid", F.col("_cum") - (F.col("_t") - 1.0) / 2.0)
    sums = ranked.groupBy(test_col).agg(
        F.sum("_a").alias("n1"), F.sum("_b").alias("n2"),
        F.sum(F.col("_a") * F.col("_mid")).alias("_r1"),
        F.sum(F.pow("_t", 3) - F.col("_t")).alias("_ties"))
    n = F.col("n1") + F.col("n2")
    u1 = F.col("_r1") - F.col("n1") * (F.col("n1") + 1.0) / 2.0
    var = F.col("n1") * F.col("n2") / 12.0 * (n + 1.0 - F.try_divide(F.col("_ties"), n * (n - 1.0)))
    out = (sums.withColumn("u1", u1)
           .withColumn("sigma", F.when((F.col("n1") > 0) & (F.col("n2") > 0), F.sqrt(var)))
           .withColumn("sigma", F.when(F.col("sigma") > 0, F.col("sigma")))
           .withColumn("z", (F.abs(F.col("u1") - F.col("n1") * F.col("n2") / 2.0) - 0.5) / F.col("sigma")))
    p = F.least(F.lit(1.0), erfc(F.col("z") / F.sqrt(F.lit(2.0))))
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), p)).select(
        test_col, "n1", "n2", "u1", "sigma", "z", "p_value")


def relative_lift(samples: DataFrame, test_col: str, group_col: str, value_col: str, weight_col: str | None = None,
                  control: str = "A", treatment: str = "B") -> DataFrame:
    """``mean(treatment) / mean(control) - 1`` per test, with weighted means; NULL on a zero divisor."""
    w = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    v = F.col(value_col).cast("double")
    g = F.col(group_col)
    sums = samples.where(v.isNotNull()).groupBy(test_col).agg(
        F.sum(F.when(g == control, w * v)).alias("_sa"), F.sum(F.when(g == control, w)).alias("_na"),
        F.sum(F.when(g == treatment, w * v)).alias("_sb"), F.sum(F.when(g == treatment, w)).alias("_nb"))
    mean_a = F.try_divide(F.col("_sa"), F.col("_na"))
    mean_b = F.try_divide(F.col("_sb"), F.col("_nb"))
    return sums.select(test_col, (F.try_divide(mean_b, mean_a) - 1.0).alias("lift"))


def lift_intervals(samples: DataFrame, test_col: str, group_col: str, value_col: str, weight_col: str, control: str = "A",
                   treatment: str = "B", level: float = 0.95, draws: int = DRAWS) -> DataFrame:
    """Lift per test with its bootstrap interval: (test, lift, lift_low, lift_high).

    Each of ``draws`` draws takes from both groups as many elements as they have,
    with replacement. How many of them fall on each block of values is drawn first,
    the same way in every task; then each task draws the values of its block. So a
    sample is never expanded or gathered, and a draw is exactly one of the whole.
    At 10,000 draws the bounds move by about 1 % of the interval's width from seed
    to seed. Draws whose control mean is 0 are left out. All three values are NULL
    for an empty group or a control mean of 0.
    """
    value, weight = F.col(value_col).cast("double"), F.col(weight_col).cast("long")
    values = (samples.where(value.isNotNull() & (weight > 0) & F.col(group_col).isin(control, treatment))
              .groupBy(F.col(test_col).alias("test"), F.col(group_col).alias("side"), value.alias("value")).agg(F.sum(weight).alias("weight"))
              .withColumn("block", F.pmod(F.xxhash64("value"), F.lit(BLOCKS)).cast("int")))
    sizes = values.groupBy("test", "side").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("block") == k, F.col("weight"))), F.lit(0)) for k in range(BLOCKS)]).alias("sizes"))

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("value")
        test, side, block, sizes = rows.iloc[0][["test", "side", "block", "sizes"]]
        seed, size = zlib.crc32(f"{test}/{side}".encode()), int(sum(sizes))
        taken = np.random.default_rng([seed, BLOCKS]).multinomial(size, np.array(sizes) / size, draws)[:, block]
        generator = np.random.default_rng([seed, block])
        shares = (rows["weight"] / rows["weight"].sum()).to_numpy()
        step = max(1, COUNTS_AT_ONCE // len(rows))
        sums = [generator.multinomial(taken[k:k + step], shares) @ rows["value"].to_numpy() for k in range(0, draws, step)]
        return pd.DataFrame({"test": test, "side": side, "draw": np.arange(draws), "part": np.concatenate(sums) / size})

    parts = values.join(sizes, ["test", "side"]).groupBy("test", "side", "block").applyInPandas(
        draw, "test string, side string, draw int, part double")
    mean_a, mean_b = (F.sum(F.when(F.col("side") == side, F.col("part"))) for side in (control, treatment))
    tail = (1 - level) / 2
    drawn = (parts.groupBy("test", "draw").agg((F.try_divide(mean_b, mean_a) - 1.0).alias("drawn"))
             .groupBy("test").agg(F.percentile("drawn", F.array(F.lit(tail), F.lit(1 - tail))).alias("bounds")))
    lifts = relative_lift(samples, test_col, group_col, value_col, weight_col, control, treatment).withColumnRenamed(test_col, "test")
    known = F.col("lift").isNotNull()
    return lifts.join(drawn, "test", "left").select(
        F.col("test").alias(test_col), "lift", F.when(known, F.get("bounds", F.lit(0))).alias("lift_low"),
        F.when(known, F.get("bounds", F.lit(1))).alias("lift_high"))


def pearson(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Rows (feature, correlation): Pearson correlation of ``target`` with each feature over complete pairs.

    Uses ``regr_*`` sums so that a constant column gives NULL instead of a
    division error; fewer than two complete pairs also give NULL.
    """
    y = F.col(target).cast("double")
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.regr_sxy(y, x).alias(f"{f}__sxy"), F.regr_sxx(y, x).alias(f"{f}__sxx"),
                 F.regr_syy(y, x).alias(f"{f}__syy"), F.regr_count(y, x).alias(f"{f}__n")]
    sums = df.agg(*aggs)
    cols = []
    for f in features:
        r = F.try_divide(F.col(f"{f}__sxy"), F.sqrt(F.col(f"{f}__sxx") * F.col(f"{f}__syy")))
        cols.append(F.struct(F.lit(f).alias("feature"),
                             F.when((F.col(f"{f}__n") >= 2) & (F.col(f"{f}__sxx") > 0) & (F.col(f"{f}__syy") > 0), r)
                             .alias("correlation")))
    return sums.select(F.explode(F.array(*cols)).alias("_r")).select("_r.feature", "_r.correlation")


def least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``target`` on ``features`` with an intercept.

    One aggregation pass collects the sufficient statistics X'X and X'y (a fixed
    (k+1)^2 numbers, whatever the row count); the small system is solved on the
    driver. A rank-deficient design gets the minimum-norm solution. Rows with a
    NULL in any used column are left out. Result rows: (term, coefficient).
    """
    spark: SparkSession = df.sparkSession
    names = ["intercept", *features]
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    complete = df.where(F.col(target).isNotNull() & ~F.isnan(target))
    for f in features:
        complete = complete.where(F.col(f).isNotNull() & ~F.isnan(f))
    y = F.col(target).cast("double")
    k = len(cols)
    aggs = [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(cols[i] * y).alias(f"xy_{i}") for i in range(k)]
    row = complete.agg(*aggs).first()
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    if row is None or row["xx_0_0"] is None:
        return spark.createDataFrame([(t, None) for t in names], schema)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(k)])
    # lstsq on the normal equations returns their minimum-norm solution, which
    # is also the minimum-norm least-squares fit when the design is rank-deficient.
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    return spark.createDataFrame([(t, float(c)) for t, c in zip(names, coef)], schema)
