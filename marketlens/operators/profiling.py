"""Table profiling: types and gaps, summaries, duplicates, histograms and frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.quantiles import exact_quantiles
from marketlens.operators.running import global_row_number

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _missing(df: DataFrame, name: str):
    c = F.col(name)
    dt = df.schema[name].dataType
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to (column_name, value double), dropping NULL and NaN."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_kv")).select("_kv.column_name", "_kv.value")
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type name, row count, missing (NULL or NaN) count and present count, in one scan."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                              F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(names)])
    return counts.select(F.col("_rows").alias("row_count"), F.explode(rows).alias("_r")).select(
        "_r.column_name", "_r.data_type", "row_count", "_r.null_count",
        (F.col("row_count") - F.col("_r.null_count")).alias("non_null"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column, NULL and NaN left out."""
    vals = long_values(df, columns)
    moments = vals.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(vals, "value", [0.25, 0.5, 0.75], group_col="column_name")
    wide = qs.groupBy("column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("p75"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(wide, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max")


def describe_categorical(df: DataFrame, column: str) -> DataFrame:
    """count, distinct count, most frequent value (ties: smallest) and its frequency; NULL left out."""
    freq = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return freq.agg(
        F.sum("_n").cast("long").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.col(column), F.struct(-F.col("_n"), F.col(column))).alias("top"),
        F.max("_n").alias("freq"))


def count_duplicates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows minus distinct rows over ``columns`` (NULL equals NULL, NaN equals NaN)."""
    cols = list(columns) if columns else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max per column; the last bin includes the maximum.

    A constant column spans value - 0.5 to value + 0.5. Empty bins are kept.
    Result rows: (column_name, bin, lo, hi, count).
    """
    vals = long_values(df, columns)
    ranges = (vals.groupBy("column_name").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
              .withColumn("_lo", F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")))
              .withColumn("_hi", F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")))
              .select("column_name", "_lo", "_hi"))
    # One row per column: a proven bound for broadcast.
    binned = vals.join(F.broadcast(ranges), "column_name").select(
        "column_name",
        F.least(F.floor((F.col("value") - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))),
                F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin",
        (F.col("_lo") + F.col("bin") * width).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Frequency of each non-NULL value."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_col))


def mean_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean of ``value`` per non-NULL ``key``, with the number of values averaged."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias(f"mean_{value}"),
                                                              F.count(value).alias("n"))


def cardinality(df: DataFrame, column: str) -> DataFrame:
    """Distinct values as given and after lower-casing; NULL counts as one value when present."""
    c = F.col(column)
    has_null = F.max(c.isNull().cast("int"))
    return df.agg((F.count_distinct(c) + has_null).cast("long").alias("distinct_names"),
                  (F.count_distinct(F.lower(c)) + has_null).cast("long").alias("distinct_lower"))


def date_span(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.min(column).alias("first_date"), F.max(column).alias("last_date"))


def nulls_by_group(df: DataFrame, key: str, column: str) -> DataFrame:
    """Per key: rows where ``column`` is missing, and all rows."""
    return df.groupBy(key).agg(F.count_if(_missing(df, column)).alias("missing"),
                               F.count(F.lit(1)).alias("listings"))


def sorted_distinct(df: DataFrame, column: str) -> DataFrame:
    """Distinct values numbered ``pos`` from 1 ascending, with one NULL row last if any value is missing.

    Numbering uses a distributed running count, not a window over the whole column.
    """
    c = F.col(column)
    dt = df.schema[column].dataType
    v = F.nanvl(c, F.lit(None).cast(dt)) if isinstance(dt, (T.FloatType, T.DoubleType)) else c
    vals = df.select(v.alias("value")).distinct()
    present = vals.where(F.col("value").isNotNull())
    numbered = global_row_number(present, ["value"], "pos")
    null_row = vals.agg((F.count("value") + 1).alias("pos"), F.max(F.col("value").isNull().cast("int")).alias("_has"))
    null_row = null_row.where(F.col("_has") == 1).select("pos", F.lit(None).cast(vals.schema["value"].dataType).alias("value"))
    return numbered.select("pos", "value").unionByName(null_row)
