"""Row filters and value repairs used to clean analysis tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.quantiles import exact_quantiles
from marketlens.session import checkpoint_dir


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def select_fields(df: DataFrame, fields: str | Sequence[str] | None, allowed: Sequence[str]) -> DataFrame:
    """Project the requested metrics (a comma-separated string or a list); all of ``allowed`` by default.

    An unknown name raises ``ValueError`` instead of reaching any SQL text.
    """
    if fields is None:
        wanted = list(allowed)
    elif isinstance(fields, str):
        wanted = [f.strip() for f in fields.split(",") if f.strip()]
    else:
        wanted = list(fields)
    unknown = [f for f in wanted if f not in allowed]
    if unknown or not wanted:
        raise ValueError(f"unknown or empty fields {unknown or wanted}; allowed: {list(allowed)}")
    return df.select(*wanted)


def normalize_columns(df: DataFrame, rename: Mapping[str, str] | None = None, drop: Sequence[str] = (),
                      lower: bool = False) -> DataFrame:
    """Optionally lower-case all names, then rename and drop columns."""
    out = df.toDF(*[c.lower() for c in df.columns]) if lower else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out.drop(*drop) if drop else out


def filter_range(df: DataFrame, column: str, lo=None, hi=None, closed: str = "neither") -> DataFrame:
    """Keep values inside a range (``closed``: neither, left, right, both); missing values drop."""
    c = F.col(column)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & ((c >= lo) if closed in ("left", "both") else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if closed in ("right", "both") else (c < hi))
    return df.where(cond)


def filter_value(df: DataFrame, column: str, value, negate: bool = False) -> DataFrame:
    """Keep rows equal to ``value``, or with ``negate`` all others; exclusion keeps NULLs."""
    eq = F.col(column).eqNullSafe(F.lit(value))
    return df.where(~eq if negate else eq)


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(columns))


def fill_constant(df: DataFrame, columns: Sequence[str], value=0) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in columns})


def rescale_outliers(c, threshold: float = 9, divisor: float = 9) -> Column:
    """Divide values at or above ``threshold`` by ``divisor`` (a slipped decimal point)."""
    c = _col(c)
    return F.when(c >= threshold, c / divisor).otherwise(c)


def cast_nullable_int(c) -> Column:
    """Round half to even and cast to a long, keeping NULL."""
    return F.bround(_col(c)).cast("long")


# A rule replaces values matching a condition (or NULL when the op is "null") with the column median.
Rule = tuple[str, str, float | None]


def _matches(c: Column, op: str, bound) -> Column:
    return {
        ">=": c >= F.lit(bound), ">": c > F.lit(bound), "<=": c <= F.lit(bound), "<": c < F.lit(bound),
        "null": c.isNull(),
    }[op]


def replace_with_medians(df: DataFrame, rules: Mapping[str, Sequence[tuple[str, float | None]]]) -> DataFrame:
    """Apply each column's ordered rules, replacing matching values with the column's current exact median.

    Each median is taken over the column as it stands before its rule, including
    the values about to be replaced. ``df`` is read once, to count the values of all
    columns. The rounds then work on these counts, and their medians, one number for
    each column and rule, become literals in the result.
    """
    checkpoint_dir(df.sparkSession)
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in rules])).alias("_kv"))
    counts = stacked.groupBy("_kv.column_name", "_kv.value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    out = df
    for i in range(max((len(r) for r in rules.values()), default=0)):
        active = {c: r[i] for c, r in rules.items() if len(r) > i}
        medians = exact_quantiles(counts.where(F.col("column_name").isin(*active)), "value", [0.5], "column_name", "n").collect()
        value = F.col("value")
        for row in medians:
            name, median = row["column_name"], F.lit(row["value"])
            out = out.withColumn(name, F.when(_matches(F.col(name), *active[name]), median).otherwise(F.col(name)))
            value = F.when((F.col("column_name") == name) & _matches(F.col("value"), *active[name]), median).otherwise(value)
        counts = counts.withColumn("value", value)
    return out


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs with each column's exact median."""
    return replace_with_medians(df, {c: [("null", None)] for c in columns})


def classify_floor(floor, total, first: str = "first", last: str = "last", other: str = "other") -> Column:
    """Floor type: ``first`` on floor 1 (even in a one-storey house), ``last`` on the top floor,
    ``other`` when the number of floors is known, else NULL."""
    floor, total = _col(floor), _col(total)
    return (F.when(floor == 1, F.lit(first))
            .when(floor == total, F.lit(last))
            .when(total.isNotNull() & floor.isNotNull(), F.lit(other)))


def bucket_ranges(c, ranges: Sequence[tuple[float, float, str]]) -> Column:
    """Label of the first inclusive range holding the value; NULL otherwise."""
    c = _col(c)
    out = None
    for lo, hi, label in ranges:
        cond = c.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
