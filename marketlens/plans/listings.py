"""Property listings: cleaning in a fixed order, features, profiling and price analysis.

Cleaning keeps listings that have a locality, treats NaN as missing, unifies
locality spellings, repairs ceiling heights with a slipped decimal point and
replaces out-of-range values and gaps with exact medians in a fixed order
(each median is taken over the column as it stands at that step). Features add
calendar parts of the publication date, price per square metre, floor type and
the rounded distance to the centre in kilometres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.text import normalize_names
from marketlens.functions.time import calendar_features, nan_to_null, parse_iso_timestamp
from marketlens.operators.cleaning import (bucket_ranges, cast_nullable_int, classify_floor, fill_constant,
                                           replace_with_medians, rescale_outliers)
from marketlens.operators.profiling import (cardinality, count_duplicates, describe_categorical, describe_numeric,
                                            histogram, nulls_by_group, numeric_columns, profile_table, sorted_distinct,
                                            value_counts)
from marketlens.operators.stats import least_squares, pearson
from marketlens.operators.topk import top_k_per_group
from marketlens.session import checkpoint_dir, configure
from marketlens.sources.files import read_delimited
from marketlens.tables import read_table

# Locality spelling fixes, applied in this order: the letter yo becomes ye, then
# one settlement-type synonym is replaced by the other.
LOCALITY_REPLACEMENTS = [
    ("ё", "е"),
    ("городской поселок", "поселок городского типа"),
]

# Ordered median replacement rules per column (see replace_with_medians).
OUTLIER_RULES = {
    "ceiling_height": [("<=", 2.2), (">", 4.5), ("null", None)],
    "living_area": [(">=", 150.0), ("<", 15.0), ("null", None)],
    "kitchen_area": [(">=", 50.0), ("null", None)],
    "last_price": [(">=", 50_000_000.0), ("<", 1_000_000.0)],
}
CEILING_SLIP_THRESHOLD = 9
CEILING_SLIP_DIVISOR = 9

# Exposure time labels, inclusive day ranges.
EXPOSURE_BUCKETS = [(231, 730, "long"), (731, 1095, "very long"), (1096, 1580, "longest")]

COUNT_COLUMNS = ["balcony", "parks_around3000", "ponds_around3000"]
INTEGER_COLUMNS = ["floors_total", "balcony", "parks_around3000", "ponds_around3000", "days_exposition"]
PRICE_FACTORS = ["rooms", "floor_type", "weekday", "month", "year", "centre_km"]
CORRELATION_FEATURES = ["total_area", "living_area", "kitchen_area", "rooms"]
REGRESSION_FEATURES = ["total_area", "living_area", "kitchen_area", "rooms", "centre_km"]

PREPARED_COLUMNS = ["listing_id", "locality_name", "balcony", "parks_around3000", "ponds_around3000", "floors_total",
                    "days_exposition", "ceiling_height", "living_area", "kitchen_area", "last_price",
                    "first_day_exposition", "weekday", "month", "year", "price_per_m2", "floor_type", "centre_km"]


def _float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def nan_as_null(df: DataFrame) -> DataFrame:
    return df.withColumns({c: nan_to_null(c) for c in _float_columns(df)})


def normalize_localities(df: DataFrame) -> DataFrame:
    return df.withColumn("locality_name", normalize_names("locality_name", LOCALITY_REPLACEMENTS))


def clean_outliers(raw: DataFrame) -> DataFrame:
    """Listings with a locality, NaN as NULL, slipped ceilings repaired and outliers set to medians."""
    base = nan_as_null(raw).where(F.col("locality_name").isNotNull())
    base = base.withColumn("ceiling_height",
                           rescale_outliers("ceiling_height", CEILING_SLIP_THRESHOLD, CEILING_SLIP_DIVISOR))
    cleaned = replace_with_medians(base, OUTLIER_RULES)
    # The cleaned table feeds several features and reports; cut its lineage once.
    checkpoint_dir(raw.sparkSession)
    return cleaned.checkpoint(eager=True)


def add_features(df: DataFrame) -> DataFrame:
    """Publication date parts, price per square metre, floor type and distance to the centre in km."""
    ts = parse_iso_timestamp("first_day_exposition")
    out = df.withColumn("first_day_exposition", ts).withColumns(calendar_features("first_day_exposition"))
    return out.withColumns({
        "price_per_m2": F.try_divide(F.col("last_price"), F.col("total_area")),
        "floor_type": classify_floor("floor", "floors_total"),
        "centre_km": F.bround(F.col("cityCenters_nearest") / 1000.0, 0),
    })


def prepare_listings(raw: DataFrame) -> DataFrame:
    """The full cleaning and feature chain; all columns kept, counts and integers typed."""
    cleaned = normalize_localities(clean_outliers(raw))
    featured = add_features(cleaned)
    featured = fill_constant(featured, COUNT_COLUMNS, 0)
    return featured.withColumns({c: cast_nullable_int(c) for c in INTEGER_COLUMNS})


def listing_features(prepared: DataFrame) -> DataFrame:
    return prepared.select("listing_id", "first_day_exposition", "weekday", "month", "year", "price_per_m2",
                           "floor_type", "centre_km")


def exposure_buckets(prepared: DataFrame) -> DataFrame:
    return prepared.select("listing_id", "days_exposition",
                           bucket_ranges("days_exposition", EXPOSURE_BUCKETS).alias("bucket"))


def price_by_factor(prepared: DataFrame, factors=PRICE_FACTORS) -> DataFrame:
    """Mean price per value of each factor, in one pass over the rows (factors stacked as key/value)."""
    def as_text(c: str):
        col = F.col(c)
        if c == "centre_km":
            return col.cast("long").cast("string")
        return col.cast("string")

    stacked = prepared.select("last_price", F.explode(F.array(*[
        F.struct(F.lit(c).alias("factor"), as_text(c).alias("key_value")) for c in factors])).alias("_f"))
    return (stacked.where(F.col("_f.key_value").isNotNull())
            .groupBy(F.col("_f.factor").alias("factor"), F.col("_f.key_value").alias("key_value"))
            .agg(F.avg("last_price").alias("mean_price"), F.count("last_price").alias("n")))


def price_per_km_by_locality(prepared: DataFrame) -> DataFrame:
    """Mean of row-level price per km, without listings at 0 km."""
    rows = prepared.where(F.col("centre_km") != 0).select(
        "locality_name", F.try_divide(F.col("last_price"), F.col("centre_km")).alias("_ppk"))
    out = rows.groupBy("locality_name").agg(F.avg("_ppk").alias("mean_price_per_km"), F.count("_ppk").alias("n"))
    return out.where(F.col("n") > 0)


def top_localities(prepared: DataFrame, n: int = 10) -> DataFrame:
    per = prepared.groupBy("locality_name").agg(F.count("price_per_m2").alias("listings"),
                                                F.avg("price_per_m2").alias("mean_price_per_m2"))
    return top_k_per_group(per, [], [F.col("listings").desc(), F.col("locality_name").asc()], n).select(
        "rank", "locality_name", "listings", "mean_price_per_m2")


def cheapest_and_dearest(prepared: DataFrame, n: int = 10) -> DataFrame:
    priced = prepared.where(F.col("last_price").isNotNull()).select("listing_id", "last_price", "locality_name")
    head = top_k_per_group(priced, [], [F.col("last_price").asc(), F.col("listing_id").asc()], n, "pos")
    tail = top_k_per_group(priced, [], [F.col("last_price").desc(), F.col("listing_id").asc()], n, "pos")
    cols = ["pos", "listing_id", "last_price", "locality_name"]
    return (head.select(F.lit("head").alias("end"), *cols)
            .unionByName(tail.select(F.lit("tail").alias("end"), *cols)))


def missing_by_year(prepared: DataFrame) -> DataFrame:
    return nulls_by_group(prepared, "year", "days_exposition")


def listing_filters(raw: DataFrame) -> DataFrame:
    """Preview flags: ceiling strictly inside (2.2, 4.5), and 'not the first floor' keeping a missing floor."""
    ceiling = nan_to_null("ceiling_height")
    return raw.select("listing_id",
                      F.coalesce((ceiling > 2.2) & (ceiling < 4.5), F.lit(False)).alias("in_range"),
                      (~F.col("floor").eqNullSafe(F.lit(1))).alias("kept_not_first"))


def listing_duplicates(raw: DataFrame) -> DataFrame:
    return count_duplicates(raw, [c for c in raw.columns if c != "listing_id"])


EXPORT_TEXT_COLUMNS = ["first_day_exposition", "locality_name"]
EXPORT_COLUMNS = ["listing_id", "last_price", "total_area", "ceiling_height", "floor", "floors_total", "locality_name",
                  "first_day_exposition", "is_apartment", "rooms"]


def read_listings_export(spark: SparkSession, paths) -> DataFrame:
    """Read a tab-separated listings export by header name, inferring types; the date and name stay text.

    ``paths`` may name fallbacks, tried in order. Whole numbers are widened to
    64-bit integers.
    """
    df = read_delimited(spark, paths, sep="\t", text_columns=EXPORT_TEXT_COLUMNS)
    return df.withColumns({f.name: F.col(f.name).cast("long") for f in df.schema.fields
                           if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))})


# ----------------------------------------------------------------------------- jobs over a data folder

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "listings")


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_listings(_raw(spark, data_dir))


def run_prepare_listings(spark, data_dir):
    return _prepared(spark, data_dir).select(*PREPARED_COLUMNS)


def run_listing_outlier_cleaning(spark, data_dir):
    return clean_outliers(_raw(spark, data_dir)).select("listing_id", "ceiling_height", "living_area",
                                                         "kitchen_area", "last_price")


def run_listing_features(spark, data_dir):
    return listing_features(_prepared(spark, data_dir))


def run_exposure_buckets(spark, data_dir):
    return exposure_buckets(_prepared(spark, data_dir))


def run_price_by_factor(spark, data_dir):
    return price_by_factor(_prepared(spark, data_dir))


def run_price_correlations(spark, data_dir):
    return pearson(_prepared(spark, data_dir), "last_price", CORRELATION_FEATURES)


def run_price_per_km_by_locality(spark, data_dir):
    return price_per_km_by_locality(_prepared(spark, data_dir))


def run_top_localities(spark, data_dir):
    return top_localities(_prepared(spark, data_dir))


def run_price_regression(spark, data_dir):
    return least_squares(_prepared(spark, data_dir), "last_price", REGRESSION_FEATURES)


def run_cheapest_and_dearest(spark, data_dir):
    return cheapest_and_dearest(_prepared(spark, data_dir))


def run_listing_profile(spark, data_dir):
    return profile_table(_raw(spark, data_dir))


def run_numeric_summary(spark, data_dir):
    raw = _raw(spark, data_dir)
    return describe_numeric(raw, numeric_columns(raw, exclude=["listing_id"]))


def run_categorical_summary(spark, data_dir):
    return describe_categorical(_raw(spark, data_dir), "locality_name")


def run_locality_cardinality(spark, data_dir):
    return cardinality(normalize_localities(_raw(spark, data_dir)), "locality_name")


def run_locality_counts(spark, data_dir):
    return value_counts(_prepared(spark, data_dir), "locality_name", "listings")


def run_missing_by_year(spark, data_dir):
    return missing_by_year(_prepared(spark, data_dir))


def run_listing_histograms(spark, data_dir):
    raw = _raw(spark, data_dir)
    return histogram(raw, numeric_columns(raw, exclude=["listing_id"]), 10)


def run_listing_duplicates(spark, data_dir):
    return listing_duplicates(_raw(spark, data_dir))


def run_distinct_values(spark, data_dir):
    return sorted_distinct(_raw(spark, data_dir), "ceiling_height").select(F.col("pos").cast("int"), "value")


def run_listing_filters(spark, data_dir):
    return listing_filters(_raw(spark, data_dir))


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

# Numeric and other columns of the raw listings, with their Spark type names.
LISTING_COLUMNS = [
    ("listing_id", "bigint"), ("airports_nearest", "double"), ("balcony", "double"), ("ceiling_height", "double"),
    ("cityCenters_nearest", "double"), ("days_exposition", "double"), ("first_day_exposition", "string"),
    ("floor", "bigint"), ("floors_total", "double"), ("is_apartment", "boolean"), ("kitchen_area", "double"),
    ("last_price", "double"), ("living_area", "double"), ("locality_name", "string"), ("open_plan", "boolean"),
    ("parks_around3000", "double"), ("parks_nearest", "double"), ("ponds_around3000", "double"),
    ("ponds_nearest", "double"), ("rooms", "bigint"), ("studio", "boolean"), ("total_area", "double"),
    ("total_images", "bigint"),
]
_NUMERIC = [c for c, t in LISTING_COLUMNS if t in ("bigint", "double") and c != "listing_id"]
_DOUBLES = [c for c, t in LISTING_COLUMNS if t == "double"]


def _nan_free_select() -> str:
    cols = []
    for c, t in LISTING_COLUMNS:
        cols.append(f'CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END AS "{c}"' if t == "double" else f'"{c}"')
    return ", ".join(cols)


def _replace(cols: dict[str, str]) -> str:
    """Select every column, replacing the named ones with expressions."""
    out = []
    for c, _ in LISTING_COLUMNS:
        out.append(f'{cols[c]} AS "{c}"' if c in cols else f'"{c}"')
    return ", ".join(out)


_LOCALITY = "replace(replace(locality_name, 'ё', 'е'), 'городской поселок', 'поселок городского типа')"

CLEANING_CTES_SQL = f"""WITH b0 AS (SELECT {_nan_free_select()} FROM listings WHERE locality_name IS NOT NULL),
b1 AS (SELECT {_replace({'ceiling_height': 'CASE WHEN ceiling_height >= 9 THEN ceiling_height / 9 ELSE ceiling_height END'})} FROM b0),
m1 AS (SELECT median(ceiling_height) AS ch, median(living_area) AS la, median(kitchen_area) AS ka, median(last_price) AS lp FROM b1),
b2 AS (SELECT {_replace({
    'ceiling_height': 'CASE WHEN ceiling_height <= 2.2 THEN (SELECT ch FROM m1) ELSE ceiling_height END',
    'living_area': 'CASE WHEN living_area >= 150 THEN (SELECT la FROM m1) ELSE living_area END',
    'kitchen_area': 'CASE WHEN kitchen_area >= 50 THEN (SELECT ka FROM m1) ELSE kitchen_area END',
    'last_price': 'CASE WHEN last_price >= 50000000 THEN (SELECT lp FROM m1) ELSE last_price END'})} FROM b1),
m2 AS (SELECT median(ceiling_height) AS ch, median(living_area) AS la, median(kitchen_area) AS ka, median(last_price) AS lp FROM b2),
b3 AS (SELECT {_replace({
    'ceiling_height': 'CASE WHEN ceiling_height > 4.5 THEN (SELECT ch FROM m2) ELSE ceiling_height END',
    'living_area': 'CASE WHEN living_area < 15 THEN (SELECT la FROM m2) ELSE living_area END',
    'kitchen_area': 'coalesce(kitchen_area, (SELECT ka FROM m2))',
    'last_price': 'CASE WHEN last_price < 1000000 THEN (SELECT lp FROM m2) ELSE last_price END'})} FROM b2),
m3 AS (SELECT median(ceiling_height) AS ch, median(living_area) AS la FROM b3),
cleaned AS (SELECT {_replace({
    'ceiling_height': 'coalesce(ceiling_height, (SELECT ch FROM m3))',
    'living_area': 'coalesce(living_area, (SELECT la FROM m3))'})} FROM b3),
prep AS (
  SELECT listing_id, {_LOCALITY} AS locality_name,
    CAST(round_even(coalesce(balcony, 0), 0) AS BIGINT) AS balcony,
    CAST(round_even(coalesce(parks_around3000, 0), 0) AS BIGINT) AS parks_around3000,
    CAST(round_even(coalesce(ponds_around3000, 0), 0) AS BIGINT) AS ponds_around3000,
    CAST(round_even(floors_total, 0) AS BIGINT) AS floors_total,
    CAST(round_even(days_exposition, 0) AS BIGINT) AS days_exposition,
    ceiling_height, living_area, kitchen_area, last_price,
    strptime(first_day_exposition, '%Y-%m-%dT%H:%M:%S') AS first_day_exposition,
    CAST(isodow(strptime(first_day_exposition, '%Y-%m-%dT%H:%M:%S')) - 1 AS INTEGER) AS weekday,
    CAST(month(strptime(first_day_exposition, '%Y-%m-%dT%H:%M:%S')) AS INTEGER) AS month,
    CAST(year(strptime(first_day_exposition, '%Y-%m-%dT%H:%M:%S')) AS INTEGER) AS year,
    last_price / nullif(total_area, 0) AS price_per_m2,
    CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last' WHEN floors_total IS NOT NULL THEN 'other' END AS floor_type,
    round_even(cityCenters_nearest / 1000, 0) AS centre_km,
    rooms, total_area
  FROM cleaned
)"""

PREPARE_LISTINGS_SQL = f"{CLEANING_CTES_SQL}\nSELECT {', '.join(PREPARED_COLUMNS)} FROM prep"

LISTING_OUTLIER_CLEANING_SQL = f"{CLEANING_CTES_SQL}\nSELECT listing_id, ceiling_height, living_area, kitchen_area, last_price FROM cleaned"

LISTING_FEATURES_SQL = f"""{CLEANING_CTES_SQL}
SELECT listing_id, first_day_exposition, weekday, month, year, price_per_m2, floor_type, centre_km FROM prep"""

EXPOSURE_BUCKETS_SQL = f"""{CLEANING_CTES_SQL}
SELECT listing_id, days_exposition, CASE WHEN days_exposition BETWEEN 231 AND 730 THEN 'long'
  WHEN days_exposition BETWEEN 731 AND 1095 THEN 'very long' WHEN days_exposition BETWEEN 1096 AND 1580 THEN 'longest' END AS bucket
FROM prep"""

PRICE_BY_FACTOR_SQL = f"""{CLEANING_CTES_SQL},
f AS (
  SELECT 'rooms' AS factor, CAST(rooms AS VARCHAR) AS key_value, last_price FROM prep
  UNION ALL SELECT 'floor_type', floor_type, last_price FROM prep
  UNION ALL SELECT 'weekday', CAST(weekday AS VARCHAR), last_price FROM prep
  UNION ALL SELECT 'month', CAST(month AS VARCHAR), last_price FROM prep
  UNION ALL SELECT 'year', CAST(year AS VARCHAR), last_price FROM prep
  UNION ALL SELECT 'centre_km', CAST(CAST(centre_km AS BIGINT) AS VARCHAR), last_price FROM prep
)
SELECT factor, key_value, avg(last_price) AS mean_price, count(last_price) AS n FROM f WHERE key_value IS NOT NULL GROUP BY 1, 2"""

PRICE_CORRELATIONS_SQL = f"""{CLEANING_CTES_SQL}
SELECT 'total_area' AS feature, CASE WHEN regr_count(last_price, total_area) >= 2 AND regr_sxx(last_price, total_area) > 0 AND regr_syy(last_price, total_area) > 0
  THEN regr_sxy(last_price, total_area) / sqrt(regr_sxx(last_price, total_area) * regr_syy(last_price, total_area)) END AS correlation FROM prep
UNION ALL SELECT 'living_area', CASE WHEN regr_count(last_price, living_area) >= 2 AND regr_sxx(last_price, living_area) > 0 AND regr_syy(last_price, living_area) > 0
  THEN regr_sxy(last_price, living_area) / sqrt(regr_sxx(last_price, living_area) * regr_syy(last_price, living_area)) END FROM prep
UNION ALL SELECT 'kitchen_area', CASE WHEN regr_count(last_price, kitchen_area) >= 2 AND regr_sxx(last_price, kitchen_area) > 0 AND regr_syy(last_price, kitchen_area) > 0
  THEN regr_sxy(last_price, kitchen_area) / sqrt(regr_sxx(last_price, kitchen_area) * regr_syy(last_price, kitchen_area)) END FROM prep
UNION ALL SELECT 'rooms', CASE WHEN regr_count(last_price, rooms) >= 2 AND regr_sxx(last_price, rooms) > 0 AND regr_syy(last_price, rooms) > 0
  THEN regr_sxy(last_price, rooms) / sqrt(regr_sxx(last_price, rooms) * regr_syy(last_price, rooms)) END FROM prep"""

PRICE_PER_KM_BY_LOCALITY_SQL = f"""{CLEANING_CTES_SQL}
SELECT locality_name, avg(last_price / centre_km) AS mean_price_per_km, count(last_price / centre_km) AS n
FROM prep WHERE centre_km <> 0 GROUP BY 1 HAVING count(last_price / centre_km) > 0"""

TOP_LOCALITIES_SQL = f"""{CLEANING_CTES_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(price_per_m2) DESC, locality_name) AS INTEGER) AS rank, locality_name,
  count(price_per_m2) AS listings, avg(price_per_m2) AS mean_price_per_m2
FROM prep GROUP BY locality_name ORDER BY rank LIMIT 10"""

CHEAPEST_AND_DEAREST_SQL = f"""{CLEANING_CTES_SQL},
h AS (SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY last_price, listing_id) AS INTEGER) AS pos, listing_id, last_price, locality_name FROM prep WHERE last_price IS NOT NULL),
t AS (SELECT 'tail' AS "end", CAST(row_number() OVER (ORDER BY last_price DESC, listing_id) AS INTEGER) AS pos, listing_id, last_price, locality_name FROM prep WHERE last_price IS NOT NULL)
SELECT * FROM h WHERE pos <= 10 UNION ALL SELECT * FROM t WHERE pos <= 10"""

LOCALITY_COUNTS_SQL = f"{CLEANING_CTES_SQL}\nSELECT locality_name, count(*) AS listings FROM prep GROUP BY 1"

MISSING_BY_YEAR_SQL = f"""{CLEANING_CTES_SQL}
SELECT year, count_if(days_exposition IS NULL) AS missing, count(*) AS listings FROM prep GROUP BY 1"""

LOCALITY_CARDINALITY_SQL = f"""WITH n AS (SELECT {_LOCALITY} AS l FROM listings)
SELECT count(DISTINCT l) + max(CASE WHEN l IS NULL THEN 1 ELSE 0 END) AS distinct_names,
  count(DISTINCT lower(l)) + max(CASE WHEN l IS NULL THEN 1 ELSE 0 END) AS distinct_lower FROM n"""

CATEGORICAL_SUMMARY_SQL = """WITH f AS (SELECT locality_name, count(*) AS n FROM listings WHERE locality_name IS NOT NULL GROUP BY 1)
SELECT CAST(sum(n) AS BIGINT) AS count, count(*) AS unique, arg_min(locality_name, (-n, locality_name)) AS top, max(n) AS freq FROM f"""

LISTING_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, "
    f"count_if(\"{c}\" IS NULL{' OR isnan(\"' + c + '\")' if t == 'double' else ''}) AS null_count, "
    f"count(*) - count_if(\"{c}\" IS NULL{' OR isnan(\"' + c + '\")' if t == 'double' else ''}) AS non_null FROM listings"
    for c, t in LISTING_COLUMNS)

_LONG_VALUES_SQL = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS DOUBLE) AS value FROM listings" for c in _NUMERIC)

NUMERIC_SUMMARY_SQL = f"""WITH v AS (SELECT * FROM ({_LONG_VALUES_SQL}) WHERE value IS NOT NULL AND NOT isnan(value)),
names AS (SELECT * FROM (VALUES {', '.join(f"('{c}')" for c in _NUMERIC)}) t(column_name)),
s AS (
  SELECT column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
  FROM v GROUP BY 1
)
SELECT names.column_name, coalesce(s.count, 0) AS count, s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max
FROM names LEFT JOIN s ON names.column_name = s.column_name"""

LISTING_HISTOGRAMS_SQL = f"""WITH v AS (SELECT * FROM ({_LONG_VALUES_SQL}) WHERE value IS NOT NULL AND NOT isnan(value)),
r AS (
  SELECT column_name, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM v GROUP BY 1
),
b AS (
  SELECT v.column_name, CAST(least(floor((v.value - r.lo) * 10 / (r.hi - r.lo)), 9) AS INTEGER) AS bin, count(*) AS n
  FROM v JOIN r ON v.column_name = r.column_name GROUP BY 1, 2
),
g AS (SELECT r.column_name, CAST(i AS INTEGER) AS bin, r.lo, r.hi FROM r, range(10) t(i))
SELECT g.column_name, g.bin, g.lo + g.bin * ((g.hi - g.lo) / 10) AS lo,
  CASE WHEN g.bin = 9 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 10) END AS hi, coalesce(b.n, 0) AS count
FROM g LEFT JOIN b ON g.column_name = b.column_name AND g.bin = b.bin"""

LISTING_DUPLICATES_SQL = f"""SELECT (SELECT count(*) FROM listings) - (SELECT count(*) FROM (
  SELECT DISTINCT {', '.join(f'"{c}"' for c, _ in LISTING_COLUMNS if c != 'listing_id')} FROM listings)) AS duplicates"""

DISTINCT_VALUES_SQL = """WITH d AS (SELECT DISTINCT CASE WHEN isnan(ceiling_height) THEN NULL ELSE ceiling_height END AS value FROM listings)
SELECT CAST(row_number() OVER (ORDER BY value ASC NULLS LAST) AS INTEGER) AS pos, value FROM d"""

LISTING_FILTERS_SQL = """SELECT listing_id,
  coalesce(CASE WHEN isnan(ceiling_height) THEN NULL ELSE ceiling_height END > 2.2
    AND CASE WHEN isnan(ceiling_height) THEN NULL ELSE ceiling_height END < 4.5, false) AS in_range,
  NOT (floor IS NOT DISTINCT FROM 1) AS kept_not_first
FROM listings"""
