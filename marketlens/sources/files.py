"""File readers and writers: delimited text, JSON lines, JSON arrays and CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.streaming.parsing import is_json_object


def read_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = ",",
                   schema: T.StructType | str | None = None, header: bool = True,
                   text_columns: Sequence[str] = ()) -> DataFrame:
    """Read delimited text with a header, inferring types unless ``schema`` is given.

    ``paths`` may list fallbacks: the first that exists is read. Empty fields
    read as NULL; columns match the header by name. ``text_columns`` stay
    strings even where their text looks like dates or numbers.
    """
    candidates = [paths] if isinstance(paths, str) else list(paths)
    last_error: Exception | None = None
    for path in candidates:
        reader = spark.read.option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        try:
            df = reader.csv(path)
            if text_columns and schema is None:
                fixed = T.StructType([T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType)
                                      for f in df.schema.fields])
                df = (spark.read.option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
                      .schema(fixed).csv(path))
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            last_error = err
    raise FileNotFoundError(f"none of the paths exist: {candidates}") from last_error


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Bulk-load one JSON object per line, matching fields by name."""
    return spark.read.schema(schema).json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType, timestamp_format: str | None = None) -> DataFrame:
    """Rows from files that each hold one JSON array of objects, possibly spanning many lines.

    Files with each object on a line of its own are read in parts, by as many tasks as
    their size asks for. Any other file is parsed whole by one task, since only its start tells
    where its objects begin. Only the schema's columns are returned.
    """
    options = {"mode": "PERMISSIVE"} | ({"timestampFormat": timestamp_format} if timestamp_format else {})
    text = F.regexp_replace("value", r"^\s+|\s+$", "")
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), text.alias("line")).where("line != ''")
    element = F.regexp_replace("line", r"\s*,$", "")
    files = lines.groupBy("file").agg(
        F.count_if(F.col("line") == "[").alias("starts"), F.count_if(F.col("line") == "]").alias("ends"),
        F.count_if(is_json_object(element)).alias("objects"), F.count_if(is_json_object(element) & F.col("line").endswith(",")).alias("commas"),
        F.count(F.lit(1)).alias("lines"))
    by_line = (F.col("starts") == 1) & (F.col("ends") == 1) & (F.col("objects") == F.col("lines") - 2) & (F.col("commas") == F.col("objects") - 1)
    whole = [row["file"] for row in files.where(~by_line).select("file").collect()]
    rows = (lines.where(~F.col("file").isin(whole) & ~F.col("line").isin("[", "]"))
            .select(F.from_json(element, schema, options).alias("row")).select("row.*"))
    if whole:
        arrays = spark.read.schema(schema).options(**options, multiLine=True).json(path)
        rows = rows.unionByName(arrays.where(F.col("_metadata.file_path").isin(whole)).select(*schema.fieldNames()))
    return rows


# Keep edge white space, quotes and line ends of values as they are.
EXACT_CSV = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headerless CSV into ``path``, replacing an earlier export there."""
    df.write.mode("overwrite").option("header", False).options(**EXACT_CSV).csv(path)
    return path


def read_csv_by_position(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headerless CSV whose columns are in the order of ``schema``."""
    return spark.read.schema(schema).option("header", False).option("mode", "FAILFAST").options(**EXACT_CSV, multiLine="true").csv(path)
