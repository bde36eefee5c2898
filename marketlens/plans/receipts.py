"""Typed load of retail receipt lines read from CSV as text.

Every field arrives as text. A line is valid when each field parses into the
receipts table's type and fits its length; an empty field is NULL, which only
``check_date``, ``amount`` and ``price`` refuse. Valid lines are typed and
loaded; invalid lines go to a reject table with the first failing column.
Loading replaces the partitions of the source files in the batch, so loading
the same file again adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import configure, source_tag, table_path
from marketlens.sources.tables import ensure_table
from marketlens.tables import read_table, table_file

RECEIPTS_TABLE = "receipts"
REJECTS_TABLE = "receipt_rejects"
LINE_KEY = ["source_file", "line_no"]

INT_PATTERN = r"^-?[0-9]+\z"
MONEY_PATTERN = r"^-?[0-9]{1,17}(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Column rules in check order: (column, kind, required, max length).
FIELD_RULES = [
    ("store", "text", False, 80),
    ("check_number", "text", False, 40),
    ("check_date", "timestamp", True, None),
    ("amount", "int", True, None),
    ("price", "money", True, None),
    ("summa", "money", False, None),
    ("serial_id", "int", False, None),
    ("employee_id", "text", False, 80),
    ("summa_balov", "int", False, None),
    ("bonus_card", "text", False, 80),
    ("check_type", "text", False, 40),
    ("str_type_dirr", "text", False, 40),
]

RECEIPTS_SCHEMA = ("store string, check_number string, check_date timestamp, amount int, price decimal(19,2), "
                   "summa decimal(19,2), serial_id int, employee_id string, summa_balov int, bonus_card string, "
                   "check_type string, str_type_dirr string, line_no bigint, source_file string")
REJECTS_SCHEMA = ("line_no bigint, reason string, store string, check_date string, amount string, price string, "
                  "summa string, source_file string")

OUTPUT_COLUMNS = ["store", "check_number", "check_date", "amount", "price", "summa", "serial_id", "employee_id",
                  "summa_balov", "bonus_card", "check_type", "str_type_dirr", "source_file", "line_no"]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def typed_value(name: str, kind: str) -> Column:
    """The field's value in its table type, NULL when empty or unparseable."""
    c = F.col(name)
    if kind == "text":
        return F.when(~_blank(c), c)
    if kind == "int":
        return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))
    if kind == "money":
        return F.when(c.rlike(MONEY_PATTERN), c.try_cast("decimal(19,2)"))
    if kind == "timestamp":
        return F.when(c.rlike(DATE_PATTERN), F.try_to_timestamp(c, F.lit(DATE_FORMAT)))
    raise ValueError(kind)


def field_ok(name: str, kind: str, required: bool, max_len: int | None) -> Column:
    c = F.col(name)
    if kind == "text":
        ok = F.length(c) <= max_len
    else:
        ok = typed_value(name, kind).isNotNull()
    return F.when(_blank(c), F.lit(not required)).otherwise(ok)


def check_receipts(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing column in check order, NULL for a valid line."""
    reason = None
    for name, kind, required, max_len in FIELD_RULES:
        bad = ~field_ok(name, kind, required, max_len)
        reason = F.when(bad, F.lit(name)) if reason is None else reason.when(bad, F.lit(name))
    return lines.withColumn("reason", reason)


def typed_receipts(checked: DataFrame) -> DataFrame:
    valid = checked.where(F.col("reason").isNull())
    return valid.select(*[typed_value(n, k).alias(n) for n, k, _, _ in FIELD_RULES], "source_file", "line_no")


def receipt_rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason", "store", "check_date", "amount", "price", "summa")


def load_receipts(lines: DataFrame, table: str = RECEIPTS_TABLE, rejects: str = REJECTS_TABLE) -> DataFrame:
    """Append valid lines to the receipts table and invalid ones to the reject table; returns the receipts of the files in ``lines``.

    A line that either table has already, by source file and line number, is not
    appended again, so batches of one file add up and repeated ones change nothing.
    """
    spark = lines.sparkSession
    checked = check_receipts(lines)
    for name, schema, rows in ((table, RECEIPTS_SCHEMA, typed_receipts(checked)), (rejects, REJECTS_SCHEMA, receipt_rejects(checked))):
        ensure_table(spark, name, table_path(spark, name), schema, partition_by=[])
        known = spark.table(name)
        new = rows.dropDuplicates(LINE_KEY).join(known.select(*LINE_KEY), LINE_KEY, "left_anti")
        new.select(*known.columns).write.insertInto(name)
        spark.catalog.refreshTable(name)
    return spark.table(table).join(lines.select("source_file").distinct(), "source_file", "left_semi").select(*OUTPUT_COLUMNS)


def daily_store_sales(receipts: DataFrame) -> DataFrame:
    """Turnover, returns and number of receipts per store, as written, and UTC day."""
    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(29,2)")

    return receipts.groupBy("store", F.to_date("check_date").alias("sale_date")).agg(
        total(F.col("summa")).alias("net_sales"), total(F.when(F.col("check_type") == "return", F.col("summa"))).alias("returned"),
        F.count_distinct("check_number").alias("receipts"))


# ----------------------------------------------------------------------------- jobs over a data folder

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "receipt_csv")


def run_load_receipts(spark, data_dir):
    tag = source_tag(spark, table_file(data_dir, "receipt_csv"))  # other lines may use the same file names
    return load_receipts(_lines(spark, data_dir), f"{RECEIPTS_TABLE}_{tag}", f"{REJECTS_TABLE}_{tag}")


def run_daily_store_sales(spark, data_dir):
    return daily_store_sales(run_load_receipts(spark, data_dir))


def run_receipt_rejects(spark, data_dir):
    return receipt_rejects(check_receipts(_lines(spark, data_dir)))


# ----------------------------------------------------------------------------- reference SQL (DuckDB)

def _ok_sql(name: str, kind: str, required: bool, max_len: int | None) -> str:
    blank = f"({name} IS NULL OR {name} = '')"
    if kind == "text":
        ok = f"length({name}) <= {max_len}"
    elif kind == "int":
        ok = f"(regexp_full_match({name}, '-?[0-9]+') AND try_cast({name} AS INTEGER) IS NOT NULL)"
    elif kind == "money":
        ok = f"regexp_full_match({name}, '-?[0-9]{{1,17}}(\\.[0-9]{{1,2}})?')"
    else:
        ok = (f"(regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
              f"AND try_strptime({name}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
    return f"CASE WHEN {blank} THEN {'false' if required else 'true'} ELSE {ok} END"


_REASON_SQL = "CASE " + " ".join(
    f"WHEN NOT ({_ok_sql(n, k, r, m)}) THEN '{n}'" for n, k, r, m in FIELD_RULES) + " END"

RECEIPT_REJECTS_SQL = f"""SELECT source_file, line_no, reason, store, check_date, amount, price, summa FROM (
  SELECT *, {_REASON_SQL} AS reason FROM receipt_csv) WHERE reason IS NOT NULL"""

LOAD_RECEIPTS_SQL = f"""SELECT nullif(store, '') AS store, nullif(check_number, '') AS check_number,
  strptime(check_date, '%Y-%m-%d %H:%M:%S') AS check_date, CAST(amount AS INTEGER) AS amount,
  CAST(price AS DECIMAL(19, 2)) AS price, CAST(nullif(summa, '') AS DECIMAL(19, 2)) AS summa,
  CAST(nullif(serial_id, '') AS INTEGER) AS serial_id, nullif(employee_id, '') AS employee_id,
  CAST(nullif(summa_balov, '') AS INTEGER) AS summa_balov, nullif(bonus_card, '') AS bonus_card,
  nullif(check_type, '') AS check_type, nullif(str_type_dirr, '') AS str_type_dirr, source_file, line_no
FROM (SELECT *, {_REASON_SQL} AS reason FROM receipt_csv) WHERE reason IS NULL"""

DAILY_STORE_SALES_SQL = f"""SELECT store, CAST(check_date AS DATE) AS sale_date, CAST(coalesce(sum(summa), 0) AS DECIMAL(29, 2)) AS net_sales,
  CAST(coalesce(sum(summa) FILTER (check_type = 'return'), 0) AS DECIMAL(29, 2)) AS returned, count(DISTINCT check_number) AS receipts
FROM ({LOAD_RECEIPTS_SQL}) GROUP BY 1, 2"""
