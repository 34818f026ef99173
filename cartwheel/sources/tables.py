"""Reading the shop's tables: the raw log, delivered log lines, stored state.

Tables live as ``<folder>/<name>.parquet``.  Readers select only the columns a
caller asks for, so Parquet reads just those columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The headerless five-field raw log.
RAW_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("behavior_type", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

# Cleaned events, the stored ``user_behavior`` table.
EVENT_SCHEMA = T.StructType(RAW_SCHEMA.fields + [
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("behavior_name", T.StringType()),
])

# Per-user summary, the stored ``user_summary`` table.
SUMMARY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("pv_count", T.LongType()),
    T.StructField("fav_count", T.LongType()),
    T.StructField("cart_count", T.LongType()),
    T.StructField("buy_count", T.LongType()),
    T.StructField("last_buy_time", T.TimestampNTZType()),
])

# Delivered log files, one row per text line.
LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

# Date-range report requests.
REPORT_WINDOWS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

# Price history of the items: each price holds from a time until the item's next row.
ITEM_PRICES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("price_cents", T.LongType()),
])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """A stored table; with ``schema``, no footer is sampled to infer the schema,
    and with ``columns`` only those columns are read from the files."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether a table is stored in ``folder``, on any file system Spark can reach."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw event log with its five declared columns."""
    return read_table(spark, folder, "behavior_log", RAW_SCHEMA)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines", LOG_LINES_SCHEMA)


def stored_user_summary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_user_summary", SUMMARY_SCHEMA)


def report_windows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_windows", REPORT_WINDOWS_SCHEMA)


def item_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "item_prices", ITEM_PRICES_SCHEMA)
