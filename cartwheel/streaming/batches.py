"""Results of micro-batches, kept in plain Parquet tables that only grow.

Each row carries the id of its batch.  Spark runs a batch again if it stopped before the
batch was recorded, and then the same rows are appended once more.  So readers take rows as
a set, or the latest row of a key, and a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.tables import read_table, table_exists, table_path


def append_batch(batch: DataFrame, batch_id: int, folder: str, name: str) -> None:
    """Append a batch's rows to the table ``name``, one folder for each batch."""
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    rows.write.mode("append").partitionBy("batch_id").parquet(table_path(folder, name))


def read_batches(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """All rows so far with their ``batch_id``; none before the first batch."""
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not table_exists(spark, folder, name):
        return spark.createDataFrame([], schema)
    return read_table(spark, folder, name, schema)


def latest_batch(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of the latest batch, for figures that every batch states anew."""
    rows = read_batches(spark, folder, name, schema)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == last).drop("batch_id").distinct()
