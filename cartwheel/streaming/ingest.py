"""Continuous ingest of delivered log files (Structured Streaming).

Delivered files land in a source folder as Parquet tables of log lines
(``file_name, line_no, received_at, line``).  The file source takes them in the order in
which they arrive and records in the checkpoint which ones it has read, so a restart after a
stop neither skips nor repeats a file.  Lines are parsed and validated exactly as in batch
ingest.  Late lines are ordinary lines: nothing is dropped for lateness.

Accepted lines are appended to one ``user_behavior`` table, partitioned by date, and rejected
ones to ``quarantine``.  Each is written by Spark's own file sink, which lists the files of
finished batches beside the data.  A batch that is run again therefore adds nothing, and any
batch job can read the tables while they grow.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.config import WINDOW_END, WINDOW_START
from cartwheel.plans.ingest import accepted_events, classify_lines, quarantined
from cartwheel.sources.tables import EVENT_SCHEMA, LOG_LINES_SCHEMA, read_table, table_exists, table_path

STREAM_EVENT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + EVENT_SCHEMA.fields)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def start_log_ingest(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None,
                     start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
                     tz: str = "UTC") -> list[StreamingQuery]:
    """Start ingesting the log-line files arriving under ``source``.

    Two queries, one for each table, read the same files; each keeps its own progress.  The
    lines and accepted lines of each batch are observed by the first.
    """
    reader = spark.readStream.schema(LOG_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    classified = classify_lines(reader.parquet(source), start, end, tz)
    counted = classified.observe("log_ingest", F.count(F.lit(1)).alias("lines"),
                                 F.count_if(F.col("reason").isNull()).alias("accepted"))

    def run(rows: DataFrame, name: str, *by: str) -> StreamingQuery:
        return (rows.writeStream.queryName(f"{name}-{uuid.uuid4().hex[:8]}")
                .format("parquet").partitionBy(*by)
                .option("checkpointLocation", os.path.join(checkpoint, name))
                .trigger(**(trigger or {"availableNow": True}))
                .start(table_path(out_root, name)))

    return [run(accepted_events(counted, tz), "user_behavior", "date"), run(quarantined(classified), "quarantine")]


def _so_far(spark: SparkSession, out_root: str, name: str, schema: T.StructType) -> DataFrame:
    if not table_exists(spark, out_root, name):
        return spark.createDataFrame([], schema)
    return read_table(spark, out_root, name, schema, schema.names)


def ingested_events(spark: SparkSession, out_root: str) -> DataFrame:
    """Every accepted line ingested so far, with its file name and line number."""
    return _so_far(spark, out_root, "user_behavior", STREAM_EVENT_SCHEMA)


def quarantined_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """Every rejected line so far, with its reason."""
    return _so_far(spark, out_root, "quarantine", QUARANTINE_SCHEMA)
