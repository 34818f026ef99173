"""Live figures over a growing folder of raw event files (Structured Streaming).

Each live figure is a streaming query over the files that land in a source
folder.  Progress and aggregation state live in the query's checkpoint folder,
so a stopped query restarts where it left off: no file is read twice, and no
event is counted twice.  Nothing is dropped for lateness; there is no event-time
watermark, because every figure here covers the whole log.

* ``start_user_summary``: per-user counts (a streaming ``groupBy(user_id)`` in
  update mode).  After each batch the changed users' current rows are appended
  to a table of changes; the live summary is the newest row per user, and
  ``compact_user_summary`` folds the changes into a base version from time to time.
* ``start_funnel_users``: each (user, step) pair passes a streaming
  ``dropDuplicates`` once, so counting passed pairs gives exact distinct users.
* ``start_kpi_totals``: one query over two branches of the stream, every event
  and each user once, aggregated together.
* ``start_hourly_counts``: a complete-mode count per hour and code.

Every query publishes its figures after each batch, and ``run_until_caught_up``
runs a query over everything that has arrived and then stops it.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.config import CODES
from cartwheel.functions.labels import is_known
from cartwheel.operators.cleaning import clean_events
from cartwheel.operators.summary import SUMMARY_COLUMNS, user_summary
from cartwheel.sources.tables import RAW_SCHEMA, SUMMARY_SCHEMA
from cartwheel.sources.store import TableStore
from cartwheel.streaming.batches import append_batch, latest_batch, read_batches

log = logging.getLogger("cartwheel.streaming")


def raw_event_stream(spark: SparkSession, source: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw five-column events from the Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def cleaned_event_stream(spark: SparkSession, source: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned events of the arriving files (the same cleaning as in batch)."""
    return clean_events(raw_event_stream(spark, source, max_files_per_trigger))


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with an ``availableNow`` trigger has processed
    everything that had arrived, and re-raise its failure if it failed.

    Counts that the query observes are reported for each batch."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    for progress in query.recentProgress:
        for name, counts in progress["observedMetrics"].items():
            log.info("%s batch %d: %s", name, progress["batchId"], counts)
    return query


def _writer(df: DataFrame, name: str, checkpoint: str, mode: str, trigger: dict):
    # Query names must be unique among a session's active queries, so each
    # start gets its own; progress lives in the checkpoint folder, not the name.
    return (df.writeStream.queryName(f"{name}-{uuid.uuid4().hex[:8]}").outputMode(mode)
            .option("checkpointLocation", os.path.join(checkpoint, name))
            .trigger(**trigger))


def _publish(name: str, rows: DataFrame, batch_id: int, out_root: str) -> None:
    """Append a batch's few figures as one file and report their number.

    They are kept meanwhile, so that the batch is worked out once.  They are shuffled into one
    file, as merely merging the tasks would leave all the work before to one of them.
    """
    figures = rows.repartition(1).persist()
    try:
        append_batch(figures, batch_id, out_root, name)
        log.info("%s batch %d: %d rows", name, batch_id, figures.count())
    finally:
        figures.unpersist()


# -- per-user summary ---------------------------------------------------------

def start_user_summary(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                       trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the per-user summary current; changed users are upserted per batch."""
    per_user = user_summary(cleaned_event_stream(spark, source, max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, out_root, "user_summary_changes")
        log.info("user_summary batch %d upserted", batch_id)

    return (_writer(per_user, "user_summary", checkpoint, "update",
                    trigger or {"availableNow": True})
            .foreachBatch(upsert).start())


def _latest_per_user(rows: DataFrame) -> DataFrame:
    """Each user's row from the highest batch id among ``rows``."""
    latest = rows.groupBy("user_id").agg(
        F.max_by(F.struct(*SUMMARY_COLUMNS[1:], "batch_id"), F.col("batch_id")).alias("r"))
    return latest.select("user_id", "r.*")


def _summary_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """The compacted base (if any) plus every change batch newer than it."""
    store = TableStore(spark, os.path.join(out_root, "user_summary_base"))
    base_path = store.current("summary")
    changes = read_batches(spark, out_root, "user_summary_changes", SUMMARY_SCHEMA)
    if base_path is None:
        return changes
    base = spark.read.schema(changes.schema).parquet(base_path)
    upto = base.agg(F.max("batch_id")).first()[0]
    return base.unionByName(changes.where(F.col("batch_id") > upto))


def live_user_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """The current summary: each user's row from the latest batch that changed it."""
    return _latest_per_user(_summary_rows(spark, out_root)).select(*SUMMARY_COLUMNS)


def compact_user_summary(spark: SparkSession, out_root: str) -> str | None:
    """Write the current summary as a new base version, so later reads merge only
    the batches after it instead of the whole change log.  Safe to run while the
    stream runs: batches committed meanwhile have larger ids and stay visible."""
    rows = _summary_rows(spark, out_root)
    if rows.isEmpty():
        return None
    store = TableStore(spark, os.path.join(out_root, "user_summary_base"))
    return store.write("summary", _latest_per_user(rows))


# -- funnel -------------------------------------------------------------------

FUNNEL_SCHEMA = T.StructType([
    T.StructField("step_no", T.IntegerType()), T.StructField("step", T.StringType()),
    T.StructField("users", T.LongType())])


def start_funnel_users(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                       trigger: dict | None = None,
                       max_files_per_trigger: int | None = None,
                       codes: tuple[str, ...] = CODES) -> StreamingQuery:
    """Live distinct users per funnel step, published after each batch."""
    ev = cleaned_event_stream(spark, source, max_files_per_trigger)
    pairs = (ev.where(is_known(F.col("behavior_type"), codes))
             .select("user_id", "behavior_type").dropDuplicates(["user_id", "behavior_type"]))
    counts = pairs.groupBy("behavior_type").agg(F.count(F.lit(1)).alias("users"))
    steps = [(i + 1, c) for i, c in enumerate(codes)]

    def publish(batch: DataFrame, batch_id: int) -> None:
        step_df = spark.createDataFrame(steps, "step_no int, step string")
        rows = (step_df.join(batch, step_df.step == batch.behavior_type, "left")
                .select("step_no", "step",
                        F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))
        _publish("funnel_users", rows, batch_id, out_root)

    return (_writer(counts, "funnel_users", checkpoint, "complete",
                    trigger or {"availableNow": True})
            .foreachBatch(publish).start())


def live_funnel_users(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest published step users."""
    return latest_batch(spark, out_root, "funnel_users", FUNNEL_SCHEMA)


# -- headline numbers ---------------------------------------------------------

KPI_SCHEMA = T.StructType([T.StructField("total_users", T.LongType()),
                           T.StructField("total_pv", T.LongType()),
                           T.StructField("total_buy", T.LongType())])


def start_kpi_totals(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                     trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Live views, purchases and exact distinct users in one query.

    The stream is split into two branches that meet again in one aggregate:
    every event, and each user once (a streaming ``dropDuplicates(user_id)``,
    whose state holds every user seen).  Counting the second branch gives exact
    distinct users, and all three figures of a batch are published together.
    """
    ev = cleaned_event_stream(spark, source, max_files_per_trigger)
    events = ev.select(F.lit("event").alias("kind"), "behavior_type")
    users = (ev.select("user_id").dropDuplicates(["user_id"])
             .select(F.lit("user").alias("kind"),
                     F.lit(None).cast("string").alias("behavior_type")))
    kind, code = F.col("kind"), F.col("behavior_type")
    totals = events.unionByName(users).groupBy().agg(
        F.count_if(kind == "user").alias("total_users"),
        F.count_if((kind == "event") & (code == "pv")).alias("total_pv"),
        F.count_if((kind == "event") & (code == "buy")).alias("total_buy"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish("kpi_totals", batch, batch_id, out_root)

    return (_writer(totals, "kpi_totals", checkpoint, "complete",
                    trigger or {"availableNow": True})
            .foreachBatch(publish).start())


def live_kpi_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest published totals as one row (zeros before the first batch)."""
    latest = latest_batch(spark, out_root, "kpi_totals", KPI_SCHEMA)
    row = latest.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("total_users", "total_pv", "total_buy")])
    pv, buy = F.col("total_pv"), F.col("total_buy")
    return row.withColumn(
        "conversion", F.when(pv == 0, F.lit(0.0)).otherwise(F.try_divide(buy, pv) * 100))


# -- hour-of-day counts -------------------------------------------------------

HOURLY_SCHEMA = T.StructType([T.StructField("hour", T.IntegerType()),
                              T.StructField("behavior_type", T.StringType()),
                              T.StructField("n", T.LongType())])


def start_hourly_counts(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None,
                        codes: tuple[str, ...] = CODES) -> StreamingQuery:
    """Live events per hour of day and known code, published after each batch."""
    ev = cleaned_event_stream(spark, source, max_files_per_trigger)
    counts = (ev.where(is_known(F.col("behavior_type"), codes))
              .groupBy("hour", "behavior_type").agg(F.count(F.lit(1)).alias("n")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish("hourly_counts", batch, batch_id, out_root)

    return (_writer(counts, "hourly_counts", checkpoint, "complete",
                    trigger or {"availableNow": True})
            .foreachBatch(publish).start())


def live_hourly_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest published hour-of-day counts."""
    return latest_batch(spark, out_root, "hourly_counts", HOURLY_SCHEMA)
