"""Ingest of delivered CSV log lines: parse, validate, clean, keep, quarantine.

Run as a program to ingest a folder of log-line tables into a store::

    python -m cartwheel.plans.ingest --lines /data/log_lines.parquet \\
        --store /shared/cartwheel-store --start 2017-11-25 --end 2017-12-03
"""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.config import WINDOW_END, WINDOW_START
from cartwheel.functions.time import window_epoch_bounds
from cartwheel.operators.cleaning import EVENT_COLUMNS, add_time_columns, label_behavior
from cartwheel.plans.behavior import read_events
from cartwheel.plans.common import default_store, report, show_reports, write_by_date
from cartwheel.sources.logs import first_lines, parse_lines, parse_lines_with_status
from cartwheel.sources.tables import log_lines

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def rejection_reason(start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
                     tz: str = "UTC"):
    """First reason a parsed line is rejected, or null when it is accepted."""
    lo, hi = window_epoch_bounds(start, end, tz)
    ts = F.col("timestamp")
    return (F.when(F.col("_status").isNotNull(), F.col("_status"))
            .when(F.col("user_id").isNull(), "missing_user")
            .when(F.col("item_id").isNull(), "missing_item")
            .when(ts.isNull() | ~ts.between(lo, hi), "bad_time"))


def classify_lines(lines: DataFrame, start: _dt.date = WINDOW_START,
                   end: _dt.date = WINDOW_END, tz: str = "UTC") -> DataFrame:
    """Parsed lines with ``reason`` (null for accepted lines).

    The parsed row is produced by a one-element ``inline``: a later filter on
    ``reason`` then stays above it, so each line is parsed once.  A plain
    projection would let the optimizer push that filter below it and repeat
    the whole parse inside the filter condition.
    """
    parsed = parse_lines_with_status(lines).withColumn("reason", rejection_reason(start, end, tz))
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def accepted_events(classified: DataFrame, tz: str = "UTC") -> DataFrame:
    """Accepted lines as cleaned events, keeping file_name and line_no."""
    kept = classified.where(F.col("reason").isNull())
    return label_behavior(add_time_columns(kept, tz)).select("file_name", "line_no", *EVENT_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected lines with their original text and first reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_lines(spark: SparkSession, lines: DataFrame, store_root: str | None = None,
                 start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
                 tz: str = "UTC") -> tuple[str, str]:
    """Parse and validate lines; keep accepted events and quarantine the rest.

    Writes new versions of ``user_behavior`` (partitioned by date) and
    ``quarantine``; reports raw, cleaned and user counts.  Each write reads and
    parses the lines itself and counts its rows on the way, so nothing of the
    size of the log is kept in memory or on local disks.  Returns the paths of the two written versions.
    """
    classified = classify_lines(lines, start, end, tz)
    kept, rejected = Observation("kept"), Observation("rejected")
    rows = F.count(F.lit(1)).alias("rows")
    store = default_store(spark, store_root)
    events = accepted_events(classified, tz).drop("file_name", "line_no").observe(kept, rows)
    events_path = write_by_date(store, "user_behavior", events)
    quarantine_path = store.write("quarantine", quarantined(classified).observe(rejected, rows))
    cleaned = kept.get["rows"]
    users = spark.read.parquet(events_path).select("user_id").distinct().count()
    report("ingest", raw=cleaned + rejected.get["rows"], users=users, cleaned=cleaned)
    return events_path, quarantine_path


def ingest_behavior_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered log lines of ``data_dir``; returns the kept events."""
    events_path, _ = ingest_lines(spark, log_lines(spark, data_dir))
    return read_events(spark, events_path)


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line parsed into the five typed raw columns."""
    return parse_lines(log_lines(spark, data_dir))


def first_log_rows(spark: SparkSession, data_dir: str, n: int = 1_000_000) -> DataFrame:
    """The first ``n`` delivered lines in file order, parsed."""
    return parse_lines(first_lines(log_lines(spark, data_dir), n))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line with the first reason it fails."""
    return quarantined(classify_lines(log_lines(spark, data_dir)))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Ingest delivered log lines.")
    parser.add_argument("--lines", required=True, help="log-line table (Parquet)")
    parser.add_argument("--store", default=None, help="root of the versioned table store")
    parser.add_argument("--start", type=_dt.date.fromisoformat, default=WINDOW_START)
    parser.add_argument("--end", type=_dt.date.fromisoformat, default=WINDOW_END)
    parser.add_argument("--tz", default="UTC")
    args = parser.parse_args(argv)
    show_reports()
    from cartwheel.session import build_session
    spark = build_session()
    events, quarantine = ingest_lines(spark, spark.read.parquet(args.lines), args.store,
                                      args.start, args.end, args.tz)
    print(f"user_behavior: {events}\nquarantine: {quarantine}")


if __name__ == "__main__":
    main()
