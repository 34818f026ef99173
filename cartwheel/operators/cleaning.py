"""Cleaning the raw event log, and accounting for what cleaning keeps and drops.

Cleaned events (``ev``) are raw rows with a user and an item whose time lies in
the log window, with derived ``time``, ``date``, ``hour`` and ``behavior_name``.
Repeated rows all stay; unknown codes and null categories stay.

The window test runs on the raw epoch column, so Parquet receives it as a pushed
filter and skips row groups; the derived time is computed only for kept rows.
Cleaning is narrow: no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.config import CODES, WINDOW_END, WINDOW_START
from cartwheel.functions.labels import is_known, label_for
from cartwheel.functions.time import (MAX_CALENDAR_EPOCH, date_and_hour, epoch_to_time,
                                      window_epoch_bounds)

RAW_COLUMNS = ["user_id", "item_id", "category_id", "behavior_type", "timestamp"]
EVENT_COLUMNS = RAW_COLUMNS + ["time", "date", "hour", "behavior_name"]
DROP_REASONS = ("no_time", "before_window", "after_window", "missing_user", "missing_item",
                "kept")


def filter_time_window(raw: DataFrame, start: _dt.date = WINDOW_START,
                       end: _dt.date = WINDOW_END, tz: str = "UTC") -> DataFrame:
    """Rows whose wall-clock date in ``tz`` lies in start..end; null times drop."""
    lo, hi = window_epoch_bounds(start, end, tz)
    return raw.where(F.col("timestamp").between(lo, hi))


def filter_required_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null user or item; other nulls stay."""
    return df.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def _time_columns(tz: str) -> dict:
    time = epoch_to_time(F.col("timestamp"), tz)
    date, hour = date_and_hour(time)
    return {"time": time, "date": date, "hour": hour}


def add_time_columns(df: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``time`` (wall clock, no zone), ``date`` and ``hour`` from ``timestamp``."""
    return df.withColumns(_time_columns(tz))


def label_behavior(df: DataFrame) -> DataFrame:
    """Add the display label of ``behavior_type``; unknown codes get null."""
    return df.withColumn("behavior_name", label_for(F.col("behavior_type")))


def clean_events(raw: DataFrame, start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
                 tz: str = "UTC") -> DataFrame:
    """Cleaned events: window and id filters, derived time columns and labels."""
    kept = filter_required_ids(filter_time_window(raw.select(*RAW_COLUMNS), start, end, tz))
    derived = {**_time_columns(tz), "behavior_name": label_for(F.col("behavior_type"))}
    return kept.select(*RAW_COLUMNS, *[expr.alias(name) for name, expr in derived.items()])


def filter_behavior(ev: DataFrame, code: str) -> DataFrame:
    """Events with exactly this code (case and spaces count)."""
    return ev.where(F.col("behavior_type") == code)


def drop_reason(start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
                tz: str = "UTC"):
    """Expression naming the first cleaning rule that drops a raw row, or ``kept``."""
    lo, hi = window_epoch_bounds(start, end, tz)
    ts = F.col("timestamp")
    return (F.when(ts.isNull() | (ts > MAX_CALENDAR_EPOCH), "no_time")
            .when(ts < lo, "before_window")
            .when(ts > hi, "after_window")
            .when(F.col("user_id").isNull(), "missing_user")
            .when(F.col("item_id").isNull(), "missing_item")
            .otherwise("kept"))


def cleaning_drop_reasons(raw: DataFrame, start: _dt.date = WINDOW_START,
                          end: _dt.date = WINDOW_END, tz: str = "UTC") -> DataFrame:
    """Raw rows per first dropping rule (or kept): six rows, zeros included.

    One global aggregate of conditional counts, then an unpivot to six rows, so
    every reason appears even when it never occurs.
    """
    reason = drop_reason(start, end, tz)
    counts = raw.select(reason.alias("reason")).agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in DROP_REASONS])
    return counts.unpivot([], list(DROP_REASONS), "reason", "n")


def row_counts(raw: DataFrame, start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END,
               tz: str = "UTC") -> DataFrame:
    """Raw rows, cleaned rows and distinct users of the cleaned rows, by stage.

    One pass over the raw rows computes all three numbers.
    """
    kept = drop_reason(start, end, tz) == "kept"
    wide = raw.select(kept.alias("_kept"), "user_id").agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("_kept")).alias("cleaned"),
        F.count_distinct(F.when(F.col("_kept"), F.col("user_id"))).alias("users"))
    return wide.unpivot([], ["raw", "cleaned", "users"], "stage", "n")


def behavior_distribution(ev: DataFrame, codes: tuple[str, ...] = CODES) -> DataFrame:
    """Cleaned events per known code with its label, largest first."""
    return (ev.where(is_known(F.col("behavior_type"), codes))
            .groupBy("behavior_type").agg(F.count(F.lit(1)).alias("n"))
            .select("behavior_type", label_for(F.col("behavior_type")).alias("behavior_name"), "n")
            .orderBy(F.desc("n"), "behavior_type"))


def unknown_behavior_codes(ev: DataFrame, codes: tuple[str, ...] = CODES) -> DataFrame:
    """Events and distinct users per code that is not a known code (null included)."""
    unknown = ev.where(~F.coalesce(is_known(F.col("behavior_type"), codes), F.lit(False)))
    return unknown.groupBy("behavior_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def duplicate_events(ev: DataFrame) -> DataFrame:
    """Five-column values occurring more than once, with their number of copies."""
    return (ev.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def preview_rows(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of any table in a fixed total order (by default all
    columns, nulls first), e.g. a look at the raw log before cleaning."""
    cols = order or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def preview_events(ev: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` events by time, then the raw columns, numbered from 1.

    A top-``n`` report: each task keeps its best ``n`` rows and one task merges them.
    """
    order = [F.col("time").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in RAW_COLUMNS]
    top = ev.orderBy(*order).limit(n)
    numbered = top.withColumn("position", F.row_number().over(
        Window.orderBy(*order)).cast("int"))
    return numbered.select("position", *EVENT_COLUMNS)

