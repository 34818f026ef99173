"""Shared plumbing for jobs: the store location, cleaned events, run reports."""

from __future__ import annotations

import datetime as _dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession

from cartwheel.config import WINDOW_END, WINDOW_START
from cartwheel.operators.cleaning import clean_events
from cartwheel.session import materialize, work_root
from cartwheel.sources.store import TableStore
from cartwheel.sources.tables import behavior_log

__all__ = ["cleaned_log", "default_store", "materialize", "report", "show_reports", "write_by_date"]

log = logging.getLogger("cartwheel")


def default_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """The versioned table store at ``root``, or under the session's work folder."""
    return TableStore(spark, root or os.path.join(work_root(spark), "cartwheel-store"))


def cleaned_log(spark: SparkSession, data_dir: str, start: _dt.date = WINDOW_START,
                end: _dt.date = WINDOW_END, tz: str = "UTC") -> DataFrame:
    """Cleaned events of the raw log table in ``data_dir``."""
    return clean_events(behavior_log(spark, data_dir), start, end, tz)


def write_by_date(store: TableStore, name: str, events: DataFrame) -> str:
    """Write events as a new version partitioned by date; returns its path.

    Without the rebalancing every task would write a file for every date.  With
    it the files of a date follow its size, and a large date is split over
    several tasks.
    """
    return store.write(name, events.hint("rebalance", "date"), partition_by=["date"])


def show_reports() -> None:
    """Print the figures that jobs report; programs call this first."""
    if not log.handlers:
        log.addHandler(logging.StreamHandler())
    log.setLevel(logging.INFO)


def report(name: str, **figures) -> None:
    """Log a job's figures on one line."""
    log.info("%s: %s", name, ", ".join(f"{k}={v}" for k, v in figures.items()))
