"""Visits: runs of a user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.config import CODES
from cartwheel.functions.time import epoch_to_time


def user_sessions(ev: DataFrame, gap: int = 1800) -> DataFrame:
    """One row for each visit: its number, first and last time, and events by code.

    A visit ends where more than ``gap`` seconds pass without an event of the user; a pause of
    exactly ``gap`` seconds belongs to it.  Repeated rows count each time.

    Events in the same stretch of ``gap`` seconds are always in one visit, so they are summed
    before they are shuffled.  Only these sums are put in order: however active a user, there
    are no more of them than stretches in the log.
    """
    code, ts = F.col("behavior_type"), F.col("timestamp")
    counts = [F.count("*").alias("events"), *[F.count_if(code == c).alias(c) for c in CODES]]
    stretches = ev.groupBy("user_id", F.floor(ts / max(gap, 1)).alias("_stretch")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), *counts)
    by_user = Window.partitionBy("user_id").orderBy("_stretch")
    pause = F.col("_first") - F.lag("_last").over(by_user)
    numbered = (stretches.withColumn("_new", F.when(pause <= gap, 0).otherwise(1))
                .withColumn("session_no", F.sum("_new").over(by_user).cast("int")))
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                 *[F.sum(c).alias(c) for c in ("events", *CODES)])
            .select("user_id", "session_no", epoch_to_time("_first").alias("start_time"),
                    epoch_to_time("_last").alias("end_time"), "events", *CODES))
