"""Active dates, next-day retention, cohorts and new users.

A user's set of active dates is bounded by the number of days in the log
window, so ``collect_set`` per user stays small even for a crawler with
millions of events, and its partial aggregation runs before the shuffle.  One
per-user aggregate feeds every retention figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def user_active_dates(ev: DataFrame) -> DataFrame:
    """Per user: first active date and the sorted distinct active dates."""
    return ev.groupBy("user_id").agg(
        F.min("date").alias("first_date"),
        F.array_sort(F.collect_set("date")).alias("dates"))


def with_retained(active: DataFrame) -> DataFrame:
    """Add ``retained``: the user was active on the day after their first date."""
    return active.withColumn(
        "retained", F.array_contains(F.col("dates"), F.date_add(F.col("first_date"), 1)))


def _retention(users, retained):
    return F.when(users == 0, F.lit(0.0)).otherwise(F.try_divide(retained, users) * 100)


def next_day_retention(ev: DataFrame) -> DataFrame:
    """One row: users, retained users and retention in percent (0.0 when empty)."""
    counts = with_retained(user_active_dates(ev)).agg(
        F.count(F.lit(1)).alias("users"), F.count_if("retained").alias("retained"))
    return counts.withColumn("retention", _retention(F.col("users"), F.col("retained")))


def retention_by_cohort(ev: DataFrame) -> DataFrame:
    """Next-day retention per cohort of users sharing a first active date."""
    counts = (with_retained(user_active_dates(ev)).groupBy("first_date")
              .agg(F.count(F.lit(1)).alias("users"), F.count_if("retained").alias("retained")))
    return counts.withColumn("retention", _retention(F.col("users"), F.col("retained")))


def new_users_by_date(ev: DataFrame) -> DataFrame:
    """Per date: active users and how many of them were first seen that day."""
    per_day = user_active_dates(ev).select(
        "first_date", F.explode("dates").alias("date"))
    return per_day.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("date") == F.col("first_date")).alias("new_users"))


def retention_curve(ev: DataFrame, max_days: int = 7) -> DataFrame:
    """Per first-date cohort and day ``k`` (1..max_days): users active again ``k``
    days after their first date, and that share of the cohort in percent.

    One pass over the bounded per-user date sets: each user's dates become day
    offsets from the first date, one aggregate per cohort counts the cohort and
    each offset, and the counts unpivot into one row per (cohort, day).  Days
    after the last day with an event cannot be observed and have no row.
    """
    offsets = F.transform("dates", lambda d: F.datediff(d, F.col("first_date")))
    days = user_active_dates(ev).select("first_date", F.array_max("dates").alias("last_date"),
                                        F.explode(offsets).alias("day"))
    wide = days.groupBy("first_date").agg(
        F.count_if(F.col("day") == 0).alias("users"), F.max("last_date").alias("last_date"),
        *[F.count_if(F.col("day") == k).alias(f"d{k}") for k in range(1, max_days + 1)])
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("day"), F.col(f"d{k}").alias("retained"))
                               for k in range(1, max_days + 1)]))
    # One row per first date, so the last day of all events is found over a small table.
    last = F.max("last_date").over(Window.partitionBy(F.lit(1)))
    return (wide.withColumn("last_date", last).select("first_date", "users", "last_date", rows.alias("r"))
            .where(F.date_add("first_date", F.col("r.day")) <= F.col("last_date"))
            .select("first_date", F.col("r.day").cast("int").alias("day"), "users",
                    F.col("r.retained").cast("bigint").alias("retained"),
                    (F.col("r.retained") / F.col("users") * 100).alias("retention")))
