"""Headline numbers: distinct users, views, purchases and conversion.

Conversion is purchases per hundred views, a ratio of events that can pass 100.
Distinct users come from a per-user pre-aggregation (one shuffle on user_id)
rather than a global distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.fmt import percent_text, with_thousands
from cartwheel.operators.hourly import conversion
from cartwheel.operators.retention import with_retained


def per_user_counts(ev: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per user (and ``keys``): views and purchases."""
    code = F.col("behavior_type")
    return ev.groupBy(*keys, "user_id").agg(
        F.count_if(code == "pv").alias("pv"), F.count_if(code == "buy").alias("buy"))


def kpi_totals(ev: DataFrame) -> DataFrame:
    """One row: total_users, total_pv, total_buy and conversion."""
    totals = per_user_counts(ev).agg(
        F.count(F.lit(1)).alias("total_users"),
        F.coalesce(F.sum("pv"), F.lit(0)).cast("bigint").alias("total_pv"),
        F.coalesce(F.sum("buy"), F.lit(0)).cast("bigint").alias("total_buy"))
    return totals.withColumn("conversion", conversion("total_buy", "total_pv"))


def kpis_by_date(ev: DataFrame) -> DataFrame:
    """Headline numbers per date with at least one event."""
    totals = per_user_counts(ev, ("date",)).groupBy("date").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("pv").cast("bigint").alias("total_pv"),
        F.sum("buy").cast("bigint").alias("total_buy"))
    return totals.withColumn("conversion", conversion("total_buy", "total_pv"))


def formatted_kpis(ev: DataFrame) -> DataFrame:
    """Headline numbers and next-day retention as display strings.

    Counts get thousands separators; conversion and retention two decimals,
    rounded half up on the exact ratio of counts, with a percent sign.
    """
    code = F.col("behavior_type")
    per_user = ev.groupBy("user_id").agg(
        F.count_if(code == "pv").alias("pv"), F.count_if(code == "buy").alias("buy"),
        F.min("date").alias("first_date"), F.array_sort(F.collect_set("date")).alias("dates"))
    totals = with_retained(per_user).agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("pv"), F.lit(0)).alias("pv"),
        F.coalesce(F.sum("buy"), F.lit(0)).alias("buy"),
        F.count_if("retained").alias("retained"))
    return totals.select(
        with_thousands("users").alias("total_users"),
        with_thousands("pv").alias("total_pv"),
        with_thousands("buy").alias("total_buy"),
        percent_text("buy", "pv").alias("conversion"),
        percent_text("retained", "users").alias("retention"))

