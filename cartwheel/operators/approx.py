"""Approximate figures for very large logs.

Distinct users are estimated with Theta sketches (``theta_sketch_agg``): each
task keeps the smallest hashes of the ids it sees, and sketches merge by
keeping the smallest hashes below a common threshold.  No user id is shuffled,
and because that merge does not depend on order, the estimate does not depend
on how the input is split into partitions.  With 2^16 nominal entries the
sketch is exact up to 65,536 distinct users, and beyond that its relative
standard error is about 0.4%, so a 2% error bound is five standard errors away.

Per-category purchase counts are exact: a ``groupBy`` with map-side partial
aggregation already ships at most one row per category per task, which is
cheaper than a count-min sketch of comparable accuracy.  Rank fractions for RFM
likewise come from the exact histogram ranks, whose cost grows with the number
of distinct recency and frequency values, not with the number of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.config import CODES
from cartwheel.functions.labels import is_known
from cartwheel.operators.categories import top_categories
from cartwheel.operators.funnel import step_rate
from cartwheel.operators.hourly import conversion

# log2 of the Theta sketches' nominal entries.
DEFAULT_LG_ENTRIES = 16


def approx_distinct(col: str, lg_entries: int = DEFAULT_LG_ENTRIES):
    """Estimated distinct non-null values of ``col`` (a Theta sketch estimate)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_entries)).cast("bigint")


def approx_kpi_totals(ev: DataFrame, lg_entries: int = DEFAULT_LG_ENTRIES) -> DataFrame:
    """One row: estimated distinct users, exact views, purchases and conversion."""
    code = F.col("behavior_type")
    totals = ev.agg(approx_distinct("user_id", lg_entries).alias("total_users"),
                    F.count_if(code == "pv").alias("total_pv"),
                    F.count_if(code == "buy").alias("total_buy"))
    return totals.withColumn("conversion", conversion("total_buy", "total_pv"))


def approx_funnel_users(ev: DataFrame, codes: tuple[str, ...] = CODES,
                        lg_entries: int = DEFAULT_LG_ENTRIES) -> DataFrame:
    """Four step rows with estimated distinct users and rates between estimates.

    One sketch per code group (each row updates one sketch), then a pivot of
    the at most four groups into one row.
    """
    code = F.col("behavior_type")
    per_code = (ev.where(is_known(code, codes)).groupBy("behavior_type")
                .agg(approx_distinct("user_id", lg_entries).alias("u")))
    wide = per_code.agg(*[F.coalesce(F.max(F.when(code == c, F.col("u"))), F.lit(0))
                          .cast("bigint").alias(c) for c in codes])
    steps = []
    for i, c in enumerate(codes):
        rate = F.lit(None).cast("double") if i == 0 else step_rate(F.col(c), F.col(codes[i - 1]))
        steps.append(F.struct(F.lit(i + 1).alias("step_no"), F.lit(c).alias("step"),
                              F.col(c).alias("users"), rate.alias("rate")))
    return (wide.select(F.explode(F.array(*steps)).alias("s"))
            .select(F.col("s.step_no").cast("int").alias("step_no"), "s.step", "s.users", "s.rate"))


def approx_daily_users(ev: DataFrame, lg_entries: int = DEFAULT_LG_ENTRIES) -> DataFrame:
    """Estimated distinct active users per date."""
    return ev.groupBy("date").agg(approx_distinct("user_id", lg_entries).alias("users"))


def approx_top_categories(ev: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best sellers; counts are exact, which meets any error bound."""
    return top_categories(ev, k)
