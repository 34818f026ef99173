"""Accounts that are active around the clock, and what each customer segment does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.time import epoch_to_time
from cartwheel.operators.categories import top_categories_per
from cartwheel.session import materialize


def _longest_run(days: Column) -> Column:
    """``n, start``: the most active hours on end, and the first of them, earliest on ties.

    ``days`` are sorted, and bit ``h`` of a day's ``_hours`` stands for its hour ``h``.
    """
    active = F.flatten(F.transform(days, lambda d: F.transform(
        F.filter(F.array(*map(F.lit, range(24))), lambda h: F.call_function("getbit", d["_hours"], h) == 1),
        lambda h: d["_day"] * 24 + h)))

    def step(run: Column, hour: Column) -> Column:
        start = F.when(run["last"] + 1 == hour, run["since"]).otherwise(hour)
        longer = hour - start + 1 > run["n"]
        return F.struct(hour.alias("last"), start.alias("since"), F.when(longer, hour - start + 1).otherwise(run["n"]).alias("n"),
                        F.when(longer, start).otherwise(run["start"]).alias("start"))
    none = F.lit(None).cast("long")
    return F.aggregate(active, F.struct(none.alias("last"), none.alias("since"), F.lit(0).cast("long").alias("n"), none.alias("start")),
                       step, lambda run: F.struct(run["n"].alias("n"), run["start"].alias("start")))


def crawler_accounts(ev: DataFrame, hours: int = 24) -> DataFrame:
    """Users with events in at least ``hours`` clock hours on end, and their share of all views.

    ``run_start`` is the start of the longest such run, the earliest on ties.  Events are summed
    by user and day before they are shuffled, with the day's active hours as bits of a number, so
    the busiest account has no more rows than the log has days.
    """
    code, hour = F.col("behavior_type"), F.floor(F.col("timestamp") / 3600)
    by_day = ev.groupBy("user_id", F.floor(hour / 24).alias("_day")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.pmod(hour, F.lit(24)).cast("int"))).alias("_hours"),
        F.count("*").alias("events"), F.count_if(code == "pv").alias("pv"), F.count_if(code == "buy").alias("buy"))
    users = by_day.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("_day", "_hours"))).alias("_days"),
                                          *[F.sum(c).alias(c) for c in ("events", "pv", "buy")])
    users = users.withColumn("_longest", F.when(F.aggregate(
        "_days", F.lit(0), lambda n, d: n + F.bit_count(d["_hours"])) >= hours, _longest_run(F.col("_days"))))
    users = materialize(ev.sparkSession, users.drop("_days"), "account-runs")
    share = F.coalesce(F.try_divide(F.col("pv"), users.agg(F.sum("pv")).scalar()) * 100, F.lit(0.0))
    return users.where(F.col("_longest.n") >= hours).select(
        "user_id", F.col("_longest.n").cast("int").alias("longest_run"),
        epoch_to_time(F.col("_longest.start") * 3600).alias("run_start"), "events", "pv", "buy", share.alias("view_share"))


def segment_profiles(ev: DataFrame, rfm: DataFrame, top: int = 3) -> DataFrame:
    """For each segment of ``rfm``: its users, the active ones, views, purchases, when and what they buy.

    Events are summed by user before they meet the segments; users without a segment are left out.
    """
    code = F.col("behavior_type")
    buys = code == "buy"
    bought = [F.when(buys, F.col(c)).alias(c) for c in ("hour", "category_id")]
    sums = ev.groupBy("user_id", *bought).agg(F.count_if(code == "pv").alias("pv"), F.count_if(buys).alias("buy"))
    known = materialize(ev.sparkSession, rfm.select("user_id", "segment"), "segments")
    acts = materialize(ev.sparkSession, sums.join(known, "user_id"), "segment-events")
    totals = acts.groupBy("segment").agg(F.count_distinct("user_id").alias("active_users"),
                                         F.sum("pv").alias("pv"), F.sum("buy").alias("buy"))
    peak = (acts.where("buy > 0").groupBy("segment", "hour").agg(F.sum("buy").alias("n"))
            .groupBy("segment").agg(F.max_by("hour", F.struct(F.col("n"), -F.col("hour"))).alias("buy_peak")))
    sold = (acts.where("buy > 0 and category_id is not null")
            .groupBy("segment", "category_id").agg(F.sum("buy").alias("purchases")))
    best = (top_categories_per(sold, ["segment"], top).groupBy("segment")
            .agg(F.array_sort(F.collect_list(F.struct("position", "category_id"))).alias("_top")))
    out = known.groupBy("segment").agg(F.count("*").alias("users"))
    for part in (totals, peak, best):
        out = out.join(part, "segment", "left")
    return out.na.fill(0, ["active_users", "pv", "buy"]).select(
        "segment", "users", "active_users", "pv", "buy", F.col("buy_peak").cast("int").alias("buy_peak"),
        F.coalesce(F.transform("_top", lambda t: t["category_id"]), F.array().cast("array<bigint>")).alias("top_categories"))
