"""Prices of purchases, revenue by day, and RFM segments by money spent."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.config import AS_OF, WINDOW_END, WINDOW_START
from cartwheel.functions import rfm as rfmx
from cartwheel.operators.asof import with_state
from cartwheel.operators.cleaning import filter_behavior
from cartwheel.operators.ranking import bucket_edges, bucket_edges_of_many, with_bucket
from cartwheel.session import materialize

_MICROS = 1_000_000
#: Purchases of an item within so many seconds are priced by one task.
PRICE_BLOCK = 3600


def priced_purchases(ev: DataFrame, prices: DataFrame) -> DataFrame:
    """``user_id, item_id, date, price_cents`` of every purchase, repeated rows included.

    The price is that of the item's latest price row at or before the purchase; it is null
    without such a row, and when that row holds none.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    sold = filter_behavior(ev, "buy").select("user_id", "item_id", "date", (F.col("timestamp") * _MICROS).alias("at"))
    # The join reads the purchases twice; they are few beside the log, which is then read once.
    sold = materialize(ev.sparkSession, sold, "purchases")
    changes = prices.select("item_id", F.timestamp_diff("MICROSECOND", start, F.col("valid_from")).alias("at"), "price_cents")
    return with_state(sold, changes, "item_id", "at", "price_cents", PRICE_BLOCK * _MICROS).drop("at")


def daily_revenue(ev: DataFrame, priced: DataFrame) -> DataFrame:
    """Purchases, those without a known price, revenue and buyers of each day with events."""
    sold = priced.groupBy("date").agg(
        F.count("*").alias("purchases"), F.count_if(F.col("price_cents").isNull()).alias("unpriced"),
        F.sum("price_cents").alias("revenue_cents"), F.count_distinct("user_id").alias("buyers"))
    days = ev.select("date").distinct().join(sold, "date", "left").na.fill(0)
    each = F.when(F.col("buyers") == 0, 0.0).otherwise(F.try_divide("revenue_cents", "buyers"))
    return days.withColumn("revenue_per_buyer", each)


def spend_values(ev: DataFrame, priced: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """``user_id, R, F, M`` of every user: days since the last purchase, purchases, cents spent.

    A purchase without a known price adds nothing to M.
    """
    buy = F.col("behavior_type") == "buy"
    users = ev.groupBy("user_id").agg(F.max(F.when(buy, F.col("time"))).alias("_last"), F.count_if(buy).alias("F"))
    spent = priced.groupBy("user_id").agg(F.sum("price_cents").alias("M"))
    return users.join(spent, "user_id", "left").select(
        "user_id", rfmx.recency_days(F.col("_last"), as_of).alias("R"), "F", F.coalesce("M", F.lit(0)).alias("M"))


def segments_by_spend(values: DataFrame) -> DataFrame:
    """Add scores, 5 being best, and the segment to ``user_id, R, F, M``.

    ``values`` is read several times, so callers write it first.  Amounts of money are nearly
    all different, unlike days and counts, so their ranks are summed over sorted ranges.
    """
    out = with_bucket(values, bucket_edges(values, "R", ascending=True), "R", "_r")
    out = with_bucket(out, bucket_edges(values, "F", ascending=False), "F", "_f")
    out = with_bucket(out, bucket_edges_of_many(values, "M", ascending=False), "M", "_m")
    r, f, m = ((6 - F.col(c)).cast("int") for c in ("_r", "_f", "_m"))
    return out.select("user_id", "R", "F", "M", r.alias("R_score"), f.alias("F_score"), m.alias("M_score"),
                      rfmx.segment(r, f, m, "corrected", "F").alias("segment"))


def price_change_effect(ev: DataFrame, prices: DataFrame, start: _dt.date = WINDOW_START,
                        end: _dt.date = WINDOW_END) -> DataFrame:
    """Views and purchases of an item in the day before and the day after each change of its price.

    Only changes with a day of the log on either side count; those without events stay.  Events
    are summed by item and second, and meet a change by item and date: at most the seconds of the
    three dates around it, however popular the item.
    """
    by_item, day = Window.partitionBy("item_id").orderBy("valid_from"), F.expr("interval 1 day")
    old = F.lag("price_cents").over(by_item)
    first, last = (F.lit(str(d)).cast("timestamp_ntz") for d in (start + _dt.timedelta(days=1), end))
    changes = (prices.select("item_id", "valid_from", old.alias("old_price_cents"),
                             F.col("price_cents").alias("new_price_cents"))
               .where("old_price_cents <> new_price_cents").where(F.col("valid_from").between(first, last)))
    code, at = F.col("behavior_type"), F.col("valid_from")
    seconds = ev.where(code.isin("pv", "buy")).groupBy("item_id", "date", "time").agg(
        F.count_if(code == "pv").alias("views"), F.count_if(code == "buy").alias("purchases"))
    dates = F.explode(F.sequence(F.to_date(at - day), F.to_date(at + day))).alias("date")
    near = (changes.select("item_id", "valid_from", dates).join(seconds, ["item_id", "date"])
            .where((F.col("time") >= at - day) & (F.col("time") < at + day)))
    names = {f"{c}_{side}": F.sum(F.when(F.col("time") < at if side == "before" else F.col("time") >= at, F.col(c)))
             for c in ("views", "purchases") for side in ("before", "after")}
    sums = near.groupBy("item_id", "valid_from").agg(*[v.alias(k) for k, v in names.items()])
    return changes.join(sums, ["item_id", "valid_from"], "left").na.fill(0, list(names)).select(*changes.columns, *names)
