"""What buyers do around a purchase: repeat it, combine categories, or leave the cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.config import CODES
from cartwheel.functions.time import epoch_to_time
from cartwheel.operators.asof import with_state
from cartwheel.operators.cleaning import filter_behavior
from cartwheel.session import materialize

#: Categories of one user that are paired at once; longer baskets are cut into parts of this size.
BASKET_PART = 128
#: Events of a user and category within so many seconds are matched with purchases by one task.
JOURNEY_BLOCK = 86_400


def category_association(ev: DataFrame) -> DataFrame:
    """For each two categories that a user has bought: buyers of each and of both, confidence, lift.

    A basket is the set of categories that a user has bought, null left out.  Every pair of a
    basket counts.  A large basket is cut into parts, and each two of its parts are paired in a
    task of their own; pairs are counted there before they are shuffled.
    """
    spark = ev.sparkSession
    bought = filter_behavior(ev, "buy").where("category_id is not null").select("user_id", "category_id").distinct()
    bought = materialize(spark, bought, "bought-categories")
    baskets = (bought.groupBy("user_id").agg(F.sort_array(F.collect_set("category_id")).alias("all"))
               .where(F.size("all") > 1))
    starts = F.sequence(F.lit(1), F.size("all"), F.lit(BASKET_PART))
    tiles = (baskets.withColumn("i", F.explode(starts)).withColumn("j", F.explode(starts)).where("i <= j")
             .select("user_id", "i", "j", F.slice("all", F.col("i"), BASKET_PART).alias("left"),
                     F.slice("all", F.col("j"), BASKET_PART).alias("right"))
             .repartition("user_id", "i", "j"))
    pairs = (tiles.select(F.explode("left").alias("category_a"), "right")
             .select("category_a", F.explode("right").alias("category_b")).where("category_a < category_b")
             .groupBy("category_a", "category_b").agg(F.count("*").alias("buyers_both")))

    buyers = bought.groupBy("category_id").agg(F.count("*").alias("buyers"))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("category_id").alias(f"category_{side}"),
                                         F.col("buyers").alias(f"buyers_{side}")), f"category_{side}")
    everyone = bought.agg(F.count_distinct("user_id")).scalar()
    both, a, b = F.col("buyers_both"), F.col("buyers_a"), F.col("buyers_b")
    return pairs.select("category_a", "category_b", "buyers_a", "buyers_b", "buyers_both",
                        (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"),
                        (both.cast("double") * everyone / (a.cast("double") * b)).alias("lift"))


def repurchase_analysis(ev: DataFrame) -> DataFrame:
    """Buyers, those who bought on a second day, their share in percent and the mean days to it.

    One row with scope ``all``, also when nobody bought, and one with scope ``category`` for each
    category.  A user's purchase days are no more than the days of the log, and are merged before
    they are shuffled.
    """
    buys = filter_behavior(ev, "buy").select("user_id", "category_id", "date")
    alone = F.grouping("category_id") == 1
    users = (buys.groupingSets([["user_id", "category_id"], ["user_id"]], "user_id", "category_id")
             .agg(F.sort_array(F.collect_set("date")).alias("days"),
                  F.when(alone, "all").otherwise("category").alias("scope"))
             .where("scope = 'all' or category_id is not null").select("scope", "category_id", "days"))
    nobody = ev.sparkSession.range(1).select(F.lit("all").alias("scope"), F.lit(None).cast("long").alias("category_id"),
                                             F.array().cast("array<date>").alias("days"))
    wait = F.datediff(F.get("days", F.lit(1)), F.get("days", F.lit(0)))
    counts = users.unionByName(nobody).groupBy("scope", "category_id").agg(
        F.count_if(F.size("days") > 0).alias("buyers"), F.count_if(F.size("days") > 1).alias("repeat_buyers"),
        F.avg(wait).alias("days_to_second"))
    rate = F.when(F.col("buyers") == 0, 0.0).otherwise(F.try_divide("repeat_buyers", "buyers") * 100)
    return counts.select("scope", "category_id", "buyers", "repeat_buyers", rate.alias("repurchase_rate"), "days_to_second")


def abandoned_carts(ev: DataFrame) -> DataFrame:
    """Items that a user put in the cart and did not buy at that time or later.

    ``cart_time`` is the latest time the item was put in; ``views_after`` counts the views after
    it.  Carts and purchases reduce to three times for each user and item.  Only those left over
    then meet the views.
    """
    code, ts = F.col("behavior_type"), F.col("timestamp")
    key = ["user_id", "item_id"]
    times = ev.where(code.isin("cart", "buy")).groupBy(*key).agg(
        F.max(F.when(code == "cart", ts)).alias("_cart"), F.max(F.when(code == "buy", ts)).alias("_buy"))
    left = times.where(F.col("_cart").isNotNull() & (F.coalesce("_buy", F.col("_cart") - 1) < F.col("_cart")))
    views = (filter_behavior(ev, "pv").select(*key, "timestamp").join(left, key).where(ts > F.col("_cart"))
             .groupBy(*key).agg(F.count("*").alias("views_after")))
    return left.join(views, key, "left").select(
        *key, epoch_to_time("_cart").alias("cart_time"), F.col("_buy").isNotNull().alias("bought_before"),
        F.coalesce("views_after", F.lit(0)).alias("views_after"))


def purchase_journeys(ev: DataFrame) -> DataFrame:
    """What a user did in a category before each purchase there, since the purchase before.

    Each event belongs to the next purchase in its category, at its own second or later; events
    after the last one belong to none.  ``items_viewed`` counts different items.
    """
    key, code = ["user_id", "category_id"], F.col("behavior_type")
    known = ev.where(F.col("category_id").isNotNull() & code.isin(*CODES)).select(*key, "item_id", "behavior_type", "timestamp")
    ends = filter_behavior(known, "buy").select(*key, "timestamp").distinct()
    # Backwards in time, the next purchase is the latest one before.
    pair = F.struct(*key).alias("pair")
    events = known.join(ends.select(*key).distinct(), key, "left_semi").select(
        pair, "item_id", "behavior_type", (-F.col("timestamp")).alias("at"))
    events = materialize(ev.sparkSession, events, "journey-events")
    placed = with_state(events, ends.select(pair, (-F.col("timestamp")).alias("at"), F.col("timestamp").alias("end")),
                        "pair", "at", "end", JOURNEY_BLOCK).where("end is not null")
    items = placed.groupBy("pair", "end", "item_id").agg(
        *[F.count_if(code == c).alias(c) for c in CODES], F.max("at").alias("_first"))
    journeys = items.groupBy("pair", "end").agg(
        *[F.sum(c).alias(c) for c in CODES], F.count_if(F.col("pv") > 0).alias("items_viewed"), F.max("_first").alias("_first"))
    return journeys.select("pair.*", epoch_to_time("end").alias("buy_time"), F.col("buy").alias("purchases"),
                           F.col("pv").alias("views"), "items_viewed", F.col("fav").alias("favs"),
                           F.col("cart").alias("carts"), (F.col("end") + F.col("_first")).alias("seconds_to_buy"))
