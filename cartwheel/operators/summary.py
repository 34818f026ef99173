"""Per-user summaries of cleaned events, and merging them into stored state.

All per-user work is one ``groupBy("user_id")`` whose partial aggregation runs
before the shuffle, so a user holding a large share of all events (a crawler)
sends one pre-aggregated row per task, not its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.config import CODES

SUMMARY_COLUMNS = ["user_id", "pv_count", "fav_count", "cart_count", "buy_count",
                   "last_buy_time"]
SUMMARY_VALUES = SUMMARY_COLUMNS[1:]


def user_summary(ev: DataFrame) -> DataFrame:
    """Per user: events of each exact code and the time of the last purchase.

    Users with only unknown codes get zero counts and a null purchase time.
    """
    code = F.col("behavior_type")
    return ev.groupBy("user_id").agg(
        F.count_if(code == "pv").alias("pv_count"),
        F.count_if(code == "fav").alias("fav_count"),
        F.count_if(code == "cart").alias("cart_count"),
        F.count_if(code == "buy").alias("buy_count"),
        F.max(F.when(code == "buy", F.col("time"))).alias("last_buy_time"),
    )


def user_step_flags(ev: DataFrame, codes: tuple[str, ...] = CODES) -> DataFrame:
    """Per user: whether each known behaviour occurs at least once."""
    code = F.col("behavior_type")
    return ev.groupBy("user_id").agg(
        *[(F.count_if(code == c) > 0).alias(f"has_{c}") for c in codes])


def upsert_summary(stored: DataFrame, new: DataFrame, key: str = "user_id") -> DataFrame:
    """Merge a new summary batch into stored rows by ``key``.

    A user in the batch takes the batch row entirely, even with lower counts or
    a null purchase time; stored users missing from the batch keep their row.
    """
    new = new.select(*SUMMARY_COLUMNS)
    kept = stored.select(*SUMMARY_COLUMNS).join(new.select(key), key, "left_anti")
    return new.unionByName(kept)


def summary_drift(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Users whose stored summary differs from the recomputed one.

    ``only_log``: no stored row; ``only_stored``: not in the recomputed summary;
    ``changed``: a value column differs (null equal to null).
    """
    s = stored.select(*[F.col(c).alias(f"s_{c}") if c != "user_id" else F.col(c)
                        for c in SUMMARY_COLUMNS], F.lit(True).alias("_in_s"))
    n = new.select(*[F.col(c).alias(f"n_{c}") if c != "user_id" else F.col(c)
                     for c in SUMMARY_COLUMNS], F.lit(True).alias("_in_n"))
    both = s.join(n, "user_id", "full_outer")
    differs = None
    for c in SUMMARY_VALUES:
        d = ~F.col(f"s_{c}").eqNullSafe(F.col(f"n_{c}"))
        differs = d if differs is None else differs | d
    status = (F.when(F.col("_in_s").isNull(), "only_log")
              .when(F.col("_in_n").isNull(), "only_stored")
              .when(differs, "changed"))
    return (both.select("user_id", status.alias("status"),
                        F.col("s_buy_count").alias("stored_buy_count"),
                        F.col("n_buy_count").alias("new_buy_count"))
            .where(F.col("status").isNotNull()))
