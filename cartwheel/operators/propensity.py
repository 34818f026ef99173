"""How likely each user is to buy on a given day, learned from the days before it."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.config import CODES
from cartwheel.session import materialize

#: Events of so many latest days count as features of their own, beside those of all days.
RECENT_DAYS = (1, 3)


def user_days(ev: DataFrame) -> DataFrame:
    """Events by code of each user and date: no more rows for a user than the log has days."""
    code = F.col("behavior_type")
    return ev.groupBy("user_id", "date").agg(*[F.count_if(code == c).alias(c) for c in CODES])


def features(daily: DataFrame, days: list[_dt.date]) -> DataFrame:
    """What was known of each user before each of ``days``, and whether they ``bought`` on it.

    One row for each day and user with an event before it.  Counts enter as logarithms, so that
    accounts with very many events do not rule the model.
    """
    day = F.explode(F.array(*[F.lit(d) for d in days])).alias("day")
    rows = daily.select("*", day).where("date <= day").withColumn("ago", F.datediff("day", "date"))
    before = F.col("ago") > 0
    sums = [F.sum(F.when(before & (F.col("ago") <= n), F.col(c)).otherwise(0)).alias(f"{c}_{n}")
            for n in RECENT_DAYS for c in CODES]
    sums += [F.sum(F.when(before, F.col(c)).otherwise(0)).alias(f"{c}_all") for c in CODES]
    rows = rows.groupBy("day", "user_id").agg(
        *sums, F.count_if(before).alias("active_days"), F.min(F.when(before, F.col("ago"))).alias("quiet_days"),
        F.max(F.when(~before, F.col("buy"))).alias("_buys")).where("active_days > 0")
    names = [c for c in rows.columns if c not in ("day", "user_id", "_buys")]
    return rows.select("day", "user_id", (F.coalesce("_buys", F.lit(0)) > 0).cast("int").alias("bought"),
                       *[F.log1p(F.col(c)).alias(c) for c in names])


def purchase_propensity(ev: DataFrame, day: _dt.date, learn_days: int = 3) -> DataFrame:
    """``user_id, score``: the chance that each user with an event before ``day`` buys on it.

    A logistic regression learns from the ``learn_days`` dates before ``day``, each seen from
    the days before it, and is then applied to all that happened before ``day``.  Events of
    ``day`` and later are never read.  Without any purchase, or nothing else, to learn from,
    every user has the share of past user-days with a purchase.
    """
    daily = materialize(ev.sparkSession, user_days(ev.where(F.col("date") < F.lit(day))), "user-days")
    past = features(daily, [day - _dt.timedelta(days=n) for n in range(1, learn_days + 1)])
    past = materialize(ev.sparkSession, past, "past-days")
    now = features(daily, [day]).drop("bought")
    share, kinds = past.agg(F.avg("bought"), F.count_distinct("bought")).first()
    if kinds < 2:
        return now.select("user_id", F.lit(float(share or 0)).alias("score"))
    names = [c for c in past.columns if c not in ("day", "user_id", "bought")]
    learned = VectorAssembler(inputCols=names, outputCol="features").transform(past)
    model = LogisticRegression(labelCol="bought", regParam=1e-3, maxIter=50).fit(learned)
    # The weights say it all.  The model object would also carry the session it was trained in.
    total = sum((F.col(c) * float(w) for c, w in zip(names, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("user_id", (1 / (1 + F.exp(-total))).alias("score"))
