"""Product-category figures: purchases, best sellers, behaviour matrix, funnels.

Category popularity is heavily skewed; every figure here is a ``groupBy`` with
map-side partial aggregation, so a hot category is pre-counted in each task
and ships one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.config import CODES
from cartwheel.functions.labels import is_known
from cartwheel.operators.hourly import conversion


def category_purchases(ev: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Purchase events per non-null category (optionally per extra ``keys``)."""
    return (ev.where((F.col("behavior_type") == "buy") & F.col("category_id").isNotNull())
            .groupBy(*keys, "category_id").agg(F.count(F.lit(1)).alias("purchases")))


def top_categories(ev: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best sellers by purchases (ties by smaller id), numbered from 1.

    A top-k report: each task keeps its best ``k`` rows before one task merges.
    """
    order = [F.desc("purchases"), F.asc("category_id")]
    top = category_purchases(ev).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "category_id", "purchases")


def top_categories_per(purchases: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Top ``k`` categories within each group of ``keys``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(F.desc("purchases"), F.asc("category_id"))
    return (purchases.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k))


def category_behavior_matrix(ev: DataFrame, codes: tuple[str, ...] = CODES) -> DataFrame:
    """Events of each known behaviour per non-null category, zeros filled."""
    code = F.col("behavior_type")
    return (ev.where(is_known(code, codes) & F.col("category_id").isNotNull())
            .groupBy("category_id").agg(*[F.count_if(code == c).alias(c) for c in codes]))


def category_funnel_users(ev: DataFrame, codes: tuple[str, ...] = CODES) -> DataFrame:
    """Distinct users per behaviour step within each non-null category.

    Events first collapse to distinct (category, user, code) triples, which
    dedups repeated behaviour map-side; then one count per category.
    """
    code = F.col("behavior_type")
    triples = (ev.where(is_known(code, codes) & F.col("category_id").isNotNull())
               .select("category_id", "user_id", "behavior_type").distinct())
    return triples.groupBy("category_id").agg(
        *[F.count_if(code == c).alias(f"{c}_users") for c in codes])


def category_conversion(ev: DataFrame) -> DataFrame:
    """Purchases per hundred views for each category with a view or a purchase."""
    code = F.col("behavior_type")
    return (ev.where(code.isin("pv", "buy") & F.col("category_id").isNotNull())
            .groupBy("category_id")
            .agg(F.count_if(code == "pv").alias("pv"), F.count_if(code == "buy").alias("buy"))
            .withColumn("conversion", conversion()))
