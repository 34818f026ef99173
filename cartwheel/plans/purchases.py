"""Jobs over purchases: revenue, spending, repeat buyers, cross-selling, carts and propensity.

Each job takes a session and the folder holding ``behavior_log`` and ``item_prices``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.config import WINDOW_END
from cartwheel.operators import propensity, purchases, spending
from cartwheel.plans.common import cleaned_log, materialize
from cartwheel.sources.tables import item_prices


def _priced(spark: SparkSession, data_dir: str, ev: DataFrame) -> DataFrame:
    return spending.priced_purchases(ev, item_prices(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, buyers and spend per buyer for each day, at the prices of the time."""
    ev = cleaned_log(spark, data_dir)
    return spending.daily_revenue(ev, _priced(spark, data_dir, ev))


def rfm_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of all users of the log by recency, frequency and the money they spent."""
    ev = cleaned_log(spark, data_dir)
    values = spending.spend_values(ev, _priced(spark, data_dir, ev))
    return spending.segments_by_spend(materialize(spark, values, "spend-values"))


def category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that the same users buy more often than chance, for cross-selling."""
    return purchases.category_association(cleaned_log(spark, data_dir))


def repurchase_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers come back on another day, and how soon, overall and by category."""
    return purchases.repurchase_analysis(cleaned_log(spark, data_dir))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users looked at in a category before each purchase there."""
    return purchases.purchase_journeys(cleaned_log(spark, data_dir))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """An item's views and purchases in the days around each change of its price."""
    return spending.price_change_effect(cleaned_log(spark, data_dir), item_prices(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items left in the cart, for reminders and coupons."""
    return purchases.abandoned_carts(cleaned_log(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each user is to buy on the last day of the log, learned from the days before."""
    return propensity.purchase_propensity(cleaned_log(spark, data_dir), WINDOW_END)
