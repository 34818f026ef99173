"""The four-step behaviour funnel: distinct users per step and step rates.

Steps are independent: a user counts in a step when they did that behaviour at
all, with no order or earlier step required.  Distinct users come from per-user
flags (one shuffle on user_id with map-side pre-aggregation), then a global
count; the four steps become rows with an unpivot of the one-row result, so
rates need no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.config import BEHAVIOR_LABELS, CODES, PURCHASE_ALERT_HUNDREDTHS
from cartwheel.functions.fmt import percent_hundredths
from cartwheel.operators.summary import user_step_flags


def step_rate(users: Column, previous: Column) -> Column:
    """``users / previous * 100``; 0.0 when the previous step has no users."""
    return F.when(previous == 0, F.lit(0.0)).otherwise(F.try_divide(users, previous) * 100)


def alert_below(users: Column, previous: Column,
                threshold_hundredths: int = PURCHASE_ALERT_HUNDREDTHS) -> Column:
    """True when the rate, rounded half up to hundredths, is below the threshold.

    Rounding is exact integer arithmetic: ``(20000 * users + prev) div (2 * prev)``.
    An empty previous step has rate 0, so the alert fires.
    """
    return F.when(previous == 0, F.lit(True)).otherwise(
        percent_hundredths(users, previous) < threshold_hundredths)


def funnel_counts(flags: DataFrame, codes: tuple[str, ...] = CODES) -> DataFrame:
    """One row with the number of users per step, columns named by code."""
    return flags.agg(*[F.count_if(F.col(f"has_{c}")).alias(c) for c in codes])


def funnel_rows(wide: DataFrame, codes: tuple[str, ...] = CODES,
                with_alert: bool = True) -> DataFrame:
    """Turn one row of step users (columns named by code) into step rows with rates."""
    cols = []
    for i, code in enumerate(codes):
        users = F.col(code)
        rate = F.lit(None).cast("double") if i == 0 else step_rate(users, F.col(codes[i - 1]))
        alert = F.lit(False)
        if with_alert and i == len(codes) - 1 and i > 0:
            alert = alert_below(users, F.col(codes[i - 1]))
        cols.append(F.struct(F.lit(i + 1).alias("step_no"), F.lit(code).alias("step"),
                             F.lit(BEHAVIOR_LABELS.get(code)).alias("step_name"),
                             users.cast("bigint").alias("users"), rate.alias("rate"),
                             alert.alias("alert")))
    rows = wide.select(F.explode(F.array(*cols)).alias("s")).select("s.*")
    if not with_alert:
        rows = rows.drop("alert")
    return rows


def funnel_analysis(ev: DataFrame, codes: tuple[str, ...] = CODES) -> DataFrame:
    """Users per step, step-to-step rates and the low-purchase alert, four rows."""
    return funnel_rows(funnel_counts(user_step_flags(ev, codes), codes), codes)
