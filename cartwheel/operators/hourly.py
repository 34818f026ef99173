"""Hour-of-day profiles: event counts per hour and behaviour, peaks, coupon hour.

Every count is one ``groupBy`` with conditional counts; the hour has 24 values,
so results are tiny and partial aggregation absorbs any skew before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartwheel.config import CODES
from cartwheel.functions.labels import is_known


def _code_counts(codes: tuple[str, ...]):
    code = F.col("behavior_type")
    return [F.count_if(code == c).alias(c) for c in codes]


def hourly_counts(ev: DataFrame, codes: tuple[str, ...] = CODES) -> DataFrame:
    """Events per hour and behaviour label, pooled over days (long form)."""
    return (ev.where(is_known(F.col("behavior_type"), codes))
            .groupBy("hour", "behavior_name").agg(F.count(F.lit(1)).alias("n")))


def hourly_matrix(ev: DataFrame, codes: tuple[str, ...] = CODES) -> DataFrame:
    """Hour x behaviour event counts, one column per code, zeros filled.

    Only hours with at least one known-code event appear.
    """
    return (ev.where(is_known(F.col("behavior_type"), codes))
            .groupBy("hour").agg(*_code_counts(codes)))


def peaks_of_matrix(rows: list[Row]) -> dict[str, int]:
    """Busiest view and purchase hour (earliest on ties) and the hour before the latter."""
    out = {}
    for code in ("pv", "buy"):
        top = max(rows, key=lambda r: (r[code], -r["hour"]), default=None)
        if top is not None and top[code]:
            out[f"{code}_peak"] = top["hour"]
    if "buy_peak" in out:
        out["push_hour"] = (out["buy_peak"] - 1) % 24
    return out


def hourly_counts_by_date(ev: DataFrame, codes: tuple[str, ...] = CODES) -> DataFrame:
    """Events per date, hour and known behaviour, one column per code."""
    return (ev.where(is_known(F.col("behavior_type"), codes))
            .groupBy("date", "hour").agg(*_code_counts(codes)))


def peak_hours(ev: DataFrame, codes: tuple[str, ...] = ("pv", "buy"),
               keys: tuple[str, ...] = ()) -> DataFrame:
    """Busiest hour per code (earliest hour wins ties), with its event count.

    ``keys`` groups the peaks further, for example by report request.
    A code without events has no row.
    """
    per_hour = (ev.where(F.col("behavior_type").isin(*codes))
                .groupBy(*keys, "behavior_type", "hour").agg(F.count(F.lit(1)).alias("n")))
    best = F.max_by(F.struct("hour", "n"), F.struct(F.col("n"), -F.col("hour")))
    return (per_hour.groupBy(*keys, "behavior_type").agg(best.alias("_b"))
            .select(*keys, "behavior_type", F.col("_b.hour").cast("int").alias("peak_hour"),
                    F.col("_b.n").alias("n")))


def coupon_push_hour(peaks: DataFrame, code: str = "buy") -> DataFrame:
    """The hour before the purchase peak (a midnight peak gives 23)."""
    return (peaks.where(F.col("behavior_type") == code)
            .select(F.col("peak_hour").alias("buy_peak"), F.col("n").alias("buy_events"),
                    F.pmod(F.col("peak_hour") - 1, F.lit(24)).cast("int").alias("push_hour")))


def conversion(buy: str = "buy", pv: str = "pv"):
    """``buy / pv * 100``, unrounded; 0.0 when there are no views."""
    return F.when(F.col(pv) == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(buy), F.col(pv)) * 100)


def hourly_conversion(ev: DataFrame) -> DataFrame:
    """Purchases per hundred views for each hour with a view or a purchase."""
    return (ev.where(F.col("behavior_type").isin("pv", "buy"))
            .groupBy("hour").agg(*_code_counts(("pv", "buy")))
            .withColumn("conversion", conversion()))
