"""RFM (recency, frequency, monetary) scalar expressions.

Scores come from a user's minimum rank among all users, divided by the largest
rank, cut into five right-closed bins: ``bucket = ceil(5 * rank / max_rank)``.
The log has no price, so monetary is the purchase count, like frequency.

Two rule sets exist.  ``literal`` keeps the long-standing rules for continuity
with earlier reports: recency scores ``6 - bucket`` but frequency and monetary
score ``bucket``, so frequent buyers score low and the segment names come out
inverted.  ``corrected`` scores all three as ``6 - bucket`` (5 is always best),
tests never-purchased users first and is the one to act on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.config import NO_PURCHASE_RECENCY
from cartwheel.functions.fmt import whole_part

MODES = ("literal", "corrected")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recency_days(last_buy_time: Column | str, as_of: _dt.date) -> Column:
    """Calendar days from the last purchase to ``as_of``; 999 without a purchase."""
    days = F.datediff(F.lit(as_of), F.to_date(_col(last_buy_time)))
    return F.coalesce(days, F.lit(NO_PURCHASE_RECENCY)).cast("int")


def frequency(buy_count: Column | str) -> Column:
    """Purchase count with null as 0 (also used as the monetary value)."""
    return F.coalesce(_col(buy_count), F.lit(0)).cast("bigint")


def quintile_bucket(rank: Column | str, max_rank: Column | str) -> Column:
    """``ceil(5 * rank / max_rank)`` in exact integer arithmetic (1..5)."""
    r, m = _col(rank).cast("decimal(38,0)"), _col(max_rank).cast("decimal(38,0)")
    return whole_part(r * 5 + m - 1, m).cast("int")


def scores(r_bucket: Column | str, f_bucket: Column | str,
           mode: str) -> tuple[Column, Column, Column]:
    """(R_score, F_score, M_score) from the recency and frequency buckets."""
    rb, fb = _col(r_bucket), _col(f_bucket)
    if mode == "literal":
        f_score = fb
    elif mode == "corrected":
        f_score = F.lit(6) - fb
    else:
        raise ValueError(f"unknown RFM mode {mode!r}; expected one of {MODES}")
    return (F.lit(6) - rb).cast("int"), f_score.cast("int"), f_score.cast("int")


def rfm_code(r_score: Column | str, f_score: Column | str, m_score: Column | str) -> Column:
    """The three scores joined into a code such as ``'155'``."""
    return F.concat(_col(r_score).cast("string"), _col(f_score).cast("string"),
                    _col(m_score).cast("string"))


def segment(r_score: Column | str, f_score: Column | str, m_score: Column | str,
            mode: str, frequency_value: Column | str | None = None) -> Column:
    """Segment code chosen by the first matching rule of ``mode``."""
    r, f, m = _col(r_score), _col(f_score), _col(m_score)
    lo_r, hi_r = r.isin(1, 2), r.isin(4, 5)
    fm_top = f.isin(4, 5) & m.isin(4, 5)
    fm_mid = f.isin(1, 2, 3) & m.isin(1, 2, 3)
    fm_low = f.isin(1, 2) & m.isin(1, 2)
    if mode == "literal":
        return (F.when(lo_r & fm_top, "high_value")
                .when(lo_r & fm_mid, "potential")
                .when(hi_r & fm_top, "lapsed_high_value")
                .when(hi_r & fm_low, "low_value")
                .otherwise("general"))
    if mode == "corrected":
        if frequency_value is None:
            raise ValueError("corrected mode needs the frequency value")
        return (F.when(_col(frequency_value) == 0, "never_purchased")
                .when(hi_r & fm_top, "high_value")
                .when(hi_r & fm_mid, "potential")
                .when(lo_r & fm_top, "lapsed_high_value")
                .when(lo_r & fm_low, "low_value")
                .otherwise("general"))
    raise ValueError(f"unknown RFM mode {mode!r}; expected one of {MODES}")
