"""RFM scoring of users, segment figures and marketing actions.

R is the number of days from the last purchase to the reference date (999
without one); F and M are both the purchase count.  R is ranked ascending and
F descending over all users, with ties sharing the lowest rank; a score comes
from ``ceil(5 * rank / largest rank)``.  See ``cartwheel.functions.rfm`` for the
``literal`` and ``corrected`` rule sets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.config import AS_OF, SEGMENT_ACTIONS
from cartwheel.functions import rfm as rfmx
from cartwheel.functions.labels import segment_label
from cartwheel.functions.time import coerce_timestamp
from cartwheel.operators.ranking import bucket_edges, with_bucket, with_min_rank
from cartwheel.operators.summary import SUMMARY_COLUMNS

RFM_COLUMNS = SUMMARY_COLUMNS + ["R", "F", "M", "R_score", "F_score", "M_score", "RFM_score",
                                 "segment", "user_segment"]


def rfm_values(summary: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Add R (recency days), F and M (purchase count, null as 0).

    The purchase time is parsed leniently, so a stored text value that is not a
    time counts as no purchase instead of failing the job.
    """
    frequency = rfmx.frequency(F.col("buy_count"))
    last_buy = coerce_timestamp(F.col("last_buy_time"))
    return summary.withColumns({"R": rfmx.recency_days(last_buy, as_of),
                                "F": frequency, "M": frequency})


def with_buckets(values: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_rb`` and ``_fb``: the quintile buckets of R (ascending) and F (descending)."""
    r_edges = bucket_edges(values, "R", ascending=True, keys=keys)
    f_edges = bucket_edges(values, "F", ascending=False, keys=keys)
    out = with_bucket(values, r_edges, "R", "_rb", keys)
    return with_bucket(out, f_edges, "F", "_fb", keys)


def score_and_segment(bucketed: DataFrame, mode: str) -> DataFrame:
    """Add scores, the RFM code, the segment code and its label for ``mode``."""
    r, f, m = rfmx.scores(F.col("_rb"), F.col("_fb"), mode)
    seg = rfmx.segment(r, f, m, mode, frequency_value="F")
    return bucketed.withColumns({
        "R_score": r, "F_score": f, "M_score": m, "RFM_score": rfmx.rfm_code(r, f, m),
        "segment": seg, "user_segment": segment_label(seg)})


def user_rfm(summary: DataFrame, as_of: _dt.date = AS_OF, mode: str = "literal") -> DataFrame:
    """Every user of ``summary`` with R, F, M, scores, code and segment."""
    scored = score_and_segment(with_buckets(rfm_values(summary, as_of)), mode)
    return scored.select(*RFM_COLUMNS)


def rfm_ranks(summary: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per user: R, F, their minimum ranks and rank / largest rank."""
    values = rfm_values(summary, as_of).select("user_id", "R", "F")
    out = with_min_rank(values, "R", True, "r_rank", "r_fraction")
    out = with_min_rank(out, "F", False, "f_rank", "f_fraction")
    return out.select("user_id", "R", "F", F.col("r_rank").cast("bigint"),
                      F.col("f_rank").cast("bigint"), "r_fraction", "f_fraction")


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Users per segment with its label, largest first."""
    return (rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("users"))
            .select("segment", segment_label(F.col("segment")).alias("user_segment"), "users")
            .orderBy(F.desc("users"), "segment"))


def _with_total(counts: DataFrame) -> DataFrame:
    """Add ``_total``, the sum of ``users`` over all rows of a segment table.

    A segment table has at most six rows, so an unpartitioned window is cheap.
    """
    return counts.withColumn("_total", F.sum("users").over(Window.partitionBy()))


def segment_shares(rfm: DataFrame) -> DataFrame:
    """Users per segment and their share of all users in percent."""
    counts = _with_total(rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("users")))
    share = (F.col("users") / F.col("_total") * 100).alias("share")
    return (counts.select("segment", "users", share)
            .orderBy(F.desc("users"), "segment"))


def high_value_ratio(rfm: DataFrame) -> DataFrame:
    """Stored users, high-value users and their percentage (0.0 without users)."""
    counts = rfm.agg(F.count(F.lit(1)).alias("users"),
                     F.count_if(F.col("segment") == "high_value").alias("high_value_users"))
    ratio = F.when(F.col("users") == 0, F.lit(0.0)).otherwise(
        F.try_divide(F.col("high_value_users"), F.col("users")) * 100)
    return counts.withColumn("high_value_ratio", ratio)


def _action_for(segment, users, total):
    expr = None
    for seg, action, share in SEGMENT_ACTIONS:
        cond = (segment == seg) & (users > F.lit(share) * total)
        expr = F.when(cond, action) if expr is None else expr.when(cond, action)
    return expr


def segment_advice(rfm: DataFrame) -> DataFrame:
    """Marketing actions whose segment-size conditions hold, one row per action."""
    counts = _with_total(rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("users")))
    action = _action_for(F.col("segment"), F.col("users"), F.col("_total"))
    fired = counts.withColumn("action", action)
    return fired.where(F.col("action").isNotNull()).select("segment", "users", "action")


def campaign_targets(rfm: DataFrame) -> DataFrame:
    """Users whose segment's marketing action fires, with the action.

    Segment sizes reduce to at most six rows; the firing segments are then
    broadcast back onto the users, so no segment is gathered into one task.
    """
    actions = segment_advice(rfm).select("segment", "action")
    return rfm.select("user_id", "segment").join(F.broadcast(actions), "segment", "inner") \
        .select("user_id", "segment", "action")


def rfm_code_counts(rfm: DataFrame) -> DataFrame:
    """Users per three-digit RFM code."""
    return rfm.groupBy("RFM_score").agg(F.count(F.lit(1)).alias("users"))


def rfm_mode_crosstab(summary: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Users counted by literal segment against corrected segment.

    Both modes share the same ranks and buckets, so one scoring pass serves both.
    """
    bucketed = with_buckets(rfm_values(summary, as_of))
    lit_r, lit_f, lit_m = rfmx.scores(F.col("_rb"), F.col("_fb"), "literal")
    cor_r, cor_f, cor_m = rfmx.scores(F.col("_rb"), F.col("_fb"), "corrected")
    both = bucketed.select(
        rfmx.segment(lit_r, lit_f, lit_m, "literal").alias("segment_literal"),
        rfmx.segment(cor_r, cor_f, cor_m, "corrected", F.col("F")).alias("segment_corrected"))
    return both.groupBy("segment_literal", "segment_corrected").agg(
        F.count(F.lit(1)).alias("users"))


def daily_rfm_values(ev: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """R, F and M per user and as-of day ``start..end``, as if the log ended that day.

    Per user and active date: purchases that day.  A running sum per user
    (at most one row per day of the window, so bounded even for a crawler)
    gives the state after each active date; the state holds until the user's
    next active date, so each state row expands to the as-of days it covers.
    Users appear from their first active day on.
    """
    daily = ev.groupBy("user_id", "date").agg(
        F.count_if(F.col("behavior_type") == "buy").alias("_buys"))
    by_user = Window.partitionBy("user_id").orderBy("date")
    running = by_user.rowsBetween(Window.unboundedPreceding, 0)
    state = daily.withColumns({
        "F": F.sum("_buys").over(running),
        "_last_buy": F.max(F.when(F.col("_buys") > 0, F.col("date"))).over(running),
        "_until": F.coalesce(F.date_sub(F.lead("date").over(by_user), 1), F.lit(end))})
    first_day = F.greatest(F.col("date"), F.lit(start))
    last_day = F.least(F.col("_until"), F.lit(end))
    covered = (state.where(first_day <= last_day)
               .withColumn("as_of", F.explode(F.sequence(first_day, last_day))))
    f = F.col("F").cast("bigint")
    return covered.select(
        "user_id", "as_of",
        F.coalesce(F.datediff(F.col("as_of"), F.col("_last_buy")), F.lit(999))
        .cast("int").alias("R"),
        f.alias("F"), f.alias("M"))


def segment_sizes_by_day(values: DataFrame, mode: str = "literal") -> DataFrame:
    """Users per (as_of, segment), scoring each as-of day with its own quintile edges."""
    scored = score_and_segment(with_buckets(values, keys=("as_of",)), mode)
    return scored.groupBy("as_of", "segment").agg(F.count(F.lit(1)).alias("users"))


def daily_rfm_snapshots(ev: DataFrame, start: _dt.date, end: _dt.date,
                        mode: str = "literal") -> DataFrame:
    """Segment sizes recomputed for each day ``start..end`` as if the log ended then.

    The per-day values feed the scoring and both rank histograms; a job that
    runs on a large log should write them once (``cartwheel.plans.segments``
    does) so the log is read once.
    """
    return segment_sizes_by_day(daily_rfm_values(ev, start, end), mode)
