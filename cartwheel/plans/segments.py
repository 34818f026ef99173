"""Jobs over user summaries: refresh, drift, RFM scoring and segment figures.

Run as a program to score a stored summary and replace ``user_rfm``::

    python -m cartwheel.plans.segments --summary /data/user_summary.parquet \\
        --store /shared/cartwheel-store --as-of 2017-12-03 --mode corrected
"""

from __future__ import annotations

import argparse
import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.config import AS_OF, SEGMENT_ACTIONS, WINDOW_END, WINDOW_START
from cartwheel.operators import accounts, rfm, summary
from cartwheel.plans.behavior import write_events
from cartwheel.plans.common import cleaned_log, default_store, materialize, report, show_reports
from cartwheel.sources.tables import SUMMARY_SCHEMA, stored_user_summary, table_exists


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_user_summary(spark, data_dir)


def _stored_if_any(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return _stored(spark, data_dir) if table_exists(spark, data_dir, "stored_user_summary") else None


def score_users(spark: SparkSession, summary_df: DataFrame, as_of: _dt.date = AS_OF,
                mode: str = "literal", store_root: str | None = None) -> DataFrame:
    """Score users, replace ``user_rfm`` with the result and report segment figures.

    Returns the written table.
    """
    store = default_store(spark, store_root)
    path = store.write("user_rfm", rfm.user_rfm(summary_df, as_of, mode))
    scored = spark.read.parquet(path)
    # At most six segment rows come back to the driver; shares and advice follow.
    counts = {r["segment"]: r["users"] for r in rfm.segment_counts(scored).collect()}
    total = sum(counts.values())
    shares = {seg: (n, round(n / total * 100, 1)) for seg, n in counts.items()}
    advice = [action for seg, action, share in SEGMENT_ACTIONS
              if counts.get(seg, 0) > share * total]
    report("user_rfm", path=path, mode=mode, segments=shares, advice=advice)
    return scored.select(*rfm.RFM_COLUMNS)


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored user (literal rules) and replace ``user_rfm``."""
    return score_users(spark, _stored(spark, data_dir), AS_OF, "literal")


def rfm_segmentation_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored user with best-is-five scores and corrected rules."""
    return score_users(spark, _stored(spark, data_dir), AS_OF, "corrected")


def rfm_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum ranks and rank fractions of recency and frequency per stored user."""
    return rfm.rfm_ranks(_stored(spark, data_dir), AS_OF)


def _literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.user_rfm(_stored(spark, data_dir), AS_OF, "literal")


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users per literal segment, largest first."""
    return rfm.segment_counts(_literal(spark, data_dir))


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each literal segment's share of stored users."""
    return rfm.segment_shares(_literal(spark, data_dir))


def high_value_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of stored users in the high-value segment."""
    return rfm.high_value_ratio(_literal(spark, data_dir))


def segment_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing actions that fire for the stored users' literal segments."""
    return rfm.segment_advice(_literal(spark, data_dir))


def rfm_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users per three-digit RFM code."""
    return rfm.rfm_code_counts(_literal(spark, data_dir))


def rfm_mode_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users by literal segment against corrected segment."""
    return rfm.rfm_mode_crosstab(_stored(spark, data_dir), AS_OF)


def campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored users that each firing action should reach, by corrected segment.

    The scored users feed both the segment sizes and the target list, so they
    are written once and read twice instead of being scored twice.
    """
    scored = rfm.user_rfm(_stored(spark, data_dir), AS_OF, "corrected")
    return rfm.campaign_targets(materialize(spark, scored, "campaign-scores"))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How active each corrected segment is, and when and what it buys, to time campaigns."""
    scored = rfm.user_rfm(_stored(spark, data_dir), AS_OF, "corrected")
    return accounts.segment_profiles(cleaned_log(spark, data_dir), scored)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal scores and segments; exact histogram ranks meet the error bound."""
    scored = rfm.user_rfm(_stored(spark, data_dir), AS_OF, "literal")
    return scored.select("user_id", "R_score", "F_score", "M_score", "segment")


def daily_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal segment sizes for each day of the window, as if the log ended then.

    The per-user, per-day values are written once and read by the scoring and
    both rank histograms, so the log is scanned once.
    """
    values = rfm.daily_rfm_values(cleaned_log(spark, data_dir), WINDOW_START, WINDOW_END)
    return rfm.segment_sizes_by_day(materialize(spark, values, "daily-rfm-values"), "literal")


def refresh_summary(spark: SparkSession, ev: DataFrame, stored: DataFrame | None,
                    store_root: str | None = None) -> str:
    """Upsert the summary of ``ev`` into ``stored`` and write it as a new version.

    A missing stored summary counts as empty.  The store switches to the new
    version only once its write commits.  Returns the new version's path.
    """
    if stored is None:
        stored = spark.createDataFrame([], SUMMARY_SCHEMA)
    seen = Observation("user_summary")
    merged = summary.upsert_summary(stored, summary.user_summary(ev)).observe(
        seen, F.count(F.lit(1)).alias("users"))
    path = default_store(spark, store_root).write("user_summary", merged)
    report("user_summary", path=path, **seen.get)
    return path


def refresh_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the summary from the cleaned log and upsert it into the stored one."""
    path = refresh_summary(spark, cleaned_log(spark, data_dir), _stored_if_any(spark, data_dir))
    return spark.read.parquet(path).select(*summary.SUMMARY_COLUMNS)


def summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose stored summary differs from the one recomputed from the log."""
    return summary.summary_drift(_stored(spark, data_dir),
                                 summary.user_summary(cleaned_log(spark, data_dir)))


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, upsert the summary and score RFM end to end; returns ``user_rfm``.

    Each stage reads the table the previous stage wrote, which cuts lineage:
    a lost executor recomputes from the last written table, not from the log.
    """
    events = write_events(spark, cleaned_log(spark, data_dir))
    path = refresh_summary(spark, events, _stored_if_any(spark, data_dir))
    merged = spark.read.parquet(path)
    return score_users(spark, merged, AS_OF, "literal")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Score users and replace user_rfm.")
    parser.add_argument("--summary", required=True, help="user summary table (Parquet)")
    parser.add_argument("--store", default=None, help="root of the versioned table store")
    parser.add_argument("--as-of", type=_dt.date.fromisoformat, default=AS_OF)
    parser.add_argument("--mode", choices=["literal", "corrected"], default="literal")
    args = parser.parse_args(argv)
    show_reports()
    from cartwheel.session import build_session
    spark = build_session()
    scored = score_users(spark, spark.read.parquet(args.summary), args.as_of, args.mode,
                         args.store)
    rfm.segment_counts(scored).show(truncate=False)


if __name__ == "__main__":
    main()

