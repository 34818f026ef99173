"""Jobs over the raw event log: cleaning, accounting, funnels, hours, users, categories.

Each job takes a session and the folder holding the tables, reads the raw log
``behavior_log``, cleans it to the nine-day window and returns its result as a
lazy DataFrame.  ``clean_behavior_log`` also keeps the cleaned events as the
``user_behavior`` table, partitioned by date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.config import WINDOW_END, WINDOW_START
from cartwheel.operators import (accounts, approx, categories, cleaning, funnel, hourly, kpis, retention,
                                 sessions, summary)
from cartwheel.plans.common import (cleaned_log, default_store, report, show_reports,
                                    write_by_date)
from cartwheel.sources.logs import merge_deliveries, scan_csv, scan_export
from cartwheel.sources.tables import EVENT_SCHEMA, RAW_SCHEMA, behavior_log


def write_events(spark: SparkSession, ev: DataFrame, store_root: str | None = None) -> DataFrame:
    """Keep cleaned events as a new version of ``user_behavior`` (partitioned by date).

    Row counts and the behaviour distribution are observed during the write
    itself, so reporting costs no extra pass.  Returns the written table.
    """
    code = F.col("behavior_type")
    obs = Observation("user_behavior")
    observed = ev.observe(obs, F.count(F.lit(1)).alias("cleaned"),
                          *[F.count_if(code == c).alias(c) for c in ("pv", "fav", "cart", "buy")])
    store = default_store(spark, store_root)
    path = write_by_date(store, "user_behavior", observed)
    report("user_behavior", path=path, **obs.get)
    return read_events(spark, path)


def read_events(spark: SparkSession, path: str, start: _dt.date | None = None,
                end: _dt.date | None = None) -> DataFrame:
    """A stored ``user_behavior`` version, optionally only dates from start on, up to end, or both.

    The date filter prunes partitions: only the folders of those dates are read.
    """
    df = spark.read.schema(EVENT_SCHEMA).parquet(path)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df.select(*cleaning.EVENT_COLUMNS)


def clean_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw log and replace ``user_behavior`` with it; returns the table."""
    raw = behavior_log(spark, data_dir)
    obs = Observation("raw_log")
    raw = raw.observe(obs, F.count(F.lit(1)).alias("raw"))
    out = write_events(spark, cleaning.clean_events(raw))
    report("raw_log", **obs.get)
    return out


def import_logs(spark: SparkSession, csv: str | None = None, export: str | None = None,
                start: _dt.date = WINDOW_START, end: _dt.date = WINDOW_END, tz: str = "UTC",
                store_root: str | None = None) -> DataFrame:
    """Import a log from CSV files, a document export or both, and replace ``user_behavior``.

    Keeps the dates ``start`` to ``end``.  Reports the raw records of each source, the cleaned
    rows and the behaviour distribution.  Events that both sources deliver are not doubled.
    Returns the written table.
    """
    sources = {name: scan(spark, path) for name, scan, path in
               (("csv", scan_csv, csv), ("export", scan_export, export)) if path}
    if not sources:
        raise ValueError("no CSV files and no export to import")
    seen = {name: Observation(f"raw_{name}") for name in sources}
    raw = [cleaning.filter_required_ids(cleaning.filter_time_window(
        rows.observe(seen[name], F.count(F.lit(1)).alias("rows")), start, end, tz)) for name, rows in sources.items()]
    out = write_events(spark, cleaning.clean_events(raw[0] if len(raw) == 1 else merge_deliveries(raw), start, end, tz),
                       store_root)
    report("raw_records", **{name: obs.get["rows"] for name, obs in seen.items()})
    return out


def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, cleaned rows and distinct cleaned users."""
    return cleaning.row_counts(behavior_log(spark, data_dir))


def cleaning_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row accounted for: kept, or the first rule that drops it."""
    return cleaning.cleaning_drop_reasons(behavior_log(spark, data_dir))


def behavior_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events per known behaviour, largest first."""
    return cleaning.behavior_distribution(cleaned_log(spark, data_dir))


def unknown_behavior_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes outside the four known ones, with events and users."""
    return cleaning.unknown_behavior_codes(cleaned_log(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events that occur more than once with identical values."""
    return cleaning.duplicate_events(cleaned_log(spark, data_dir))


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred cleaned events in a fixed order, for display."""
    return cleaning.preview_events(cleaned_log(spark, data_dir), 100)


def date_range_events(spark: SparkSession, data_dir: str,
                      start: _dt.date = _dt.date(2017, 11, 30),
                      end: _dt.date = _dt.date(2017, 12, 1)) -> DataFrame:
    """Cleaned events of one date range, as the dashboard loads them.

    The range narrows the cleaning window itself, so the raw-time bounds reach
    the Parquet scan; on the stored table ``read_events`` prunes date folders.
    """
    if start > end:
        return cleaned_log(spark, data_dir).limit(0)
    lo, hi = max(start, WINDOW_START), min(end, WINDOW_END)
    if lo > hi:
        return cleaned_log(spark, data_dir).limit(0)
    return cleaned_log(spark, data_dir, lo, hi)


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user counts of each behaviour and last purchase time."""
    return summary.user_summary(cleaned_log(spark, data_dir))


def user_step_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, whether each of the four behaviours occurs."""
    return summary.user_step_flags(cleaned_log(spark, data_dir))


def funnel_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per funnel step, step rates and the low-purchase alert."""
    return funnel.funnel_analysis(cleaned_log(spark, data_dir))


def funnel_of_stored_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The funnel over a stored ``user_behavior`` table instead of the raw log."""
    return funnel.funnel_analysis(read_events(spark, events_path))


def hourly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour x behaviour matrix; the peaks and coupon hour are reported alongside.

    The matrix has at most 24 rows, so the peaks are read off it instead of the log.
    """
    matrix = hourly.hourly_matrix(cleaned_log(spark, data_dir))
    rows = matrix.toArrow()
    report("hourly", **hourly.peaks_of_matrix(rows.to_pylist()))
    return spark.createDataFrame(rows, matrix.schema)


def report_peaks(ev: DataFrame) -> dict:
    """Report the view and purchase peak hours and the coupon push hour.

    At most 24 rows, one for each hour, come back to the driver.
    """
    figures = hourly.peaks_of_matrix(hourly.hourly_matrix(ev).collect())
    report("hourly", **figures)
    return figures


def hourly_report(spark: SparkSession, data_dir: str) -> dict:
    """Peak view and purchase hours and the coupon push hour of the raw log."""
    return report_peaks(cleaned_log(spark, data_dir))


def hourly_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and behaviour label, long form."""
    return hourly.hourly_counts(cleaned_log(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest hour for views and for purchases."""
    return hourly.peak_hours(cleaned_log(spark, data_dir))


def coupon_push_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour before the purchase peak."""
    return hourly.coupon_push_hour(hourly.peak_hours(cleaned_log(spark, data_dir), ("buy",)))


def hourly_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per date and hour for each known behaviour."""
    return hourly.hourly_counts_by_date(cleaned_log(spark, data_dir))


def hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per hundred views for each hour."""
    return hourly.hourly_conversion(cleaned_log(spark, data_dir))


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, views, purchases and conversion."""
    return kpis.kpi_totals(cleaned_log(spark, data_dir))


def kpis_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers for each day."""
    return kpis.kpis_by_date(cleaned_log(spark, data_dir))


def formatted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers and retention as display strings."""
    return kpis.formatted_kpis(cleaned_log(spark, data_dir))


def user_active_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first active date and active dates."""
    return retention.user_active_dates(cleaned_log(spark, data_dir))


def next_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of users active again the day after their first day."""
    return retention.next_day_retention(cleaned_log(spark, data_dir))


def retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day retention per first-date cohort."""
    return retention.retention_by_cohort(cleaned_log(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-date cohort active again 1 to 7 days after its first day."""
    return retention.retention_curve(cleaned_log(spark, data_dir), 7)


def crawler_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts active for 24 hours on end, and their share of all views."""
    return accounts.crawler_accounts(cleaned_log(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits, which end after half an hour without an event."""
    return sessions.user_sessions(cleaned_log(spark, data_dir))


def new_users_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users and first-seen users."""
    return retention.new_users_by_date(cleaned_log(spark, data_dir))


def category_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events per category."""
    return categories.category_purchases(cleaned_log(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling categories."""
    return categories.top_categories(cleaned_log(spark, data_dir), 5)


def category_behavior_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-behaviour event counts per category."""
    return categories.category_behavior_matrix(cleaned_log(spark, data_dir))


def category_funnel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per behaviour step within each category."""
    return categories.category_funnel_users(cleaned_log(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per hundred views for each category."""
    return categories.category_conversion(cleaned_log(spark, data_dir))


def approx_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers with estimated distinct users."""
    return approx.approx_kpi_totals(cleaned_log(spark, data_dir))


def approx_funnel_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel with estimated distinct users per step."""
    return approx.approx_funnel_users(cleaned_log(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per day."""
    return approx.approx_daily_users(cleaned_log(spark, data_dir))


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best sellers; exact counts, so within any stated error bound."""
    return approx.approx_top_categories(cleaned_log(spark, data_dir), 5)


def main(argv: list[str] | None = None) -> None:
    """Command line: clean a raw log into the store, or report over stored events."""
    import argparse

    from cartwheel.session import build_session
    parser = argparse.ArgumentParser(description="Clean the event log and report on it.")
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="clean a raw log table into user_behavior")
    clean.add_argument("--log", help="raw log table (Parquet)")
    clean.add_argument("--csv", help="headerless five-field CSV file or folder of such files")
    clean.add_argument("--export", help="document export, one JSON document a line")
    clean.add_argument("--store", default=None, help="root of the versioned table store")
    clean.add_argument("--start", type=_dt.date.fromisoformat, default=WINDOW_START)
    clean.add_argument("--end", type=_dt.date.fromisoformat, default=WINDOW_END)
    clean.add_argument("--tz", default="UTC")
    for name in ("funnel", "hourly"):
        cmd = sub.add_parser(name, help=f"{name} report over a stored user_behavior table")
        cmd.add_argument("--events", default=None, help="user_behavior folder (default: current)")
        cmd.add_argument("--store", default=None, help="root of the versioned table store")
        cmd.add_argument("--start", type=_dt.date.fromisoformat, help="first date to read")
        cmd.add_argument("--end", type=_dt.date.fromisoformat, help="last date to read")
    args = parser.parse_args(argv)
    if args.command == "clean" and bool(args.log) == bool(args.csv or args.export):
        parser.error("clean reads either --log, or --csv and --export")
    show_reports()
    spark = build_session()
    if args.command == "clean":
        if args.csv or args.export:
            import_logs(spark, args.csv, args.export, args.start, args.end, args.tz, args.store)
        else:
            raw = spark.read.schema(RAW_SCHEMA).parquet(args.log)
            write_events(spark, cleaning.clean_events(raw, args.start, args.end, args.tz), args.store)
        return
    events = args.events or default_store(spark, args.store).current("user_behavior")
    if events is None:
        raise SystemExit("no user_behavior table yet; run the clean command first")
    ev = read_events(spark, events, args.start, args.end)
    if args.command == "funnel":
        funnel.funnel_analysis(ev).orderBy("step_no").show(truncate=False)
    else:
        hourly.hourly_matrix(ev).orderBy("hour").show(24, truncate=False)
        print(report_peaks(ev))


if __name__ == "__main__":
    main()
