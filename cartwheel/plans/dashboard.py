"""Jobs for date-range report requests: KPIs, funnels, peaks, best sellers, reports.

Every request in ``report_windows`` is answered in one job.  Before anything
else the requests are reduced to the dates that any of them selects, at most those of
the log window.  Their raw-time bounds reach the Parquet scan, so only they are read.  The events are then
reduced once to a compact activity table, written to the work folder, from
which every figure is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.config import AS_OF, WINDOW_END, WINDOW_START
from cartwheel.functions.time import window_epoch_bounds
from cartwheel.operators import ranges, reports, rfm
from cartwheel.plans.behavior import write_events
from cartwheel.plans.common import cleaned_log
from cartwheel.session import new_run_dir
from cartwheel.sources.tables import report_windows, stored_user_summary


def _requests_and_events(spark: SparkSession, data_dir: str
                         ) -> tuple[ranges.RequestPlan, DataFrame]:
    plan = ranges.RequestPlan(report_windows(spark, data_dir), WINDOW_START, WINDOW_END)
    if not plan.spans:
        return plan, cleaned_log(spark, data_dir).limit(0)
    ev = cleaned_log(spark, data_dir, plan.spans[0][0], plan.spans[-1][1])
    wanted = F.lit(False)
    for first, last in plan.spans:
        wanted = wanted | F.col("timestamp").between(*window_epoch_bounds(first, last, "UTC"))
    return plan, ev.where(wanted) if len(plan.spans) > 1 else ev


def request_activity_table(spark: SparkSession, ev: DataFrame) -> DataFrame:
    """Write the compact request activity once and read it back.

    Every per-request figure reads this table instead of the events, so the
    event log is scanned once per job, and a lost executor recomputes from the
    written table rather than from the log.  It is partitioned by grouping set,
    so each figure reads only its set's files.
    """
    path = new_run_dir(spark, "request-activity")
    ranges.request_activity(ev).write.partitionBy("_set").parquet(path)
    return spark.read.schema(ranges.ACTIVITY_SCHEMA).parquet(path)


def _inputs(spark: SparkSession, data_dir: str
            ) -> tuple[DataFrame, DataFrame, DataFrame, ranges.RequestPlan]:
    plan, ev = _requests_and_events(spark, data_dir)
    return plan.windows, ev, request_activity_table(spark, ev), plan


def _literal_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.user_rfm(stored_user_summary(spark, data_dir), AS_OF, "literal")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, views, purchases, conversion and retention per request."""
    windows, ev, activity, plan = _inputs(spark, data_dir)
    return ranges.dashboard_kpis(ev, windows, activity=activity, plan=plan)


def funnel_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-step funnel and rates per request."""
    windows, ev, activity, plan = _inputs(spark, data_dir)
    return ranges.funnel_by_window(ev, windows, activity=activity, plan=plan)


def top_categories_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling categories per request."""
    windows, ev, activity, plan = _inputs(spark, data_dir)
    return ranges.top_categories_by_window(ev, windows, 3, activity=activity, plan=plan)


def retention_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day retention within each request's range."""
    windows, ev, activity, plan = _inputs(spark, data_dir)
    return ranges.retention_by_window(ev, windows, activity=activity, plan=plan)


def peak_hours_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest view and purchase hour per request."""
    windows, ev, activity, plan = _inputs(spark, data_dir)
    return ranges.peak_hours_by_window(ev, windows, activity=activity, plan=plan)


def hourly_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day event counts per known behaviour for each request's range."""
    windows, ev, activity, plan = _inputs(spark, data_dir)
    return ranges.hourly_by_window(ev, windows, activity=activity, plan=plan)


def page_of_stored_events(spark: SparkSession, events: DataFrame, windows: DataFrame,
                          summary: DataFrame) -> DataFrame:
    """The dashboard page of each request over the stored ``user_behavior`` table.

    Only the dates that a request covers are read: the table is partitioned by date.
    """
    plan = ranges.RequestPlan(windows, WINDOW_START, WINDOW_END)
    wanted = F.lit(False)
    for first, last in plan.spans:
        wanted = wanted | F.col("date").between(F.lit(first), F.lit(last))
    ev = events.where(wanted)
    return reports.dashboard_page(ev, windows, rfm.user_rfm(summary, AS_OF, "literal"),
                                  activity=request_activity_table(spark, ev), plan=plan)


def dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned log as ``user_behavior`` and answer every request's page from it."""
    return page_of_stored_events(spark, write_events(spark, cleaned_log(spark, data_dir)),
                                 report_windows(spark, data_dir), stored_user_summary(spark, data_dir))


def insight_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact handed to the insight writer, one row per request."""
    windows, ev, activity, plan = _inputs(spark, data_dir)
    return reports.insight_brief(ev, windows, _literal_rfm(spark, data_dir),
                                 activity=activity, plan=plan)


def report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's figures per request as one long table of sections."""
    windows, ev, activity, plan = _inputs(spark, data_dir)
    return reports.report_table(ev, windows, _literal_rfm(spark, data_dir),
                                activity=activity, plan=plan)


def insight_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key insights and advice in Chinese Markdown per request, from its brief."""
    return reports.insight_markdown(insight_brief(spark, data_dir))
