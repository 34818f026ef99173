"""Plan shapes: pushed filters, pruned columns, no Python UDFs, no global sorts of users."""

from __future__ import annotations

import os

import pytest

from cartwheel.operators import ranges
from cartwheel.plans import behavior, dashboard, segments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_window_bounds_reach_the_scan(spark, data_dir):
    plan = _plan(behavior.funnel_analysis(spark, data_dir))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,1511568000)" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(behavior.kpi_totals(spark, data_dir))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,behavior_type:string,timestamp:bigint>" in plan


def test_date_range_narrows_the_scan(spark, data_dir):
    plan = _plan(behavior.date_range_events(spark, data_dir))
    assert "GreaterThanOrEqual(timestamp,1512000000)" in plan


@pytest.mark.parametrize("name", ["funnel_analysis", "user_summary", "kpi_totals",
                                  "next_day_retention", "top_categories"])
def test_no_python_udf(spark, data_dir, name):
    plan = _plan(getattr(behavior, name)(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rfm_scoring_does_not_sort_users_globally(spark, data_dir):
    df = segments.rfm_segmentation(spark, data_dir)
    plan = _plan(segments.segment_counts(spark, data_dir))
    # Scores come from a histogram; the only unpartitioned windows run on it.
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan
    assert df.count() > 0


def test_requests_read_only_requested_dates(spark, data_dir):
    plan, ev = dashboard._requests_and_events(spark, data_dir)
    plan = _plan(ranges.request_activity(ev))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in plan
    # The activity table comes from one scan of the events.
    assert plan.count("FileScan parquet") == 1


def test_request_dates_are_broadcast_to_the_date_joins(spark, data_dir):
    plan = _plan(dashboard.dashboard_kpis(spark, data_dir))
    assert "BroadcastHashJoin [date" in plan or "BroadcastHashJoin [date#" in plan
    assert "SortMergeJoin [date" not in plan


ALL_JOBS = [
    (behavior, n) for n in (
        "ingest_row_counts", "cleaning_drop_reasons", "behavior_distribution",
        "unknown_behavior_codes", "duplicate_events", "preview_events", "date_range_events",
        "user_summary", "user_step_flags", "funnel_analysis", "hourly_analysis",
        "hourly_behavior_counts", "peak_hours", "coupon_push_hour", "hourly_counts_by_date",
        "hourly_conversion", "kpi_totals", "kpis_by_date", "formatted_kpis", "user_active_dates",
        "next_day_retention", "retention_by_cohort", "new_users_by_date", "retention_curve",
        "category_purchases",
        "top_categories", "category_behavior_matrix", "category_funnel_users",
        "category_conversion", "approx_kpi_totals", "approx_funnel_users", "approx_daily_users",
        "approx_top_categories")
] + [(segments, n) for n in (
    "rfm_ranks", "segment_counts", "segment_shares", "high_value_ratio", "segment_advice",
    "rfm_code_counts", "rfm_mode_crosstab", "approx_rfm_scores", "summary_drift")
] + [(dashboard, n) for n in ("funnel_by_window", "top_categories_by_window",
                              "retention_by_window", "peak_hours_by_window", "hourly_by_window")]


@pytest.mark.parametrize("module,name", ALL_JOBS, ids=[n for _, n in ALL_JOBS])
def test_every_job_stays_in_the_jvm_and_reads_the_log_once(spark, data_dir, module, name):
    plan = _plan(getattr(module, name)(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("behavior_log.parquet") <= 1


def test_first_rows_read_the_lines_at_most_twice(spark, data_dir):
    from cartwheel.plans import ingest
    plan = _plan(ingest.first_log_rows(spark, data_dir))
    assert plan.count("log_lines.parquet") <= 2
    assert "TakeOrderedAndProject" not in plan


def test_first_rows_shuffle_only_the_block_of_the_cut(spark, data_dir):
    from cartwheel.sources.logs import first_lines
    from cartwheel.sources.tables import log_lines
    lines = log_lines(spark, data_dir)
    assert "Exchange" not in _plan(first_lines(lines, 10**9))
    cut = first_lines(lines, 1500, block=100)
    plan = _plan(cut)
    assert cut.count() == 1500 and plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
