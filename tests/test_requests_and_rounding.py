"""Exact roundings, report requests by the thousand, reported figures and insight notes."""

from __future__ import annotations

import datetime as dt
import logging
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.config import WINDOW_END, WINDOW_START
from cartwheel.functions.fmt import percent_text
from cartwheel.functions.rfm import quintile_bucket
from cartwheel.operators import ranges, retention
from cartwheel.operators.funnel import alert_below
from cartwheel.plans import behavior, dashboard, segments
from cartwheel.plans.common import cleaned_log


def test_roundings_are_exact_for_large_counts(spark):
    row = spark.range(1).select(
        alert_below(F.lit(100_849), F.lit(2_018_999)).alias("alert"),
        percent_text(F.lit(100_849), F.lit(2_018_999)).alias("text"),
        quintile_bucket(F.lit(400_000), F.lit(2_000_000)).alias("two"),
        quintile_bucket(F.lit(2_000_000), F.lit(10_000_000)).alias("ten"),
        quintile_bucket(F.lit(2_000_001), F.lit(10_000_000)).alias("next")).first()
    assert tuple(row) == (True, "4.99%", 1, 1, 2)


def test_many_requests_share_their_ranges(spark, data_root):
    ev = cleaned_log(spark, os.path.join(data_root, "sf0.001"))
    day = dt.timedelta(days=1)
    rows = [(i, WINDOW_START + day * (i % 11 - 1), WINDOW_START + day * (i % 7 + 2)) for i in range(3000)]
    windows = spark.createDataFrame(rows, "request_id long, start_date date, end_date date")
    assert ranges.range_dates(windows).count() <= 9 * 45
    got = {r.request_id: r for r in ranges.dashboard_kpis(ev, windows).collect()}
    assert len(got) == 3000
    for i in (0, 5, 10, 2998):
        _, lo, hi = rows[i]
        users = ev.where(F.col("date").between(lo, hi)).select("user_id").distinct().count()
        assert got[i].total_users == users


def test_only_requested_dates_are_read(spark):
    rows = [(1, WINDOW_START, WINDOW_START), (2, WINDOW_END, WINDOW_END + dt.timedelta(days=3)), (3, None, WINDOW_END)]
    plan = ranges.RequestPlan(spark.createDataFrame(rows, "request_id long, start_date date, end_date date"))
    assert plan.spans == [(WINDOW_START, WINDOW_START), (WINDOW_END, WINDOW_END)]


def test_retention_curve_leaves_out_days_after_the_log(spark, data_root):
    rows = retention.retention_curve(cleaned_log(spark, os.path.join(data_root, "sf0.01"))).collect()
    assert rows and all(r.first_date + dt.timedelta(days=r.day) <= WINDOW_END for r in rows)
    assert {r.day for r in rows if r.first_date == WINDOW_START} == set(range(1, 8))


def test_reported_peaks_equal_the_peak_jobs(spark, data_root, caplog):
    folder = os.path.join(data_root, "sf0.01")
    with caplog.at_level(logging.INFO, "cartwheel"):
        behavior.hourly_analysis(spark, folder)
    peaks = {r.behavior_type: r.peak_hour for r in behavior.peak_hours(spark, folder).collect()}
    push = behavior.coupon_push_hour(spark, folder).first().push_hour
    assert f"pv_peak={peaks['pv']}, buy_peak={peaks['buy']}, push_hour={push}" in caplog.text


def test_missing_stored_summary_counts_as_empty(spark, data_root, tmp_path):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "behavior_log.parquet"))
    log.write.parquet(str(tmp_path / "behavior_log.parquet"))
    users = behavior.user_summary(spark, str(tmp_path)).count()
    assert segments.refresh_user_summary(spark, str(tmp_path)).count() == users > 0


def test_insight_notes_state_the_briefs_figures(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    notes = {r.request_id: r.insight_markdown for r in dashboard.insight_text(spark, folder).collect()}
    brief = dashboard.insight_brief(spark, folder).collect()
    assert len(notes) == len(brief) and any(r.total_users == 0 for r in brief)
    for r in brief:
        if not r.total_users:
            assert notes[r.request_id] == "该日期范围内没有数据。"
        else:
            assert f"{r.total_users} 人来访，共浏览 {r.total_pv} 次、下单 {r.total_buy} 次" in notes[r.request_id]
            assert r.buy_peak is None or f"{r.buy_peak} 点" in notes[r.request_id]
            assert ("又来的只有" in notes[r.request_id]) == (r.start_date < r.end_date and r.retention < 50)


@pytest.mark.parametrize("rate,text", [((1, 32), "3.13%"), ((0, 0), "0.00%")])
def test_half_up(spark, rate, text):
    assert spark.range(1).select(percent_text(F.lit(rate[0]), F.lit(rate[1]))).first()[0] == text
