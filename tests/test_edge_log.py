"""Small hand-built logs with every edge the cleaning and figures must handle."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.operators import (categories, cleaning, funnel, hourly, kpis, retention, rfm,
                                 summary)
from cartwheel.sources.tables import RAW_SCHEMA

# An invented log: window edges, duplicates, nulls and an unknown code.
EDGE_LOG = """\
10001,20001,30001,pv,1511548800
1,101,11,pv,1511568000
1,101,11,cart,1511571600
1,101,11,buy,1511654400
1,102,12,buy,1512345599
1,102,12,buy,1512345599
2,101,11,pv,1511604000
2,103,13,fav,1511776800
2,103,,buy,1511859600
3,101,11,pv,1511690400
3,104,11,cart,1511776800
4,105,14,share,1511863200
5,101,11,pv,1511913600
5,101,11,buy,1512086400
,101,11,pv,1511604000
6,,11,buy,1511604000
7,101,11,buy,1512345600
8,101,11,pv,
"""


def _rows(text: str):
    out = []
    for line in text.strip().splitlines():
        u, i, c, b, t = line.split(",")
        num = (lambda v: int(v) if v else None)
        out.append((num(u), num(i), num(c), b or None, num(t)))
    return out


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(_rows(EDGE_LOG), RAW_SCHEMA)


@pytest.fixture(scope="module")
def ev(raw):
    return cleaning.clean_events(raw)


def test_row_counts(raw):
    got = {r["stage"]: r["n"] for r in cleaning.row_counts(raw).collect()}
    assert got == {"raw": 18, "cleaned": 13, "users": 5}


def test_drop_reasons_account_for_every_row(raw):
    got = {r["reason"]: r["n"] for r in cleaning.cleaning_drop_reasons(raw).collect()}
    assert got == {"no_time": 1, "before_window": 1, "after_window": 1, "missing_user": 1,
                   "missing_item": 1, "kept": 13}


def test_cleaning_keeps_edges_and_duplicates(ev):
    rows = ev.collect()
    times = sorted(r["time"] for r in rows)
    assert times[0] == dt.datetime(2017, 11, 25, 0, 0, 0)
    assert times[-1] == times[-2] == dt.datetime(2017, 12, 3, 23, 59, 59)
    unknown = [r for r in rows if r["behavior_type"] == "share"]
    assert len(unknown) == 1 and unknown[0]["behavior_name"] is None
    assert any(r["category_id"] is None for r in rows)


def test_behavior_distribution(ev):
    got = [(r["behavior_type"], r["n"]) for r in cleaning.behavior_distribution(ev).collect()]
    assert got == [("buy", 5), ("pv", 4), ("cart", 2), ("fav", 1)]


def test_funnel_rates_and_alert(ev):
    rows = funnel.funnel_analysis(ev).orderBy("step_no").collect()
    assert [r["users"] for r in rows] == [4, 1, 2, 3]
    assert rows[0]["rate"] is None
    assert [round(r["rate"], 6) for r in rows[1:]] == [25.0, 200.0, 150.0]
    assert [r["alert"] for r in rows] == [False, False, False, False]


def test_hourly_matrix(ev):
    got = {r["hour"]: (r["pv"], r["fav"], r["cart"], r["buy"])
           for r in hourly.hourly_matrix(ev).collect()}
    assert got == {0: (2, 0, 0, 2), 1: (0, 0, 1, 0), 9: (0, 0, 0, 1), 10: (2, 1, 1, 0),
                   23: (0, 0, 0, 2)}


def test_peaks_tie_to_earliest_hour_and_push_wraps(ev):
    peaks = hourly.peak_hours(ev)
    got = {r["behavior_type"]: (r["peak_hour"], r["n"]) for r in peaks.collect()}
    assert got == {"pv": (0, 2), "buy": (0, 2)}
    push = hourly.coupon_push_hour(peaks).collect()
    assert [(r["buy_peak"], r["push_hour"]) for r in push] == [(0, 23)]


def test_kpis_and_retention(ev):
    k = kpis.kpi_totals(ev).first()
    assert (k["total_users"], k["total_pv"], k["total_buy"]) == (5, 4, 5)
    assert k["conversion"] == pytest.approx(125.0)
    r = retention.next_day_retention(ev).first()
    assert (r["users"], r["retained"]) == (5, 2)
    assert r["retention"] == pytest.approx(40.0)
    f = kpis.formatted_kpis(ev).first()
    assert (f["conversion"], f["retention"]) == ("125.00%", "40.00%")


def test_top_categories_break_ties_by_id(ev):
    got = [(r["position"], r["category_id"], r["purchases"])
           for r in categories.top_categories(ev, 5).collect()]
    assert got == [(1, 11, 2), (2, 12, 2)]


def test_summary_and_segments(spark, ev):
    s = summary.user_summary(ev)
    got = {r["user_id"]: (r["pv_count"], r["fav_count"], r["cart_count"], r["buy_count"],
                          r["last_buy_time"]) for r in s.collect()}
    assert got == {
        1: (1, 0, 1, 3, dt.datetime(2017, 12, 3, 23, 59, 59)),
        2: (1, 1, 0, 1, dt.datetime(2017, 11, 28, 9, 0, 0)),
        3: (1, 0, 1, 0, None),
        4: (0, 0, 0, 0, None),
        5: (1, 0, 0, 1, dt.datetime(2017, 12, 1, 0, 0, 0)),
    }
    lit = {r["user_id"]: (r["R"], r["RFM_score"], r["segment"])
           for r in rfm.user_rfm(s, dt.date(2017, 12, 3), "literal").collect()}
    assert lit == {1: (0, "422", "low_value"), 2: (5, "233", "potential"),
                   3: (999, "155", "high_value"), 4: (999, "155", "high_value"),
                   5: (2, "333", "general")}
    cor = {r["user_id"]: r["segment"]
           for r in rfm.user_rfm(s, dt.date(2017, 12, 3), "corrected").collect()}
    assert cor == {1: "high_value", 2: "general", 3: "never_purchased", 4: "never_purchased",
                   5: "general"}
    lit_advice = {r["segment"] for r in rfm.segment_advice(
        rfm.user_rfm(s, dt.date(2017, 12, 3), "literal")).collect()}
    assert lit_advice == {"high_value", "potential"}
    cor_advice = {r["segment"] for r in rfm.segment_advice(
        rfm.user_rfm(s, dt.date(2017, 12, 3), "corrected")).collect()}
    assert cor_advice == {"high_value", "never_purchased"}


def test_results_do_not_depend_on_session_time_zone(spark, raw):
    utc = funnel.funnel_analysis(cleaning.clean_events(raw)).collect()
    hours_utc = sorted(hourly.hourly_matrix(cleaning.clean_events(raw)).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = funnel.funnel_analysis(cleaning.clean_events(raw)).collect()
        hours_ny = sorted(hourly.hourly_matrix(cleaning.clean_events(raw)).collect())
        times = {r["time"] for r in cleaning.clean_events(raw).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ny == utc and hours_ny == hours_utc
    assert dt.datetime(2017, 11, 25, 0, 0, 0) in times
