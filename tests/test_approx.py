"""Approximate figures stay within their error bounds of the exact ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import approx, categories, funnel, kpis
from cartwheel.plans.common import cleaned_log


@pytest.fixture(scope="module")
def ev(spark, data_root):
    return cleaned_log(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_users_within_two_percent(ev):
    exact = kpis.kpi_totals(ev).first()
    est = approx.approx_kpi_totals(ev).first()
    assert abs(est["total_users"] - exact["total_users"]) <= 0.02 * exact["total_users"]
    assert (est["total_pv"], est["total_buy"]) == (exact["total_pv"], exact["total_buy"])


def test_funnel_within_two_percent(ev):
    exact = {r["step_no"]: r["users"] for r in funnel.funnel_analysis(ev).collect()}
    est = {r["step_no"]: r["users"] for r in approx.approx_funnel_users(ev).collect()}
    for step, n in exact.items():
        assert abs(est[step] - n) <= 0.02 * n


def test_daily_users_within_two_percent(ev):
    exact = {r["date"]: r["total_users"] for r in kpis.kpis_by_date(ev).collect()}
    est = {r["date"]: r["users"] for r in approx.approx_daily_users(ev).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.02 * n


def test_estimate_ignores_partitioning(ev):
    a = approx.approx_kpi_totals(ev).first()["total_users"]
    b = approx.approx_kpi_totals(ev.repartition(13)).first()["total_users"]
    assert a == b


def test_top_categories_bound(ev):
    exact = categories.top_categories(ev, 5).collect()
    est = approx.approx_top_categories(ev, 5).collect()
    assert [r["category_id"] for r in est] == [r["category_id"] for r in exact]


def test_estimate_is_exact_below_the_sketch_size(ev):
    exact = kpis.kpi_totals(ev).first()["total_users"]
    assert approx.approx_kpi_totals(ev).first()["total_users"] == exact


def test_estimate_stays_within_bound_above_the_sketch_size(spark):
    df = spark.range(0, 300_000).select(F.col("id").alias("user_id"))
    est = df.agg(approx.approx_distinct("user_id").alias("n")).first()["n"]
    assert abs(est - 300_000) <= 0.02 * 300_000
    again = df.repartition(7).agg(approx.approx_distinct("user_id").alias("n")).first()["n"]
    assert again == est


def test_rfm_scores_equal_ranks_over_all_users(spark, data_root):
    from cartwheel.operators.rfm import rfm_values
    from cartwheel.plans import segments
    from cartwheel.sources.tables import stored_user_summary
    folder = os.path.join(data_root, "sf0.001")
    users = rfm_values(stored_user_summary(spark, folder)).select("user_id", "R", "F").toPandas()
    r = users["R"].rank(method="min").astype(int)
    f = users["F"].rank(method="min", ascending=False).astype(int)
    r_score, f_score = 6 - -(-5 * r // r.max()), -(-5 * f // f.max())
    got = segments.approx_rfm_scores(spark, folder).select("user_id", "R_score", "F_score", "M_score")
    assert sorted(map(tuple, got.collect())) == sorted(zip(users["user_id"], r_score, f_score, f_score))
