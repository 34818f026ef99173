"""RFM bin edges, rank properties, summary upserts and degenerate inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.operators import cleaning, funnel, hourly, kpis, categories, retention, rfm, summary
from cartwheel.operators.ranking import rank_histogram, with_min_rank
from cartwheel.sources.tables import RAW_SCHEMA, SUMMARY_SCHEMA

AS_OF = dt.date(2017, 12, 3)


def _summary(spark, rows):
    """Summary rows from (user, R, F): a purchase R days before AS_OF, or none."""
    out = []
    for user, r, f in rows:
        last = None if r == 999 else dt.datetime.combine(AS_OF - dt.timedelta(days=r), dt.time(12))
        out.append((user, 0, 0, 0, f, last))
    return spark.createDataFrame(out, SUMMARY_SCHEMA)


BIN_EDGES = [  # user, R, F, literal code, literal segment, corrected segment
    (1, 0, 9, "511", "low_value", "high_value"),
    (2, 1, 1, "555", "lapsed_high_value", "potential"),
    (3, 2, 7, "422", "low_value", "high_value"),
    (4, 3, 2, "444", "lapsed_high_value", "potential"),
    (5, 4, 5, "333", "general", "general"),
    (6, 5, 4, "333", "general", "general"),
    (7, 6, 8, "211", "potential", "lapsed_high_value"),
    (8, 7, 3, "244", "high_value", "low_value"),
    (9, 8, 6, "122", "potential", "lapsed_high_value"),
    (10, 999, 0, "155", "high_value", "never_purchased"),
]


def test_bin_edges_both_modes(spark):
    s = _summary(spark, [(u, r, f) for u, r, f, *_ in BIN_EDGES])
    lit = {r["user_id"]: (r["RFM_score"], r["segment"])
           for r in rfm.user_rfm(s, AS_OF, "literal").collect()}
    cor = {r["user_id"]: r["segment"] for r in rfm.user_rfm(s, AS_OF, "corrected").collect()}
    for user, _, _, code, lit_seg, cor_seg in BIN_EDGES:
        assert lit[user] == (code, lit_seg)
        assert cor[user] == cor_seg


def test_rank_fraction_divides_by_largest_rank(spark):
    s = _summary(spark, [(1, 0, 3), (2, 999, 0), (3, 999, 0), (4, 999, 0)])
    got = {r["user_id"]: (r["f_rank"], r["f_fraction"]) for r in rfm.rfm_ranks(s, AS_OF).collect()}
    assert got[1] == (1, pytest.approx(0.5))
    assert got[2] == (2, pytest.approx(1.0))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(min_value=-3, max_value=12), min_size=1, max_size=40),
       st.booleans())
def test_histogram_rank_equals_window_rank(spark, values, ascending):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    ours = {r["id"]: r["rk"] for r in with_min_rank(df, "v", ascending, "rk").collect()}
    order = F.col("v").asc() if ascending else F.col("v").desc()
    ref = {r["id"]: r["rk"] for r in df.withColumn("rk", F.rank().over(Window.orderBy(order))).collect()}
    assert ours == ref
    hist = rank_histogram(df, "v", ascending).collect()
    assert {r["max_rank"] for r in hist} == {max(ref.values())}


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 6)), min_size=1, max_size=30))
def test_segment_counts_sum_to_users(spark, pairs):
    s = _summary(spark, [(i, r if r < 30 else 999, f) for i, (r, f) in enumerate(pairs)])
    for mode in ("literal", "corrected"):
        counts = rfm.segment_counts(rfm.user_rfm(s, AS_OF, mode)).collect()
        assert sum(r["users"] for r in counts) == len(pairs)


def test_upsert_replaces_matches_and_keeps_the_rest(spark):
    stored = spark.createDataFrame([
        (1, 0, 0, 0, 9, dt.datetime(2017, 11, 25)), (4, 0, 0, 0, 7, dt.datetime(2017, 11, 26)),
        (99, 0, 0, 0, 1, dt.datetime(2017, 11, 27))], SUMMARY_SCHEMA)
    new = spark.createDataFrame([
        (1, 0, 0, 0, 3, dt.datetime(2017, 12, 3)), (4, 0, 0, 0, 0, None),
        (5, 0, 0, 0, 1, dt.datetime(2017, 12, 1))], SUMMARY_SCHEMA)
    merged = summary.upsert_summary(stored, new)
    got = {r["user_id"]: (r["buy_count"], r["last_buy_time"]) for r in merged.collect()}
    assert got == {1: (3, dt.datetime(2017, 12, 3)), 4: (0, None), 5: (1, dt.datetime(2017, 12, 1)),
                   99: (1, dt.datetime(2017, 11, 27))}
    again = summary.upsert_summary(merged, new)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_summary_drift_statuses(spark):
    stored = spark.createDataFrame([(1, 1, 0, 0, 1, None), (2, 1, 0, 0, None, None),
                                    (3, 1, 0, 0, 0, None)], SUMMARY_SCHEMA)
    new = spark.createDataFrame([(1, 1, 0, 0, 1, None), (2, 1, 0, 0, 0, None),
                                 (4, 1, 0, 0, 2, None)], SUMMARY_SCHEMA)
    got = {r["user_id"]: r["status"] for r in summary.summary_drift(stored, new).collect()}
    assert got == {2: "changed", 3: "only_stored", 4: "only_log"}


def test_no_events(spark):
    ev = cleaning.clean_events(spark.createDataFrame([], RAW_SCHEMA))
    rows = funnel.funnel_analysis(ev).orderBy("step_no").collect()
    assert [r["users"] for r in rows] == [0, 0, 0, 0]
    assert [r["rate"] for r in rows] == [None, 0.0, 0.0, 0.0]
    k = kpis.kpi_totals(ev).first()
    assert (k["total_users"], k["total_pv"], k["total_buy"], k["conversion"]) == (0, 0, 0, 0.0)
    assert retention.next_day_retention(ev).first()["retention"] == 0.0
    assert hourly.hourly_matrix(ev).count() == 0
    assert hourly.peak_hours(ev).count() == 0
    assert categories.top_categories(ev).count() == 0


def test_no_purchases(spark):
    raw = spark.createDataFrame([(1, 1, 1, "pv", 1511568000), (2, 1, 1, "cart", 1511600000)],
                                RAW_SCHEMA)
    ev = cleaning.clean_events(raw)
    assert [r["behavior_type"] for r in hourly.peak_hours(ev).collect()] == ["pv"]
    assert categories.top_categories(ev).count() == 0
    scored = rfm.user_rfm(summary.user_summary(ev), AS_OF, "literal").collect()
    assert {(r["R"], r["RFM_score"]) for r in scored} == {(999, "155")}


def test_empty_previous_step_gives_zero_rate(spark):
    raw = spark.createDataFrame([(1, 1, 1, "pv", 1511568000), (1, 1, 1, "buy", 1511568001)],
                                RAW_SCHEMA)
    rows = funnel.funnel_analysis(cleaning.clean_events(raw)).orderBy("step_no").collect()
    assert [r["rate"] for r in rows[1:]] == [0.0, 0.0, 0.0]
    assert rows[3]["alert"] is True


@pytest.mark.parametrize("buyers,alert", [(998, True), (999, False)])
def test_alert_uses_rounded_rate(spark, buyers, alert):
    wide = spark.createDataFrame([(20000, 20000, 20000, buyers)], "pv long, fav long, cart long, buy long")
    rows = funnel.funnel_rows(wide).orderBy("step_no").collect()
    assert rows[3]["alert"] is alert
