"""As-of prices, ranks of many values, visits, baskets and propensity on small made-up logs."""

from __future__ import annotations

import datetime as _dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import accounts, purchases, sessions
from cartwheel.operators.asof import with_state
from cartwheel.operators.cleaning import clean_events
from cartwheel.operators.propensity import purchase_propensity
from cartwheel.operators.ranking import bucket_edges, bucket_edges_of_many, running_total
from cartwheel.plans import purchases as jobs
from cartwheel.plans.common import cleaned_log

START = 1511568000
RAW = "user_id long, item_id long, category_id long, behavior_type string, timestamp long"


def events(spark, rows):
    return clean_events(spark.createDataFrame(rows, RAW))


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_state_is_the_latest_row_before(spark, block):
    rng = random.Random(block)
    history = [(rng.choice([1, 2, None]), rng.choice([None, *range(-20, 60)]), rng.choice([None, 5, 6, 7])) for _ in range(40)]
    happened = [(rng.choice([1, 2, 3, None]), rng.choice([None, *range(-25, 65)]), i) for i in range(200)]
    got = with_state(spark.createDataFrame(happened, "k long, at long, n int"),
                     spark.createDataFrame(history, "k long, at long, price long"), "k", "at", "price", block)
    expected = []
    for k, at, n in happened:
        before = [(h[1], h[2] is not None, h[2]) for h in history if None not in (k, at, h[1]) and h[0] == k and h[1] <= at]
        expected.append((k, at, n, max(before)[2] if before else None))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == expected


def test_hot_item_is_spread_over_blocks(spark):
    sold = spark.range(20_000).select(F.lit(1).cast("long").alias("k"), (F.col("id") % 7200).alias("at"))
    history = spark.createDataFrame([(1, 0, 10), (1, 3000, None), (1, 5000, 30)], "k long, at long, price long")
    priced = with_state(sold, history, "k", "at", "price", 100)
    window = priced._jdf.queryExecution().optimizedPlan().toString()
    assert "_block" in window.split("Window")[1].splitlines()[0]
    got = {(r["price"], r["count"]) for r in priced.groupBy("price").count().collect()}
    at = [i % 7200 for i in range(20_000)]
    assert got == {(10, sum(a < 3000 for a in at)), (None, sum(3000 <= a < 5000 for a in at)), (30, sum(a >= 5000 for a in at))}


def test_running_total_and_ranks_of_many_values(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 4001).alias("v"), F.col("id").alias("n"))
    total = running_total(df.repartition(7), [F.desc("v"), F.asc("n")], F.lit(1), "place").collect()
    order = sorted(total, key=lambda r: (-r["v"], r["n"]))
    assert [r["place"] for r in order] == list(range(1, 5001))
    for ascending in (True, False):
        few, many = (sorted(map(tuple, f(df, "v", ascending).collect())) for f in (bucket_edges, bucket_edges_of_many))
        assert few == many and len(few) == 5


def test_pause_of_exactly_the_gap_stays_in_the_visit(spark):
    times = [0, 1800, 3601, 3601, 86399, 86401, 90000]
    got = sessions.user_sessions(events(spark, [(1, 1, 1, "pv", START + t) for t in times])).orderBy("session_no").collect()
    assert [(r.session_no, r.events, r.start_time.hour, r.end_time.hour) for r in got] == [
        (1, 2, 0, 0), (2, 2, 1, 1), (3, 2, 23, 0), (4, 1, 1, 1)]


def test_large_baskets_count_fully(spark, monkeypatch):
    monkeypatch.setattr(purchases, "BASKET_PART", 4)
    rows = [(u, 1, c, "buy", START) for u in range(3) for c in range(u, 15)] + [(9, 1, None, "buy", START)]
    got = {(r.category_a, r.category_b): r.buyers_both for r in purchases.category_association(events(spark, rows)).collect()}
    assert got == {(a, b): min(a, 2) + 1 for a in range(15) for b in range(a + 1, 15)}


def test_nothing_bought(spark):
    ev = events(spark, [(1, 1, 1, "pv", START)])
    assert [tuple(r) for r in purchases.repurchase_analysis(ev).collect()] == [("all", None, 0, 0, 0.0, None)]
    assert purchases.category_association(ev).count() == 0 and purchases.abandoned_carts(ev).count() == 0
    assert [tuple(r) for r in purchase_propensity(ev, _dt.date(2017, 12, 3)).collect()] == [(1, 0.0)]


def test_propensity_ranks_buyers_first_and_never_reads_the_day(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    ev, last = cleaned_log(spark, folder), _dt.date(2017, 12, 3)
    score = {r.user_id: r.score for r in jobs.purchase_propensity(spark, folder).collect()}
    without = {r.user_id: r.score for r in purchase_propensity(ev.where(F.col("date") < F.lit(last)), last).collect()}
    assert score == pytest.approx(without)
    bought = {r.user_id for r in ev.where((F.col("date") == F.lit(last)) & (F.col("behavior_type") == "buy"))
              .select("user_id").distinct().collect()} & score.keys()
    order = sorted(score, key=score.get)
    ranks = {u: i for i, u in enumerate(order)}
    n, m = len(bought), len(score) - len(bought)
    area = (sum(ranks[u] for u in bought) - n * (n - 1) / 2) / (n * m)
    share, mean = n / len(score), sum(score.values()) / len(score)
    assert n >= 50 and area >= 0.7 and share / 2 <= mean <= 2 * share, (n, area, share, mean)


def test_runs_of_hours(spark):
    """A user active for 30 hours on end across midnight, one with a break, and one with two equal runs."""
    rows = [(1, 1, 1, "pv", START + 3600 * h) for h in range(20, 50)] * 2
    rows += [(2, 1, 1, "buy", START + 3600 * h) for h in range(40) if h != 20]
    rows += [(3, 1, 1, "pv", START + 3600 * h + 59) for h in range(60) if h != 25]
    rows = [r for r in rows if not (r[0] == 3 and r[4] >= START + 3600 * 51)]
    got = {r.user_id: (r.longest_run, r.run_start, r.events, r.pv) for r in accounts.crawler_accounts(events(spark, rows)).collect()}
    assert got == {1: (30, _dt.datetime(2017, 11, 25, 20), 60, 60), 3: (25, _dt.datetime(2017, 11, 25), 50, 50)}


def test_hours_are_shuffled_by_the_day(spark, monkeypatch):
    """A hundred users with events in every hour of nine days: nine rows each at most are shuffled, and none sorted."""
    rows, kept, keep = [(u, 1, 1, "pv", START + 3600 * h) for u in range(100) for h in range(216)], [], accounts.materialize
    monkeypatch.setattr(accounts, "materialize", lambda s, df, name: kept.append(df) or keep(s, df, name))
    got = accounts.crawler_accounts(events(spark, rows)).collect()
    assert {(r.longest_run, r.events) for r in got} == {(216, 216)} and len(got) == 100
    assert "Window" not in kept[0]._jdf.queryExecution().toString()


def test_journeys_end_with_each_purchase(spark):
    steps = [("pv", 1, 0), ("pv", 2, 5), ("buy", 2, 9), ("cart", 3, 9), ("buy", 3, 9), ("pv", 1, 10), ("buy", 1, 200_000), ("pv", 1, 200_001)]
    got = purchases.purchase_journeys(events(spark, [(7, item, 5, code, START + t) for code, item, t in steps])).orderBy("buy_time")
    assert [tuple(r)[3:] for r in got.collect()] == [(2, 2, 2, 0, 1, 9), (1, 1, 1, 0, 0, 199_990)]
