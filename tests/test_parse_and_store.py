"""Delivered-line parsing, the first-rows cut, the versioned store and streamed batches."""

from __future__ import annotations

import os

import pytest

from cartwheel.plans.ingest import classify_lines
from cartwheel.sources.logs import first_lines, parse_lines
from cartwheel.sources.store import TableStore
from cartwheel.sources.tables import LOG_LINES_SCHEMA
from cartwheel.session import new_run_dir
from cartwheel.streaming import batches, ingest
from cartwheel.streaming.live import run_until_caught_up

# Invented delivered lines covering each parsing rule.
LINES = [
    ("\ufeffuser_id,item_id,category_id,behavior_type,timestamp\r", None),
    ("1,2,3,pv,1511568000\r", (1, 2, 3, "pv", 1511568000)),
    ("", None),
    ("\r", None),
    ("1,2,3,pv", None),
    ("1,2,3,pv,1511568000,9", None),
    ("1;2;3;pv;1511568000", None),
    ('"4","5","6",buy,"1511568001"', (4, 5, 6, "buy", 1511568001)),
    ("+7,-8,09,cart,1511568002", (7, -8, 9, "cart", 1511568002)),
    (" 10,11,12,pv,1511568003", (None, 11, 12, "pv", 1511568003)),
    ("u13,14,,fav,1511568004.0", (None, 14, None, "fav", None)),
    ('"15,16,17,pv,1511568005', (None, 16, 17, "pv", 1511568005)),
    ("18,19,20,,99999999999999999999", (18, 19, 20, None, None)),
    ("21,22,23, cart,1511568006\r\r", (21, 22, 23, " cart", None)),
]


@pytest.fixture(scope="module")
def lines(spark):
    import datetime as dt
    rows = [("incoming/f1.csv", i + 1, dt.datetime(2017, 11, 25, 1), text)
            for i, (text, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, LOG_LINES_SCHEMA)


def test_parse_rules(lines):
    got = {r["line_no"]: (r["user_id"], r["item_id"], r["category_id"], r["behavior_type"],
                          r["timestamp"]) for r in parse_lines(lines).collect()}
    for i, (_, expected) in enumerate(LINES):
        assert got[i + 1] == (expected or (None,) * 5), LINES[i][0]


def test_quarantine_reasons_in_order(lines):
    got = {r["line_no"]: r["reason"] for r in classify_lines(lines).collect()}
    assert got[1] == "header" and got[3] == "empty" and got[4] == "empty"
    assert got[5] == "field_count" and got[6] == "field_count" and got[7] == "field_count"
    assert got[2] is None and got[8] is None and got[9] is None
    assert got[10] == "missing_user" and got[13] == "bad_time" and got[14] == "bad_time"


def test_first_lines_matches_a_sort(spark):
    import datetime as dt
    rows = [(f"f{f}.csv", n, dt.datetime(2017, 11, 25), f"{f}-{n}")
            for f in (3, 1, 2) for n in range(1, 6)]
    df = spark.createDataFrame(rows, LOG_LINES_SCHEMA)
    for n in (0, 1, 4, 5, 7, 15, 20):
        ref = sorted((r["file_name"], r["line_no"]) for r in
                     df.orderBy("file_name", "line_no").limit(n).collect())
        for block in (2, 3, 1_000_000):
            ours = sorted((r["file_name"], r["line_no"]) for r in first_lines(df, n, block).collect())
            assert ours == ref, (n, block)


def test_store_versions_switch_only_on_commit(spark):
    root = new_run_dir(spark, "store-test")
    store = TableStore(spark, root)
    assert store.current("t") is None
    first = store.write("t", spark.range(3))
    assert store.current("t") == first
    # An unfinished write (no _SUCCESS marker) never becomes current.
    os.makedirs(os.path.join(root.removeprefix("file:"), "t", "v=99999999999999999999-x"))
    assert store.current("t") == first
    second = store.write("t", spark.range(5))
    assert store.current("t") == second
    assert store.read("t").count() == 5


def test_repeated_batch_changes_nothing(spark):
    folder = new_run_dir(spark, "batches-test")
    schema = spark.range(0).schema
    assert batches.latest_batch(spark, folder, "figures", schema).count() == 0
    for batch_id, rows in ((0, 3), (1, 5), (1, 5)):
        batches.append_batch(spark.range(rows), batch_id, folder, "figures")
    assert batches.latest_batch(spark, folder, "figures", schema).count() == 5


def test_ingest_resumes_and_one_table_is_readable_by_batch_jobs(spark):
    run = new_run_dir(spark, "ingest-test")
    landing, out, checkpoint = (os.path.join(run, d) for d in ("landing", "out", "checkpoint"))
    for n in range(3):
        rows = [(f"f{n}.csv", i, None, f"{i},2,3,pv,{1511568000 + 86400 * i}") for i in range(3)] + [(f"f{n}.csv", 9, None, "junk")]
        spark.createDataFrame(rows, LOG_LINES_SCHEMA).write.parquet(os.path.join(landing, f"wave-{n}"))
        for query in ingest.start_log_ingest(spark, os.path.join(landing, "*"), out, checkpoint, max_files_per_trigger=1):
            run_until_caught_up(query)
        assert ingest.ingested_events(spark, out).count() == 3 * (n + 1)
        assert ingest.quarantined_lines(spark, out).count() == n + 1
    stored = spark.read.parquet(os.path.join(out, "user_behavior.parquet"))
    assert stored.where("date = '2017-11-26'").count() == 3
