"""CSV reading, non-UTC windows and display formatting."""

from __future__ import annotations

import datetime as dt
import os
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from cartwheel.functions.fmt import percent_text, with_thousands
from cartwheel.operators.cleaning import clean_events
from cartwheel.session import new_run_dir
from cartwheel.sources.logs import scan_csv
from cartwheel.sources.tables import RAW_SCHEMA

# An invented raw log, including a bad number, an empty field and a missing time.
CSV_TEXT = """1,101,11,pv,1511568000
2,102,,buy,1511654400
x3,103,13,cart,1511700000
4,104,14,fav,
5,105,15,pv,1512345599
"""


def test_scan_csv_nulls_bad_fields_and_keeps_rows(spark):
    folder = new_run_dir(spark, "csv-test").removeprefix("file:")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(CSV_TEXT)
    rows = sorted(scan_csv(spark, folder).collect(), key=lambda r: r["item_id"])
    assert len(rows) == 5
    assert rows[1]["category_id"] is None
    assert rows[2]["user_id"] is None and rows[2]["item_id"] == 103
    assert rows[3]["timestamp"] is None
    ev = clean_events(scan_csv(spark, folder))
    assert sorted(r["user_id"] for r in ev.collect()) == [1, 2, 5]


def test_window_in_another_time_zone_matches_python(spark):
    tz = "Asia/Shanghai"
    stamps = [1511539200 - 1, 1511539200, 1511568000, 1512316799, 1512316800]
    raw = spark.createDataFrame([(1, 1, 1, "pv", t) for t in stamps], RAW_SCHEMA)
    start, end = dt.date(2017, 11, 25), dt.date(2017, 12, 3)
    got = sorted((r["timestamp"], r["time"], r["date"], r["hour"])
                 for r in clean_events(raw, start, end, tz).collect())
    zone = ZoneInfo(tz)
    expected = []
    for t in stamps:
        local = dt.datetime.fromtimestamp(t, zone).replace(tzinfo=None)
        if start <= local.date() <= end:
            expected.append((t, local, local.date(), local.hour))
    assert got == sorted(expected)


def test_display_formats(spark):
    df = spark.createDataFrame([(1234567, 1, 32, 1, 3)], "n long, a long, b long, c long, d long")
    row = df.select(with_thousands("n").alias("n"), percent_text("a", "b").alias("rate"),
                    percent_text("c", "d", 1).alias("share"),
                    percent_text(F.lit(0), F.lit(0)).alias("empty")).first()
    assert (row["n"], row["rate"], row["share"], row["empty"]) == ("1,234,567", "3.13%", "33.3%", "0.00%")


def test_preview_rows_and_column_reads(spark, data_root):
    from cartwheel.operators.cleaning import preview_rows
    from cartwheel.sources.tables import read_table
    folder = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, folder, "behavior_log", RAW_SCHEMA, ["user_id", "timestamp"])
    assert raw.columns == ["user_id", "timestamp"]
    first = preview_rows(raw, 5).collect()
    ref = sorted(raw.collect(), key=lambda r: (r[0] is not None, r[0] or 0,
                                                r[1] is not None, r[1] or 0))[:5]
    assert first == ref


def test_recency_treats_unparsable_text_as_no_purchase(spark):
    from cartwheel.operators.rfm import rfm_values
    df = spark.createDataFrame([(1, 2, "2017-12-01 10:00:00"), (2, 0, "not a time")],
                               "user_id long, buy_count long, last_buy_time string")
    got = {r["user_id"]: r["R"] for r in rfm_values(df, dt.date(2017, 12, 3)).collect()}
    assert got == {1: 2, 2: 999}


def test_first_csv_rows_follow_file_order(spark):
    from cartwheel.sources.logs import first_csv_rows
    folder = new_run_dir(spark, "csv-first-test").removeprefix("file:")
    os.makedirs(folder)
    # Three invented files; rows carry their file and line in item_id.
    for f in (2, 1, 3):
        with open(os.path.join(folder, f"part-{f}.csv"), "w", encoding="utf-8") as fh:
            for line in range(1, 8):
                fh.write(f"{f},{f * 100 + line},1,pv,1511568000\n")
    for n in (0, 1, 7, 9, 21, 30):
        got = sorted(r["item_id"] for r in first_csv_rows(spark, folder, n).collect())
        ref = sorted([f * 100 + line for f in (1, 2, 3) for line in range(1, 8)])[:n]
        assert got == ref, n


def test_first_csv_rows_with_many_splits_per_file(spark):
    from cartwheel.sources.logs import first_csv_rows
    folder = new_run_dir(spark, "csv-split-test").removeprefix("file:")
    os.makedirs(folder)
    # One invented file of 60 lines, read in splits of about 100 bytes.
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        for line in range(1, 61):
            fh.write(f"1,{line},1,pv,1511568000\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        for n in (5, 13, 37, 60):
            got = sorted(r["item_id"] for r in first_csv_rows(spark, folder, n).collect())
            assert got == list(range(1, n + 1)), n
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
