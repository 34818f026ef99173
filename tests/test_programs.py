"""The command-line programs run end to end against a fresh store."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from cartwheel.operators.cleaning import clean_events
from cartwheel.plans import behavior, ingest, segments
from cartwheel.session import new_run_dir
from cartwheel.sources.store import TableStore


def test_clean_then_report(spark, data_root, capsys):
    store = new_run_dir(spark, "program-store")
    log = os.path.join(data_root, "sf0.001", "behavior_log.parquet")
    behavior.main(["clean", "--log", log, "--store", store])
    current = TableStore(spark, store).current("user_behavior")
    assert current is not None
    assert behavior.read_events(spark, current).count() > 0
    behavior.main(["funnel", "--store", store])
    behavior.main(["hourly", "--store", store])
    out = capsys.readouterr().out
    assert "step_no" in out and "push_hour" in out and "buy_peak" in out


def test_clean_csv_and_read_a_date_range(spark, data_root, capsys):
    run = new_run_dir(spark, "program-csv")
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "behavior_log.parquet"))
    made = raw.where("behavior_type in ('pv', 'fav', 'cart', 'buy')")
    made.repartition(8).write.csv(f"{run}/csv")
    behavior.main(["clean", "--csv", f"{run}/csv", "--store", f"{run}/store"])
    current = TableStore(spark, f"{run}/store").current("user_behavior")
    stored = behavior.read_events(spark, current)
    expected = clean_events(made)
    assert stored.exceptAll(expected).count() == 0 and stored.count() == expected.count()

    # Files follow the size of the dates, not the number of tasks that read the log.
    files = spark.read.parquet(current).inputFiles()
    assert len(files) == stored.select("date").distinct().count()

    day = datetime.date(2017, 11, 28)
    one = behavior.read_events(spark, current, day, day)
    assert one.count() == expected.where(F.col("date") == day).count() > 0
    assert "PartitionFilters: [isnotnull(date" in one._jdf.queryExecution().toString()
    capsys.readouterr()
    behavior.main(["hourly", "--store", f"{run}/store", "--start", "2017-11-28", "--end", "2017-11-28"])
    assert str(behavior.report_peaks(one)) in capsys.readouterr().out


def test_ingest_reports_every_line(spark, data_root, caplog):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "log_lines.parquet"))
    with caplog.at_level("INFO", logger="cartwheel"):
        events, rejected = ingest.ingest_lines(spark, lines, new_run_dir(spark, "ingest-report"))
    kept = spark.read.parquet(events)
    users = kept.select("user_id").distinct().count()
    assert kept.count() + spark.read.parquet(rejected).count() == lines.count()
    assert f"ingest: raw={lines.count()}, users={users}, cleaned={kept.count()}" in caplog.text


def test_ingest_and_segments_programs(spark, data_root):
    store = new_run_dir(spark, "program-store")
    folder = os.path.join(data_root, "sf0.001")
    ingest.main(["--lines", os.path.join(folder, "log_lines.parquet"), "--store", store])
    tables = TableStore(spark, store)
    assert tables.current("user_behavior") is not None
    assert tables.current("quarantine") is not None
    segments.main(["--summary", os.path.join(folder, "stored_user_summary.parquet"),
                   "--store", store, "--mode", "corrected"])
    scored = tables.read("user_rfm")
    assert scored.count() == spark.read.parquet(
        os.path.join(folder, "stored_user_summary.parquet")).count()
    assert "never_purchased" in {r["segment"] for r in scored.select("segment").distinct().collect()}


def test_hourly_report_matches_peak_hours(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    figures = behavior.hourly_report(spark, folder)
    peaks = {r["behavior_type"]: r["peak_hour"] for r in behavior.peak_hours(spark, folder).collect()}
    assert figures["pv_peak"] == peaks["pv"] and figures["buy_peak"] == peaks["buy"]
    assert figures["push_hour"] == (peaks["buy"] - 1) % 24


def test_streaming_program_runs_once(spark, data_root):
    from cartwheel.streaming import cli, live
    run = new_run_dir(spark, "streaming-program")
    source = os.path.join(run, "landing")
    spark.read.parquet(os.path.join(data_root, "sf0.001", "behavior_log.parquet")) \
        .repartition(3).write.parquet(source)
    out, ckpt = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    cli.main(["kpis", "--source", source, "--out", out, "--checkpoint", ckpt, "--once"])
    got = live.live_kpi_totals(spark, out).first()
    exact = behavior.kpi_totals(spark, os.path.join(data_root, "sf0.001")).first()
    assert (got["total_users"], got["total_pv"], got["total_buy"]) == \
        (exact["total_users"], exact["total_pv"], exact["total_buy"])
