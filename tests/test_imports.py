"""Importing delivered files: text survives, and overlapping deliveries are not doubled."""

from __future__ import annotations

import csv
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel.plans.behavior import import_logs
from cartwheel.sources import logs

TIME = 1511568000
#: Made-up behaviour codes that a careless CSV reader changes.
CODES = ["pv", "PV", " cart ", "\tbuy", 'say "hi"', '"', '""quoted""', "a,b\\", "\\", 'x\\"y', "#fav", "购买", "​", "'", "a;b"]


def csv_file(path, records):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        csv.writer(fh, lineterminator="\n").writerows(["" if v is None else v for v in r] for r in records)
    return str(path)


def export_file(path, records):
    names = ["user_id", "item_id", "category_id", "behavior_type", "timestamp"]
    with open(path, "w", encoding="utf-8") as fh:
        for i, r in enumerate(records):
            doc = {"_id": str(i)} | {n: {"$numberLong": str(v)} if isinstance(v, int) and i % 2 else v
                                     for n, v in zip(names, r) if v is not None}
            fh.write(json.dumps(doc, ensure_ascii=i % 3 == 0) + "\n")
    return str(path)


def rows(df):
    return Counter(tuple(r)[:5] for r in df.collect())


def test_text_arrives_unchanged(spark, tmp_path):
    records = [(i, -i, None, code, TIME + i) for i, code in enumerate(CODES)] + [(99, 1, 2, None, TIME)]
    expected = Counter(records)
    assert rows(logs.scan_csv(spark, csv_file(tmp_path / "log.csv", records))) == expected
    assert rows(logs.scan_export(spark, export_file(tmp_path / "log.json", records))) == expected


def test_deliveries_are_shuffled_once(spark):
    one = spark.range(5).withColumn("code", F.lit("pv"))
    plan = logs.merge_deliveries([one, one])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_overlapping_deliveries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "COPIES", 3)
    a, b, c = ((i, i, None, "pv", TIME + i) for i in range(3))
    late, lost = (1, 1, 1, "buy", TIME + 9 * 86400), (None, 1, 1, "buy", TIME)
    first, second = [a] * 8 + [b, late], [a] * 2 + [b] * 2 + [c, lost]
    got = import_logs(spark, csv_file(tmp_path / "log.csv", first), export_file(tmp_path / "log.json", second),
                      store_root=str(tmp_path / "store"))
    assert rows(got) == Counter({a: 8, b: 2, c: 1})
    with pytest.raises(ValueError):
        import_logs(spark)
