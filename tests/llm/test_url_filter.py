"""The URL filter against plain SQL over the same rows, and its Bloom filter."""

import duckdb
import pandas as pd

from cartwheel.llm import url_filter
from cartwheel.llm.jobs import URL_RULES

HOSTS = ["net", "a.net", "Example.NET", "x.example.net", "notexample.net", "example.com", "m.example.com", "b.org", "org", ""]
PATHS = ["", "/", "/en", "/en/", "/en/1?x=/de/", "/de/2#top", "/fr/", "/EN/3", "?q", "#/fr/", "//en/"]


def test_equals_sql(spark, table):
    urls = [f"{s}://{h}{p}" for s in ("http", "x\ny", "") for h in HOSTS for p in PATHS]
    urls += [None, "", "net/", "http:/net/", "a://b://net/", "https://net/\u00c9", *urls[:3]]
    rows = [(i % 50 if i % 7 else None, u, "clash") for i, u in enumerate(urls)] + [(1, "http://a.net/", "x")] * 2
    pages = table(rows, "page_id long, url string, rule string")
    rules = [*URL_RULES, ("example.net", "/en/", "allow"), ("m.example.com", "/", "block"), (None, "/", "block")]
    got = url_filter.filter_urls(pages, table(rules, "host string, path string, verdict string"))
    con = duckdb.connect()
    con.register("pages", pd.DataFrame(rows, columns=["page_id", "url", "rule"]).astype({"page_id": "Int64"}))
    con.register("rules", pd.DataFrame(rules[:-1], columns=["host", "path", "verdict"]))
    expected = con.execute(url_filter.FILTER_URLS_SQL).fetchall()
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_no_rules_and_no_pages(table):
    rules = table([], "host string, path string, verdict string")
    pages = table([(1, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in url_filter.filter_urls(pages, rules).collect()] == ["allow"]
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_filter_keeps_every_listed_key(spark):
    from pyspark.sql import functions as F
    keys = spark.range(3000).select(F.concat(F.lit("host"), "id").alias("key"))
    bits = F.get(url_filter.bloom_filter(keys).scalar(), url_filter._block(F.col("key")))
    held = bits.bitwiseAND(url_filter._mask(F.col("key"))) == url_filter._mask(F.col("key"))
    others = spark.range(3000).select(F.concat(F.lit("other"), "id").alias("key"))
    assert keys.where(held).count() == 3000
    assert others.where(held).count() < 30
