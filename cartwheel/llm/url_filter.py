"""URL filtering: a blocked Bloom filter in front of an exact join with the listed URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit blocks of the filter (128 KB). More listed URLs only mean more rows that reach the join.
BLOCKS = 1 << 14


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path after the first ``://``; both empty without one."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _mask(key: Column) -> Column:
    """Up to four bits of a key's block."""
    h = F.xxhash64(key, F.lit(1))
    a, b, c, d = (F.call_function("shiftleft", F.lit(1).cast("long"),
                                  F.shiftright(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(4))
    return a.bitwiseOR(b).bitwiseOR(c).bitwiseOR(d)


def bloom_filter(keys: DataFrame) -> DataFrame:
    """One row: the filter's blocks as an array, for a table with a column ``key``."""
    spark = keys.sparkSession
    filled = keys.groupBy(_block(F.col("key")).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
    every = spark.range(BLOCKS).select(F.col("id").cast("int").alias("block")).join(filled, "block", "left")
    cells = F.array_sort(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(cells.getField("bits").alias("filter"))


def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, url, host, path, rule, verdict`` of every row of ``pages``.

    ``rules`` lists canonical URLs as ``host``, ``path`` and ``verdict``.  A rule fits its
    host and all subdomains where the URL's path starts with the rule's path; the longest
    fitting rule decides, and ``otherwise`` holds for the rest.  Of rules that repeat an
    address the last verdict in alphabetical order holds; rules with nulls are ignored.
    A URL that is null or has no ``://`` has an empty host and path and fits no rule.

    Every address a URL could be listed under is tested against the filter, and only
    possible hits go on to the join, which removes the filter's false positives.
    """
    rules = (rules.where("host is not null and path is not null and verdict is not null")
             .groupBy(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"))
             .agg(F.max("verdict").alias("verdict"), F.max(F.length("path")).alias("path_length")))
    host, path = url_parts(F.col("url"))
    base = pages.select("page_id", "url").select("page_id", "url", host.alias("host"), path.alias("path"))

    labels = F.split("host", "[.]", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = rules.agg(F.collect_set("path_length").alias("lengths")).scalar()
    asked = (base.where("host <> ''").withColumn("suffix", F.explode(hosts))
             .withColumn("length", F.explode(lengths)).where(F.col("length") <= F.length("path"))
             .withColumn("key", F.concat("suffix", F.expr("left(path, length)")))
             .withColumn("host_length", F.length("suffix")))
    bits = F.get(bloom_filter(rules.select("key")).scalar(), _block(F.col("key")))
    possible = asked.where(bits.bitwiseAND(_mask(F.col("key"))) == _mask(F.col("key")))
    hit = F.struct(F.length("key").alias("length"), "host_length", "key", "verdict")
    row = ["page_id", "url", "host", "path"]
    hits = possible.join(rules, ["key", "host_length"]).select(*row, hit.alias("hit"), F.lit(0).alias("rows"))
    found = (base.select(*row, F.lit(None).cast(hits.schema["hit"].dataType).alias("hit"), F.lit(1).alias("rows"))
             .unionByName(hits).groupBy(*row).agg(F.max("hit").alias("hit"), F.sum("rows").alias("rows")))
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select(*row, F.col("hit.key").alias("rule"),
                    F.coalesce("hit.verdict", F.lit(otherwise)).alias("verdict")))


#: What :func:`filter_urls` returns, as one query over the tables ``pages`` and ``rules``.
FILTER_URLS_SQL = """
with parts as (
  select page_id, url, row_number() over () as row,
         translate(coalesce(regexp_extract(url, '^(?s:.*?)://([^/?#]*)([^?#]*)', 1), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
         coalesce(regexp_extract(url, '^(?s:.*?)://([^/?#]*)([^?#]*)', 2), '') as path
  from pages),
fits as (
  select p.row, r.host || r.path as rule, r.verdict,
         row_number() over (partition by p.row order by length(r.host || r.path) desc, length(r.host) desc,
                            r.verdict desc) as place
  from parts p join rules r
    on (p.host = r.host or ends_with(p.host, '.' || r.host)) and starts_with(p.path, r.path))
select p.page_id, p.url, p.host, p.path, f.rule, coalesce(f.verdict, 'allow') as verdict
from parts p left join fits f on f.row = p.row and f.place = 1
"""
