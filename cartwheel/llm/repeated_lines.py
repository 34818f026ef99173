"""Line deduplication: repeated runs of lines found with a distributed suffix array.

Lines are cut after sentences, so that a passage that starts or ends inside a line is
found as well.  These short lines form sequences of ids.  Prefix doubling ranks every
position by its next 1, 2, 4, ... lines.  Positions that agree in lines of ``min_words``
words together form one interval of the suffix array, whose common prefix is at least that
long.  The first position of each interval is the copy that stays.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from cartwheel.plans.common import materialize

KEY = ["key", "check"]
#: Between two sentences of a line.
SENTENCE = re.compile(rb"(?<=[.!?] )(?=\S)")
#: A sentence of fewer words is not cut off from the one after it.
SENTENCE_WORDS = 8


def short_lines(line: bytes) -> list[bytes]:
    """Cut a line after each sentence of ``SENTENCE_WORDS`` words or more."""
    parts, open_ = [], []
    for sentence in SENTENCE.split(line):
        open_.append(sentence)
        if len(sentence.split()) >= SENTENCE_WORDS:
            parts.append(b"".join(open_))
            open_ = []
    return parts + [b"".join(open_)] if open_ else parts


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"key": F.xxhash64("doc_id", "text"), "check": F.hash("text")})


def line_ids(docs: DataFrame) -> DataFrame:
    """Every short line with a word in it: its document, place among these lines, id and word count."""
    def run(batches):
        for batch in batches:
            rows, place, ids, words = [], [], [], []
            for r, text in enumerate(batch.column(3).cast(pa.large_binary()).to_pylist()):
                before = len(ids)
                for line in text.split(b"\n"):
                    for part in short_lines(line):
                        size = len(part.split())
                        if size:
                            ids.append(xxhash.xxh3_64_intdigest(part.strip()))
                            words.append(size)
                rows.append(np.full(len(ids) - before, r))
                place.append(np.arange(len(ids) - before, dtype=np.int32))
            if ids:
                took = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(took) for c in range(3)), pa.array(np.concatenate(place)),
                     pa.array(np.array(ids, np.uint64).view(np.int64)), pa.array(words, pa.int32())],
                    ["doc_id", *KEY, "place", "line", "words"])
    return (_keyed(docs).where("text <> ''").select(F.col("doc_id").cast("long"), *KEY, "text")
            .mapInArrow(run, "doc_id long, key long, check int, place int, line long, words int"))


def _without(text: str, starts, ends) -> str:
    """``text`` without the short lines at the places from each start up to its end."""
    gone = np.zeros(max(ends) + 1, np.int64)
    np.add.at(gone, starts, 1)
    np.add.at(gone, ends, -1)
    gone = np.cumsum(gone) > 0
    left, at = [], 0
    for line in text.encode().split(b"\n"):
        parts = []
        for part in short_lines(line):
            here = bool(part.split())
            if not (here and at < len(gone) and gone[at]):
                parts.append(part)
            at += here
        if parts:
            left.append(b"".join(parts))
    return b"\n".join(left).decode()


@F.pandas_udf(StringType())
def _cut(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else _without(t, a, b) for t, a, b in zip(text, starts, ends)], dtype=object)


def _ranked(spark, pairs: DataFrame, name: str) -> DataFrame:
    """Give each distinct pair a number that keeps their order, without gathering them."""
    ordered = (pairs.select("first", "then").distinct().repartitionByRange("first", "then")
               .sortWithinPartitions("first", "then"))
    return materialize(spark, ordered.withColumn("next_rank", F.monotonically_increasing_id()), name)


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``key, check, starts, ends``: the places to delete in each document that repeats a passage."""
    spark = docs.sparkSession
    lines = materialize(spark, line_ids(docs), "lines")
    often = lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    known = lines.join(often, "line").dropDuplicates([*KEY, "place"])

    # Runs of repeated lines.  A passage has just enough lines for min_words, seen from its first
    # line (``length``) or from its last (up to ``longest``), so passages cover a repeated run to both ends.
    in_doc = Window.partitionBy(*KEY).orderBy("place")
    known = known.withColumn("run", F.col("place") - F.row_number().over(in_doc))
    whole = Window.partitionBy(*KEY, "run")
    in_run = whole.orderBy("place")
    known = (known.withColumn("total", F.sum("words").over(whole)).where(F.col("total") >= min_words)
             .withColumn("until", F.sum("words").over(in_run)).withColumn("before", F.col("until") - F.col("words")))
    shortest = F.count("*").over(whole.orderBy("before").rangeBetween(0, min_words - 1))
    longest = F.count("*").over(whole.orderBy("until").rangeBetween(0, min_words - 1))
    known = known.withColumns({"length": F.when(F.col("total") - F.col("before") >= min_words, shortest), "longest": longest})
    ranks = materialize(spark, known.select(
        "doc_id", *KEY, "run", "place", "length", F.when(F.col("length").isNotNull(), F.greatest("length", "longest"))
        .alias("longest"), F.col("line").alias("rank")), "ranks")
    most = ranks.agg(F.max("longest")).first()[0] or 0

    passages, step = [], 1
    while step <= most:
        # A passage of step to 2 * step - 1 lines is two blocks of ``step`` lines that may overlap.
        near = F.collect_list("rank").over(in_run.rowsBetween(0, step - 1))
        sizes = F.sequence(F.greatest("length", F.lit(step)), F.least("longest", F.lit(2 * step - 1)))
        fits = (F.col("length") < 2 * step) & (F.col("longest") >= step)
        passages.append(ranks.withColumn("near", near).where(fits).withColumn("size", F.explode(sizes))
                        .select("doc_id", *KEY, "place", "size", "rank", F.get("near", F.col("size") - step).alias("end")))
        if 2 * step <= most:
            # Only lines within a passage of 2 * step lines or more are ranked further.
            reach = F.max(F.when(F.col("longest") >= 2 * step, F.col("place") + F.col("longest"))).over(in_run)
            pairs = ranks.withColumns({"first": F.col("rank"), "reach": reach, "then": F.coalesce(
                F.lead("rank", step).over(in_run), F.lit(-2**63))}).where("reach > place")
            pairs = materialize(spark, pairs.drop("rank", "reach"), "pairs")
            ranks = materialize(spark, pairs.join(_ranked(spark, pairs, "order"), ["first", "then"])
                                .drop("first", "then").withColumnRenamed("next_rank", "rank"), "ranks")
        step *= 2
    if not passages:
        return ranks.select(*KEY, F.array("place").alias("starts"), F.array("place").alias("ends")).limit(0)
    every = passages[0]
    for more in passages[1:]:
        every = every.unionByName(more)
    interval = ["size", "rank", "end"]
    every = materialize(spark, every, "passages")
    first = every.groupBy(*interval).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *KEY, "place")).alias("first"),
        F.count("*").alias("copies")).where("copies > 1")
    same_doc = (F.col("first.key") == F.col("key")) & (F.col("first.check") == F.col("check"))
    # A copy that overlaps the first one in the same document starts after it.
    start = F.when(same_doc, F.greatest("place", F.col("first.place") + F.col("size"))).otherwise(F.col("place"))
    return (every.join(first, interval)
            .select(*KEY, start.cast("int").alias("start"), (F.col("place") + F.col("size")).cast("int").alias("stop"))
            .where("start < stop").groupBy(*KEY, "stop").agg(F.min("start").alias("start"))
            .groupBy(*KEY).agg(F.collect_list(F.struct("start", "stop")).alias("gone"))
            .select(*KEY, F.col("gone.start").alias("starts"), F.col("gone.stop").alias("ends")))


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the later copies of passages of at least ``min_words`` words in whole sentences.

    Sentences end with a line or with ``. ``, ``! `` or ``? ``; short ones count as part of
    the next.  The copy in the smallest
    doc_id, and there the earliest, stays; rows without a doc_id come last.  Shorter repeats
    stay, so do lines without words, and null texts.  A passage that repeats within a document
    counts too.  Rows that are equal in doc_id and text are one document and stay alike.
    ``n_chars``, if there is one, is set to the new length.
    """
    gone = later_copies(docs, min_words)
    names = {"key": "_key", "check": "_check", "starts": "_starts", "ends": "_ends"}
    keyed = docs.withColumns({"_key": F.xxhash64("doc_id", "text"), "_check": F.hash("text")})
    joined = keyed.join(gone.withColumnsRenamed(names), ["_key", "_check"], "left")
    # Python sees the texts that lose something, and no others.
    repeats = F.col("_starts").isNotNull()
    out = joined.withColumn("_left", _cut(F.when(repeats, F.col("text")), "_starts", "_ends"))
    out = out.withColumn("text", F.when(repeats, F.col("_left")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(repeats, length).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
