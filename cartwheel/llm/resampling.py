"""Choosing the documents that look most like a target, by importance resampling.

Every run of words falls into a bucket.  A bucket that is more common in the target than in
the corpus adds to a document's weight, a rarer one takes from it.  Random noise on the weights
turns the highest scores into a sample, drawn in proportion to how likely the target would
have held the documents.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ranking import running_total
from cartwheel.plans.common import materialize

#: A-Z as a-z, and every ASCII character but letters and digits as a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def run_pattern(words: int) -> regex.Pattern:
    """Matches every run of so many whole words in a text with single spaces, when overlaps count."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (words - 1))


def buckets_of(text: str, patterns: list[regex.Pattern], buckets: int) -> np.ndarray:
    """Bucket of every run of words, repeats counted, shorter runs first."""
    plain = b" ".join(text.encode().translate(_PLAIN).split())
    return np.fromiter((zlib.crc32(m[0]) % buckets for p in patterns for m in p.finditer(plain, overlapped=True)),
                       np.int32)


def with_buckets(rows: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id, n_words, buckets`` of rows with ``doc_id`` and ``text``; a null text has no words."""
    def run(frames):
        patterns = [run_pattern(n) for n in range(1, longest + 1)]
        for frame in frames:
            for low in range(0, len(frame), 500):
                part = frame.iloc[low:low + 500]
                found = [buckets_of(t or "", patterns, buckets) for t in part["text"]]
                words = [len(f) if longest == 1 else len((t or "").encode().translate(_PLAIN).split())
                         for f, t in zip(found, part["text"])]
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_words": words, "buckets": found})
    return rows.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, n_words long, buckets array<int>")


def _counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket: one number a bucket comes to the driver, however large the table."""
    found = features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().toPandas()
    out = np.zeros(buckets)
    out[found["bucket"].to_numpy(dtype=int)] = found["count"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target and of the corpus, rounded down."""
    n, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, least_words: int = 20,
             percent: int = 10, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, with
    A-Z as a-z; features are all runs of 1 to ``longest`` words.  ``weight`` sums the gains of a
    document's features, and ``score`` adds noise that depends on ``seed`` and the doc_id alone.
    Of the rows with an id and ``least_words`` words, ``percent`` in a hundred, rounded down,
    are drawn by score; ``rank`` numbers them from 1, ties by smaller doc_id, and is null for
    the rest.  Null and empty texts have no features and weight 0.  Repeated rows score alike and
    follow each other.  Only ``text`` is read of ``target``; without any, all counts there are 0.
    """
    spark = docs.sparkSession
    features = materialize(spark, with_buckets(docs, longest, buckets), "features")
    wanted = with_buckets(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(_counts(features, buckets), _counts(wanted, buckets))

    def weigh(frames):
        for f in frames:
            yield pd.DataFrame({"doc_id": f["doc_id"], "n_words": f["n_words"], "n_features": f["buckets"].map(len),
                                "weight": [int(gains[b].sum()) if len(b) else 0 for b in f["buckets"]]})

    weighed = features.mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(key, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    able = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    placed = running_total(weighed.withColumns({"score": score, "able": able}),
                           [F.desc("able"), F.desc("score"), F.asc("doc_id")], F.lit(1), "place")
    drawn = placed.where("able").count() * percent // 100
    rank = F.when(F.col("able") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
