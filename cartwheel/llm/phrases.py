"""Phrases whose words stand together more often than their parts would suggest.

Only the longest windows of words are counted, padded where a piece of text ends.  Every
shorter phrase is the beginning of such windows, so one rollup over them gives its count.
A phrase is no more frequent than its words, so windows also end at the first rare word, and
hold numbers of words instead of the words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from cartwheel.functions.fmt import whole_part
from cartwheel.operators.ranking import running_total
from cartwheel.plans.common import materialize

_EXACT = "decimal(38,0)"

#: So many of the most frequent words have their place for a number, and every task holds them.
#: Where more words are frequent, the others have a hash for a number.
NUMBERED = 500_000
#: Different words counted in a task before it passes them on.
HELD = 300_000

#: A-Z as a-z, a full stop for all that ends a piece, and a space for a tab.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
_END = b"."


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in order, with a full stop wherever a piece ends."""
    return (text or "").encode().translate(_PLAIN).replace(_END, b" . ").split()


def frequent_words(docs: DataFrame, least: int) -> DataFrame:
    """``word, number`` of the words that occur ``least`` times, the most frequent first."""
    def run(frames):
        seen = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(words_of(text))
                if len(seen) > HELD:
                    yield pd.DataFrame({"word": list(seen), "f": list(seen.values())})
                    seen = Counter()
        if seen:
            yield pd.DataFrame({"word": list(seen), "f": list(seen.values())})

    counted = docs.select("text").mapInPandas(run, "word binary, f long").groupBy("word").agg(F.sum("f").alias("f"))
    common = counted.where((F.col("f") >= least) & (F.col("word") != F.lit(_END)))
    placed = running_total(common, [F.desc("f"), F.asc("word")], F.lit(1), "place")
    number = F.when(F.col("place") <= NUMBERED, F.col("place")).otherwise(F.xxhash64("word"))
    return placed.select("word", number.alias("number"), "place")


def _hashed(word: bytes) -> int:
    """The number of a word that has no place among the most frequent ones, as Spark's ``xxhash64``."""
    number = xxh64_intdigest(word, 42)
    return number - (1 << 64) if number >> 63 else number


def windows(docs: DataFrame, words: list[bytes], complete: bool, longest: int) -> DataFrame:
    """``lang, n1, n2, ..., f``: the number of each word and of those that follow it, or 0.

    A window ends with its piece.  If ``words`` are ``complete``, it also ends at the first other
    word.  ``f`` is 1, but windows without any word share a row.
    """
    names = [f"n{k + 1}" for k in range(longest)]
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches):
        known = {w: i + 1 for i, w in enumerate(sent.value)}
        known[_END] = -1
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                by_lang: dict[str, list[bytes]] = {}
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    by_lang.setdefault(lang, []).extend([*words_of(text), _END])
                for lang, found in by_lang.items():
                    numbers = [known.get(w, 0) for w in found] if complete else [
                        known.get(w) or _hashed(w) for w in found]
                    n = np.array(numbers + [-1] * (2 * longest), np.int64)
                    starts = np.flatnonzero((n != 0) & (n != -1))
                    starts = np.append(starts, len(n) - longest)
                    ahead = [np.where(n[starts] == -1, 0, n[starts])]
                    for k in range(1, longest):
                        following = n[starts + k]
                        ahead.append(np.where((ahead[-1] == 0) | (following == -1), 0, following))
                    f = np.ones(len(starts), np.int64)
                    f[-1] = np.count_nonzero(n == 0)
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(starts)), *map(pa.array, ahead), pa.array(f)],
                                                     ["lang", *names, "f"])

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return rows.mapInArrow(run, "lang string, " + ", ".join(f"{n} long" for n in [*names, "f"]))


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, size, phrase, f`` of phrases up to ``longest`` words that occur ``least`` times.

    ``size`` 0 stands for the words of a language together, however few.
    """
    words = materialize(docs.sparkSession, frequent_words(docs, least), "words")
    known = words.where(F.col("place") <= NUMBERED).select("word", "place").toPandas().sort_values("place")
    complete = len(known) < NUMBERED
    names = [f"n{k + 1}" for k in range(longest)]
    full = windows(docs, known["word"].map(bytes).tolist(), complete, longest).groupBy("lang", *names).agg(
        F.sum("f").alias("f"))

    size = sum((1 - F.grouping(n).cast("int") for n in names[:-1]), F.lit(0))
    shorter = (full.rollup("lang", *names[:-1])
               .agg(F.sum("f").alias("f"), size.alias("size"), F.grouping("lang").alias("all"))
               .where("all = 0").select("lang", *names[:-1], F.lit(None).cast("long").alias(names[-1]), "f", "size"))
    # Beginnings that reach into the padding repeat a shorter one.  The test waits for the counts,
    # so that both uses of ``full`` share its shuffle.
    frequent = F.when((F.col("f") >= least) | (F.col("size") == 0), ~F.array_contains(F.array(
        *[F.coalesce(n, F.lit(1)) for n in names]), 0))
    counts = shorter.unionByName(full.withColumn("size", F.lit(longest))).where(frequent)
    for n in names:
        own = words.select(F.col("number").alias(n), F.col("word").cast("string").alias(f"w{n}"))
        counts = counts.join(own, n, "left")
    return counts.select("lang", "size", F.concat_ws(" ", *[f"w{n}" for n in names]).alias("phrase"), "f")


def _part(phrase: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(phrase, start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best ``top`` phrases of each language.

    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and those into words at spaces
    and tabs; A-Z count as a-z.  A phrase has 2 to ``longest`` words and occurs ``a >= least``
    times.  Cut in two, its parts occur ``l`` and ``r`` times, and it scores a million times
    ``a * a / (l * r)``, rounded down; the lowest-scoring cut counts, the first on ties.  A
    phrase inside a longer one that has ``inside`` percent of its occurrences is left out.
    ``n`` counts the words of the language.  Ties in ``score`` go to the larger ``a``, then by
    the bytes of the phrase.

    Null and empty texts have no words, a null ``lang`` counts as ``und``, repeated rows count
    each time, and columns other than ``text`` and ``lang`` are not read.
    """
    counts = materialize(docs.sparkSession, phrase_counts(docs, longest, least), "phrases")
    known = counts.where("size > 0").select("lang", "phrase", "f")
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"),
                                            F.split("phrase", " ").alias("words"))

    cut = F.col("cut")
    cuts = (found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "cut", _part(F.col("words"), 1, cut).alias("first"),
                    _part(F.col("words"), cut + 1, F.col("size") - cut).alias("rest")))
    left = known.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = known.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    a, l, r = (F.col(c).cast(_EXACT) for c in ("a", "l", "r"))
    score = whole_part((a * a * F.lit(1_000_000).cast("decimal(7,0)")).cast(_EXACT), (l * r).cast(_EXACT))
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .withColumn("score", score.cast("long")).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*"))

    # Shorter phrases inside each phrase of three words or more, with the most frequent of those around them.
    size, start = F.col("size"), F.col("start")
    around = (found.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
              .select("lang", _part(F.col("words"), start, F.col("length")).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = F.col("longer").isNull() | (F.col("longer").cast(_EXACT) * 100 < a * inside)
    kept = scored.join(around, ["lang", "phrase"], "left").where(free)

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
