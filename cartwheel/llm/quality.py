"""Quality classifier: averaged n-gram vectors with a softmax, trained by stochastic gradient descent.

Words, pairs of words and runs of three and four bytes are hashed to learned vectors.  A
document is the mean of its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.hashing import BASE, chunks, mix, words
from cartwheel.llm.labelled import labelled_sample

BUCKETS, SIZE = 1 << 16, 8
EPOCHS, RATE = 5, 2.0


class Model(NamedTuple):
    """What each hashed n-gram adds to the odds of good quality, and the constant."""

    odds: np.ndarray
    constant: float


def _grams(texts: list[bytes]) -> Iterator[list[np.ndarray]]:
    """Buckets of each text's words and pairs, and of its runs; both kinds weigh the same."""
    for text, word in zip(texts, words(texts)):
        pair = mix(word[1:] * BASE + word[:-1])
        # A word that follows itself is the same feature whatever the word.
        pair[word[1:] == word[:-1]] = 1
        raw = np.frombuffer(text, np.uint8).astype(np.uint32)
        three = raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16 if len(raw) > 2 else raw[:0]
        four = three[:-1] ^ raw[3:] << 24 if len(raw) > 3 else raw[:0]
        runs = (np.concatenate([three, four]) * np.uint32(0x9E3779B1)) >> np.uint32(16)
        named = np.concatenate([word, pair]) & np.uint64(BUCKETS - 1)
        yield [k.astype(np.int64) for k in (named, runs) if len(k)]


def train(sample: list[tuple[str, int]], seed: int = 0) -> Model:
    """Fit vectors and softmax on labelled texts."""
    y = np.array([v for _, v in sample])
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(BUCKETS, np.float32), 10.0 if len(y) and y[0] else -10.0)
    rng = np.random.default_rng(seed)
    seen = []
    for parts in _grams([t.encode() for t, _ in sample]):
        at, share = [], []
        for p in parts:
            k, n = np.unique(p, return_counts=True)
            at.append(k)
            share.append(n / n.sum() / len(parts))
        seen.append((np.concatenate(at), np.concatenate(share)) if parts else (np.zeros(0, int), np.zeros(0)))
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE))
    top, constant = np.zeros((2, SIZE)), np.zeros(2)
    steps = EPOCHS * len(sample)
    done = 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(sample)):
            rate = RATE * (1 - done / steps)
            done += 1
            at, share = seen[i]
            mean = share @ vectors[at]
            z = top @ mean + constant
            p = np.exp(z - z.max())
            off = p / p.sum() - np.eye(2)[y[i]]
            back = off @ top
            top -= rate * np.outer(off, mean)
            constant -= 0.1 * rate * off
            np.subtract.at(vectors, at, rate * np.outer(share, back))
    return Model((vectors @ (top[1] - top[0])).astype(np.float32), float(constant[1] - constant[0]))


def score(texts: list[bytes], model: Model) -> np.ndarray:
    """Chance of each text to be of good quality, 0 to 1."""
    z = [sum(model.odds[p].mean(dtype=float) for p in parts) / max(len(parts), 1) for parts in _grams(texts)]
    return 1 / (1 + np.exp(-np.clip(np.array(z, float) + model.constant, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 2000) -> Model:
    """Learn ``labels.quality`` from at most ``rows`` labelled documents, on the driver."""
    return train(labelled_sample(docs, labels, "quality", rows))


def chance_of_quality(model: Model, text: Column) -> Column:
    """The score of a text column; null counts as empty."""
    @F.pandas_udf("double")
    def chance(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            data = [(t or "").encode() for t in texts]
            yield pd.Series(np.concatenate([score(data[c], model) for c in chunks(data)] or [np.zeros(0)]))
    return chance(text)


def with_quality(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` and ``predicted``, 1 from ``threshold`` on, from the whole text alone.

    Null and empty texts get the score that the constant gives.  Columns of ``docs`` with
    these names are replaced.
    """
    return (docs.withColumn("score", chance_of_quality(model, F.col("text")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
