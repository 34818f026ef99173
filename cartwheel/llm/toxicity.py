"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one that adds what is
typical of toxic text.  A passage in which toxic wording occurs compresses better with the
second.  Every text is cut into windows of two words, and the gains of its windows give a
score, calibrated on labelled documents: toxic documents have many windows with a gain for
their length, while others have one now and then.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.labelled import labelled_sample, logistic

WINDOW = 2
#: The compressor takes over so many bytes at least from what it knows.
MATCH = 4
#: Each window follows so many bytes of ordinary text.  They compress alike with both
#: dictionaries and keep the compressor from storing a short window as it is.
LEAD = 60
#: Windows are counted by whether they save so many bytes.
STEPS = (1, 2, 3, 4, 6, 8)
FEATURES = 4 + 2 * len(STEPS)
#: A piece of wording is typical if it occurs in so many toxic documents at least, and is
#: so many times as frequent there.
SUPPORT, RATIO, EVIDENCE = 5, 10, 20
TYPICAL, COMMON = 300, 1500


class Model(NamedTuple):
    """Contents of both dictionaries and the weights that turn window gains into a score."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _pieces(text: str) -> set[str]:
    """A text's words and their beginnings, from four letters on."""
    return {" " + w[:k] for w in set(text.lower().split()) for k in range(min(4, len(w)), min(len(w), 24) + 1)}


def dictionaries(sample: list[tuple[str, int]]) -> tuple[bytes, bytes]:
    """Dictionary contents for ordinary and for toxic text; the most telling wording comes last."""
    toxic = [t for t, y in sample if y]
    fair = [t for t, y in sample if not y]
    words = Counter(w for t in fair for w in set(t.lower().split()))
    common = sorted(words, key=lambda w: (-words[w] * (len(w) + 1), w))[:COMMON]
    ordinary = "".join(" " + w for w in reversed(common)).encode()
    often = Counter(p for t in toxic for p in _pieces(t))
    often = Counter({p: n for p, n in often.items() if n >= SUPPORT})
    rare = Counter(p for t in fair for p in _pieces(t) & often.keys())
    value = {}
    for p, n in often.items():
        ratio = (n + 0.5) / (len(toxic) + 1) * (len(fair) + 1) / (rare[p] + 0.5)
        if ratio > RATIO and n * np.log(ratio) > EVIDENCE:
            value[p] = n * np.log(ratio)
    typical: list[str] = []
    for p in sorted(value, key=lambda p: (-value[p], -len(p), p)):
        if len(typical) < TYPICAL and not any(p in q or q in p for q in typical):
            typical.append(p)
    return ordinary, "".join(reversed(typical)).encode() + ordinary


@lru_cache(maxsize=8)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=15, hash_log=15, search_log=5, min_match=MATCH, target_length=64,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_checksum=False, write_dict_id=False)
    if len(content) < 8:
        return zstandard.ZstdCompressor(compression_params=params)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=params)


def _slots(text: bytes) -> np.ndarray:
    """A slot in a table of 2^20 for each ``MATCH`` bytes in a row."""
    rows = np.ndarray(max(len(text) - MATCH + 1, 0), "<u4", text, strides=(1,))
    return rows * np.uint32(2654435761) >> np.uint32(12)


@lru_cache(maxsize=8)
def _telling(ordinary: bytes, toxic: bytes) -> np.ndarray:
    """The slots of what only the toxic dictionary holds."""
    table = np.zeros(1 << 20, bool)
    table[_slots(toxic[:len(toxic) - len(ordinary) + MATCH - 1])] = True
    return table


def savings(text: str, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Bytes that the toxic dictionary saves in each window of a text.

    A window that has no ``MATCH`` bytes in common with the toxic wording compresses alike with
    both dictionaries, so only the others are compressed.
    """
    words = text.lower().encode().split()
    saved = np.zeros(-(-len(words) // WINDOW))
    plain, other = _compressor(ordinary).compress, _compressor(toxic).compress
    lead = ordinary[-LEAD:] + b" "
    line = b" " + b" ".join(words) + b" "
    starts = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))[:-1:WINDOW]
    shared = np.flatnonzero(_telling(ordinary, toxic)[_slots(line)])
    for k in np.unique(np.searchsorted(starts, shared, "right") - 1).tolist():
        window = lead + b" ".join(words[k * WINDOW:(k + 1) * WINDOW]) + b" "
        saved[k] = len(plain(window)) - len(other(window))
    return saved


def gains(text: str, ordinary: bytes, toxic: bytes) -> list[float]:
    """What the toxic dictionary saves in a text's windows.

    The most bytes in a window, in the best three and on average, large gains on average,
    and for each of ``STEPS`` the share of windows that reach it and their number up to three.
    """
    saved = np.sort(savings(text, ordinary, toxic))[::-1]
    n = len(saved)
    reach = [int((saved >= step).sum()) for step in STEPS]
    most = [saved[0], saved[:3].sum(), saved.mean(), saved[saved > 4].sum() / n] if n else [0.0] * 4
    return [*most, *(np.log((r + 0.3) / (n + 3)) for r in reach), *(min(r, 3) for r in reach)]


def train(sample: list[tuple[str, int]]) -> Model:
    """Fit dictionaries and calibration; each half is scored with the other half's dictionaries."""
    y = np.array([v for _, v in sample], float)
    if not 0 < y.sum() < len(y):
        return Model(b"", b"", (0.0,) * FEATURES + (10.0 if y.sum() else -10.0,))
    x = np.zeros((len(sample), FEATURES))
    for half in (0, 1):
        pair = dictionaries(sample[half::2])
        x[1 - half::2] = [gains(t, *pair) for t, _ in sample[1 - half::2]]
    return Model(*dictionaries(sample), tuple(logistic(x, y).tolist()))


def score(texts: list[str], model: Model) -> np.ndarray:
    """Chance of each text to be toxic, 0 to 1."""
    x = np.array([gains(t, model.ordinary, model.toxic) for t in texts], float).reshape(-1, FEATURES)
    w = np.array(model.weights)
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 5000) -> Model:
    """Learn ``labels.toxic`` from at most ``rows`` labelled documents, on the driver."""
    return train(labelled_sample(docs, labels, "toxic", rows))


def chance_of_toxicity(model: Model, text: Column) -> Column:
    """The score of a text column; null counts as empty."""
    @F.pandas_udf("double")
    def chance(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(score([t or "" for t in texts], model))
    return chance(text)


def with_toxicity(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` and ``predicted``, 1 from ``threshold`` on, from the whole text alone.

    Null and empty texts get the score of a text without any gain.  Columns of ``docs`` with
    these names are replaced.
    """
    return (docs.withColumn("score", chance_of_toxicity(model, F.col("text")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
