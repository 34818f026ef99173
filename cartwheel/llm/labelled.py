"""A bounded, repeatable sample of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple[str, int]]:
    """Text and 0/1 label of at most ``rows`` labelled documents, chosen by a hash of doc_id.

    Other labels, nulls among them, are left out.  The chosen ids are at most ``rows``, so
    they are broadcast, and the documents are read once without a shuffle.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label in (0, 1)")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = sorted(found.select("doc_id", "label", F.coalesce("text", F.lit(""))).limit(2 * rows).collect())
    return [(text, int(value)) for _, value, text in found]


def logistic(x, y, penalty: float = 1.0, rounds: int = 25):
    """Weights of a logistic regression by Newton's method; the last one is the constant."""
    import numpy as np
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w
