"""Walking over sorted partitions one group at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Each run of rows with equal ``keys``, as column arrays, also across batches.

    The rows must be sorted by ``keys`` and the keys must hold integers.  Only the
    group at hand is held, so callers bound the memory by bounding their groups.
    """
    rest: dict[str, np.ndarray] | None = None
    for frame in frames:
        if not len(frame):
            continue
        cols = {c: frame[c].to_numpy() for c in frame.columns}
        if rest is not None:
            cols = {c: np.concatenate([rest[c], v]) for c, v in cols.items()}
        changed = np.zeros(len(cols[keys[0]]) - 1, bool)
        for k in keys:
            changed |= cols[k][1:] != cols[k][:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield {c: v[start:end] for c, v in cols.items()}
        rest = {c: v[cuts[-1]:] for c, v in cols.items()}
    if rest is not None:
        yield rest


def union(parent: list[int], a: int, b: int) -> bool:
    """Join two nodes of a union-find forest; False if they were already joined."""
    a, b = find(parent, a), find(parent, b)
    if a == b:
        return False
    parent[max(a, b)] = min(a, b)
    return True


def find(parent: list[int], a: int) -> int:
    while parent[a] != a:
        parent[a] = parent[parent[a]]
        a = parent[a]
    return a
