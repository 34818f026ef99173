"""Near-duplicate embeddings against all cosines, and the quality of the estimates."""

import math

import numpy as np
import pytest

from cartwheel.llm import near_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, threshold):
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        x = np.array(v, np.float32).astype(float)
        return x / np.linalg.norm(x)
    u = [unit(v) if label is not None else None for _, v, label in rows]
    near = {i: {j for j in range(len(rows)) if i != j and u[i] is not None and u[j] is not None
                and rows[i][2] == rows[j][2] and len(u[i]) == len(u[j]) and u[i] @ u[j] >= threshold}
            for i in range(len(rows))}
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        first = min(rows[j][0] for j in seen)
        out[rows[i][0]] = (len(near[i]), first, first == rows[i][0])
    return out


@pytest.mark.parametrize("block", [512, 16])
def test_equals_all_cosines(table, monkeypatch, block):
    monkeypatch.setattr(nv, "BLOCK", block)
    rng = np.random.default_rng(5)
    rows = []
    for size in [1] * 60 + [2] * 20 + [5] * 8 + [60]:
        base = rng.standard_normal(64)
        for _ in range(size):
            rows.append((base + 0.1 * rng.standard_normal(64)).tolist())
    rows += [rows[-1]] * 30 + [[2 * x for x in rows[-1]]]
    rows = [(i, v, int(rng.integers(0, 2)) if i < 100 else 1) for i, v in enumerate(rows)]
    rows += [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, [None] + [1.0] * 63, 1),
             (904, rows[-1][1], None), (905, [], 1), (906, [1.0, 2.0], 1), (907, [1.0, 2.0], 1), (908, [1e38] * 64, 1)]
    got = {r[0]: tuple(r[1:]) for r in nv.near_vectors(table(rows, SCHEMA), 0.93).collect()}
    assert got == brute_force(rows, 0.93)


def test_odd_rows(table):
    rows = [(None, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (2, [1.0, 0.0], 1)]
    got = sorted(nv.near_vectors(table(rows, SCHEMA)).collect(), key=str)
    assert [tuple(r) for r in got] == [(2, 1, 2, True), (3, 1, 2, False), (None, 0, None, True)]
    assert nv.near_vectors(table([], SCHEMA)).count() == 0


def test_estimates_are_unbiased_and_within_bounds():
    rng = np.random.default_rng(1)
    a = rng.standard_normal((400, 64))
    b = a + rng.standard_normal((400, 64)) * 0.5
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    cosine, error = nv.estimate(*nv.encode(a), b)
    off = cosine - a @ b.T
    assert abs(off.mean()) < 0.005
    assert (np.abs(off) <= error[:, None]).mean() > 0.9999
