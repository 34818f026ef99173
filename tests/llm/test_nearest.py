"""Nearest vectors against all distances."""

import math

import numpy as np
import pytest

from cartwheel.llm import nearest as nn

SCHEMA = "vec_id long, embedding array<float>, score int, id string"


def brute_force(rows, asked, k):
    fine = [(i, np.array(v, np.float32).astype(float)) for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = {}
    for q, v in fine:
        if asked(q):
            near = sorted((math.sqrt(((v - x) ** 2).sum()), i) for i, x in fine if i != q and len(x) == len(v))
            out[q] = near[:k]
    return out


def search(table, rows, asked, k, **options):
    vectors = table([(i, v, 7, "x") for i, v in rows], SCHEMA)
    got = {}
    for r in nn.nearest_vectors(vectors, vectors.where(asked), k, **options).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    return got


def test_small_tables_are_searched_exactly(table):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((60, 8)))]
    rows += [(100 + i, rows[5][1]) for i in range(40)] + [(200 + i, [0.0] * i + [1.0] + [0.0] * (7 - i)) for i in range(8)]
    rows += [(300, None), (301, [0.0] * 8), (302, [math.nan] * 8), (303, [None] + [1.0] * 7), (304, []),
             (None, [1.0] * 8), (305, [1.0, 2.0]), (306, [2.0, 2.0]), (307, [1e30] * 8)]
    got, expected = search(table, rows, "true", 4), brute_force(rows, lambda q: True, 4)
    assert got.keys() == expected.keys()
    for q in got:
        assert [i for _, i in got[q]] == [i for _, i in expected[q]]
        assert [d for d, _ in got[q]] == pytest.approx([d for d, _ in expected[q]], rel=1e-12)


def test_empty_table(table):
    assert search(table, [], "true", 4) == {}
    assert search(table, [(1, [1.0, 0.0])], "true", 4) == {}


@pytest.mark.parametrize("block", [4096, 100])
def test_recall_over_many_cells(table, monkeypatch, block):
    monkeypatch.setattr(nn, "BLOCK", block)
    rng = np.random.default_rng(4)
    middle = rng.standard_normal((60, 16))
    x = middle[rng.integers(0, 60, 6000)] + 0.3 * rng.standard_normal((6000, 16))
    x[-1] = 50
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = search(table, rows, "vec_id % 50 = 0 or vec_id = 5999", 10)
    expected = brute_force(rows, lambda q: q % 50 == 0 or q == 5999, 10)
    assert got.keys() == expected.keys() and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for _, i in got[q]} & {i for _, i in expected[q]}) for q in got)
    assert hits >= 0.9 * 10 * len(got)
    assert {i for _, i in got[5999]} == {i for _, i in expected[5999]}


def test_neighbouring_cells_come_in_order():
    steps = nn.neighbouring(np.array([0.1, 0.6, 0.45]), 27)
    inside = np.array([0.1, 0.6, 0.45])
    cost = [sum((f if s < 0 else 1 - f) ** 2 for f, s in zip(inside, row) if s) for row in steps]
    assert len({tuple(s) for s in steps}) == 27 and not steps[0].any()
    assert cost == sorted(cost)
