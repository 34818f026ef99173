"""The mix keeps every source within one block of its share, and every document has its place."""

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm.mixing import in_mixed_order, mix_sources, schedule, tempered_weights


def check_shares(weights, length):
    """Every source is less than one block off its exact share after each of the first slots."""
    total = sum(map(Fraction, weights.values()))
    share = {s: Fraction(w) / total for s, w in weights.items()}
    done = dict.fromkeys(weights, 0)
    plan = schedule(weights, {s: math.ceil(w * length) for s, w in share.items()})
    for t, (name, block, release, deadline, slot) in enumerate(plan):
        assert slot == t and release <= slot < deadline and block == done[name]
        done[name] += 1
        assert all(abs(done[s] - w * (t + 1)) < 1 for s, w in share.items())
        if t + 1 == length:
            return
    raise AssertionError("the mix ends early")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(1e-6, 1000), min_size=1, max_size=12), st.integers(12, 300))
def test_less_than_one_block_off(weights, length):
    check_shares({str(i): w for i, w in enumerate(weights)}, length)


def test_no_error_adds_up():
    check_shares({"large": (19 / 2) ** 0.5, **{str(i): 1.0 for i in range(19)}}, 20_000)


def test_many_and_tiny_sources(table):
    docs = table([(i, str(i % 1200), "text") for i in range(2400)], "doc_id long, source string, text string")
    weights = {str(i): 1e-5 if i == 7 else 1.0 for i in range(1200)}
    got = mix_sources(docs, weights, block_chars=5).collect()
    assert len({r.slot for r in got}) == 2400
    assert all(r.release <= r.slot < r.deadline for r in got)
    assert max(r.slot for r in got if r.source == "7") > 100_000_000


def test_every_document_has_its_place(table):
    rows = [(i, "big" if i % 3 else None if i % 2 else "small", "x" * (i % 90), 0) for i in range(900)]
    rows += [(5, "big", None, 0), (5, "big", None, 0), (None, "extra", "y", 0)]
    docs = table(rows, "doc_id long, source string, text string, slot int")
    got = mix_sources(docs, {"big": 2, None: 1, "small": 1}, block_chars=500).collect()
    assert sorted(map(repr, ((r.doc_id, r.source, r.text) for r in got))) == sorted(repr(r[:3]) for r in rows)
    assert {r.source for r in got if r.slot is None} == {"extra"}
    placed = {(r.source, r.block): r.slot for r in got if r.slot is not None}
    assert len(set(placed.values())) == len(placed)
    for (source, block), slot in placed.items():
        assert abs(slot * (0.5 if source == "big" else 0.25) - block) <= 1
        held = sum(len(r.text or "") + 1 for r in got if (r.source, r.block) == (source, block))
        assert held < 500 + 90


def test_order_and_odd_input(table):
    docs = table([(i, "ab"[i % 2], "t" * 40) for i in range(100)], "doc_id long, source string, text string")
    order = [r.source for r in in_mixed_order(docs, tempered_weights(docs), block_chars=41).collect()]
    assert all(abs(order[:n].count("a") - n / 2) <= 1 for n in range(100))
    assert mix_sources(docs.limit(0), {}).count() == 0
    with pytest.raises(ValueError):
        list(schedule({"a": 0.0}, {"a": 10}))
