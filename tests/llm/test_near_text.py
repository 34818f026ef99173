"""Near-duplicate documents against a brute-force comparison of all pairs."""

import random

import pytest

from cartwheel.llm import near_text
from cartwheel.llm.near_text import near_duplicates, shingles


def brute_force(rows, size, num, den):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        n = min(size, len(w))
        sets[i] = {b" ".join(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j]:
                if den * len(sets[i] & sets[j]) >= num * len(sets[i] | sets[j]):
                    a, b = sorted((top(i), top(j)))
                    group[b] = a
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def made_up_corpus(seed, groups, copies):
    """Invented word salad with edited copies, odd white space and repeated texts."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    rows = [(0, ""), (1, "one"), (2, "ONE"), (3, " \t"), (4, None), (5, "one two"), (6, "É é"), (7, "é é")]
    for _ in range(groups):
        base = [rng.choice(words) for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, copies)):
            w = list(base)
            for _ in range(rng.randint(0, 4)):
                w[rng.randrange(len(w))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(w)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("size,num,den,block", [(3, 85, 100, 256), (5, 80, 100, 256), (3, 85, 100, 8)])
def test_equals_brute_force(spark, table, monkeypatch, size, num, den, block):
    monkeypatch.setattr(near_text, "BLOCK", block)
    rows = made_up_corpus(size + block, 60, 12) + [(5000 + i, t) for i, t in made_up_corpus(9, 1, 60)[:50]]
    got = near_duplicates(table(rows, "doc_id long, text string"), size, num, den).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute_force(rows, size, num, den)


def test_odd_rows(table):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (None, "a b c", None), (2, None, "y"), (3, "a  b\nC", "z")]
    docs = table(rows, "doc_id long, text string, component_id string")
    got = sorted(near_duplicates(docs, 3).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False),
                                       (None, 1, None, True)]
    assert near_duplicates(docs.limit(0), 3).count() == 0


def test_shingles_do_not_cross_texts():
    together = shingles([b"a b c d", b"", b"E f", b"a b c d"], 3)
    alone = [shingles([t], 3)[0] for t in (b"a b c d", b"", b"e F", b"A b c d")]
    assert [s.tolist() for s in together] == [s.tolist() for s in alone]
    assert [len(s) for s in together] == [2, 0, 1, 2]
