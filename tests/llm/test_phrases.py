"""Phrases against plain counts over made-up texts."""

import random
import re
from collections import Counter

import pytest

from cartwheel.llm import phrases


def brute_force(docs, longest, least, inside, top):
    f, n = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = tuple(re.findall(r"[^\x20\x09]+", piece))
            n[lang] += len(w)
            f.update((lang, w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    found = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= least}
    out = {}
    for (lang, w), a in found.items():
        if any(g == lang and len(v) > len(w) and 100 * b >= inside * a
               and any(v[i:i + len(w)] == w for i in range(len(v))) for (g, v), b in found.items()):
            continue
        cuts = [(10**6 * a * a // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, rows in out.items()
                  for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top]))


@pytest.mark.parametrize("longest, top, numbered", [(3, 2000, 1000), (4, 7, 3), (2, 2000, 1000)])
def test_equals_plain_counts(table, monkeypatch, longest, top, numbered):
    monkeypatch.setattr(phrases, "NUMBERED", numbered)
    monkeypatch.setattr(phrases, "HELD", 20)
    rng = random.Random(7)
    words = ["New", "york", "CITY", "été", "É", "of", "the", "a\xa0b", "日本", "x-y"]
    docs = []
    for i in range(150):
        text = "".join(rng.choice(words[:2 + i % 9]) + rng.choice([" ", " ", "  ", "\t", ". ", "\r\n", "\x0b", "?!"])
                       for _ in range(rng.randrange(60)))
        docs.append((text, rng.choice(["en", "fr", None])))
    docs += [(None, "en"), ("", None), (" \t.", "de"), ("one two", "xx"), ("a b " * 20000, "long")] + [docs[0]] * 3
    rows = table([(t, lang, 1, "n") for t, lang in docs], "text string, lang string, n int, phrase string")
    got = sorted(tuple(r) for r in phrases.collocations(rows, longest, 5, 50, top).collect())
    assert got == brute_force(docs, longest, 5, 50, top)


def test_empty_table(table):
    assert phrases.collocations(table([], "text string, lang string")).count() == 0
