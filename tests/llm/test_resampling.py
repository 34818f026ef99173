"""Importance resampling against a plain count over made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

from cartwheel.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest, buckets):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORD.findall(lower)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def brute_force(docs, target, longest, buckets, least, percent, seed):
    own = [(i, *features(t, longest, buckets)) for i, t in docs]
    s = Counter(b for *_, f in own for b in f)
    t = Counter(b for text in target for b in features(text, longest, buckets)[1])
    a, b = sum(s.values()), sum(t.values())
    rows = []
    for i, words, f in own:
        weight = sum(math.floor(1000 * math.log((t[x] + 1) * (a + buckets) / ((s[x] + 1) * (b + buckets)))) for x in f)
        score = None
        if i is not None:
            h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(f), weight, score, words >= least and i is not None))
    able = sorted((-r[3], r[0]) for r in rows if r[4])
    rank = {i: n + 1 for n, (_, i) in enumerate(able[:len(able) * percent // 100])}
    return [(*r[:4], rank.get(r[0])) for r in rows]


def test_equals_plain_counts(table):
    texts = ["The Cat's_paw, 7 mice-and ÉTÉ été 日本 🎉x " * (1 + i % 5) + f"word{i % 7} A" for i in range(80)]
    docs = list(enumerate(texts)) + [(100, None), (101, ""), (102, " \n\x00.,"), (None, "the cat"), (103, "cat " * 30000)]
    target = ["the cat the cat été", None, "word3 word3 word3 a"]
    rows = table([(i, t, 5, "x") for i, t in docs], "doc_id long, text string, score int, rank string")
    wanted = table([(t,) for t in target], "text string")
    for longest, buckets in ((1, 10_000), (3, 50)):
        got = resample(rows, wanted, longest, buckets, 12, 30, 9).collect()
        expected = brute_force(docs, target, longest, buckets, 12, 30, 9)
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_empty_tables(table):
    docs, none = table([(1, "a b c")], "doc_id long, text string"), table([], "doc_id long, text string")
    assert resample(none, docs).count() == 0
    assert [r["rank"] for r in resample(docs, none, least_words=1, percent=100).collect()] == [1]
