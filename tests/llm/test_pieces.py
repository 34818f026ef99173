"""Encoding finds the best path, whatever the text, and decoding gives the text back."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm import pieces
from cartwheel.llm.jobs import piece_vocabulary

SMALL = pieces.Vocabulary(tuple([""] * 256 + [" ", "a", "b", "ab", "ba", " a", "aba", "abab", " b", "é"]),
                          tuple([-1.0] * 256 + [-2.0, -3.0, -3.0, -4.5, -4.0, -3.5, -5.0, -8.0, -4.0, -6.0]), 0)


def best_score(text, codec):
    best = [0.0] + [-math.inf] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = best[end - 1] + codec.unknown
        for start in range(end):
            hit = codec.find.get(text[start:end])
            if hit and hit[1] >= 0:
                best[end] = max(best[end], best[start] + hit[0])
    return best[-1]


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("ab é\n▁x"), max_size=200))
def test_best_path_and_round_trip(text):
    codec = pieces.Codec(SMALL)
    ids = codec.encode(text)
    assert codec.decode(ids) == text
    if text:
        plain = [i for i in ids if i >= 256]
        unknown = sum(c in "\n▁x" for c in text)
        score = sum(SMALL.scores[i] for i in plain) + unknown * codec.unknown
        assert score == pytest.approx(best_score(" " + text, codec))
        assert list(codec.stream(" " + text)) == ids.tolist() == list(codec.short(" " + text))


def test_documents(table):
    vocabulary = piece_vocabulary()
    rows = [(1, "Hello  world\n\nof 日本語 🎉 ▁ \x00"), (2, None), (3, ""), (3, ""), (None, "x" * 5000), (4, " "), (5, "\n")]
    docs = table([(*r, 7) for r in rows], "doc_id long, text string, ids int")
    encoded = pieces.encode_texts(docs, vocabulary)
    got = encoded.collect()
    assert len(got) == len(rows) and all(r.restored and r.n_tokens == len(r.ids) for r in got)
    decoded = pieces.decode_ids(encoded, vocabulary).collect()
    assert sorted(map(repr, map(tuple, decoded))) == sorted(repr((i, t or "")) for i, t in rows)
    assert pieces.encode_texts(docs.limit(0), vocabulary).count() == 0
