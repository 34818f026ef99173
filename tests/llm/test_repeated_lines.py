"""Line deduplication against a search over all pairs of positions."""

import random
import re

import pytest

from cartwheel.llm.repeated_lines import drop_repeated_passages


def cut(line):
    """Sentences of a line; one of fewer than eight words is joined to the next."""
    parts = re.split(r"(?<=[.!?] )(?=\S)", line)
    at = 0
    while at < len(parts) - 1:
        if len(re.split(r"(?<=[.!?] )(?=\S)", parts[at])[-1].split()) < 8:
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        else:
            at += 1
    return parts


def brute_force(rows, min_words):
    """Delete every run of sentences, of any length from ``min_words`` words on, that stands earlier already."""
    lines = {i: [cut(line) for line in (t or "").split("\n")] for i, t in rows}
    first, gone = {}, {i: set() for i in lines}
    for i in sorted(lines):
        parts = [(n, k, part.split()) for n, line in enumerate(lines[i]) for k, part in enumerate(line) if part.split()]
        for at in range(len(parts)):
            for end in range(at + 1, len(parts) + 1):
                run = parts[at:end]
                if sum(len(words) for _, _, words in run) < min_words:
                    continue
                doc, until = first.setdefault(tuple(" ".join(words) for _, _, words in run), (i, end))
                if (doc, until) != (i, end):
                    gone[i] |= {(n, k) for p, (n, k, _) in enumerate(run, at) if doc != i or p >= until}
    left = {i: [[part for k, part in enumerate(line) if (n, k) not in gone[i]] for n, line in enumerate(lines[i])] for i in lines}
    return {i: t if not gone[i] else "\n".join("".join(line) for line in left[i] if line) for i, t in rows}


@pytest.mark.parametrize("min_words,seed", [(50, 1), (6, 2), (12, 3)])
def test_equals_brute_force(table, min_words, seed):
    rng = random.Random(seed)
    pool = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 12))) + rng.choice(["", ".", "!"]) for _ in range(25)]
    passages = [[rng.choice(pool) for _ in range(rng.randint(1, 14))] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "\n".join([pool[0]] * 80))]
    for i in range(4, 70):
        text = []
        for _ in range(rng.randint(1, 4)):
            text += rng.choice(passages) if rng.random() < 0.6 else [f"only {i} {rng.random()}", ""]
        breaks = [rng.choice("\n ") if line[-1:] in tuple(".!") else "\n" for line in text]
        rows.append((i, "".join(line + end for line, end in zip(text, breaks))))
    docs = table([(*r, "s", -1) for r in rows], "doc_id long, text string, line string, n_chars long")
    got = drop_repeated_passages(docs, min_words)
    assert got.columns == docs.columns
    got = got.collect()
    expected = brute_force(rows, min_words)
    assert {r.doc_id: r.text for r in got} == expected
    assert any(r.text != t for r, (_, t) in zip(sorted(got), rows))
    assert all(r.n_chars in (-1, len(r.text or "")) for r in got)


def test_odd_rows(table):
    long = "\n".join(f"line {k} of a made-up passage that comes again" for k in range(8))
    rows = [(None, long), (1, long), (1, long), (2, "own\n" + long + "\nend")]
    got = drop_repeated_passages(table(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(None, ""), (1, long), (1, long), (2, "own\nend")]))
    assert drop_repeated_passages(table([], "doc_id long, text string")).count() == 0


def test_passage_inside_lines_and_the_end_of_a_run(table):
    """Made-up texts: one shares sentences inside its lines, one a long line and the short line after it."""
    one, two = ("w" + " w".join(map(str, range(a, b))) + "." for a, b in ((0, 60), (100, 140)))
    rows = [(1, f"The start has a sentence of its own here. {one} {two} Middle."), (2, f"Other words make up the start of this text. {one}\n{two} Own end.\nLast."), (3, f"{one}\n{two}")]
    got = drop_repeated_passages(table(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "Other words make up the start of this text. \nOwn end.\nLast.", 3: ""}
