"""Document fingerprints: equality, located edits, and edited texts worked out one by one."""

import hashlib
import random

from cartwheel.llm.fingerprints import changed_paragraphs, edit_fingerprints, fingerprint, likeness


def test_branches_locate_edits():
    text = "First part, with words.\nA second line of it.\n\nAnother section\nwith two lines."
    edited = text.replace("second", "2nd")
    assert fingerprint(text) == fingerprint(str(text))
    assert changed_paragraphs(fingerprint(text), fingerprint(edited)) == [(0, 1)]
    assert changed_paragraphs(fingerprint(text), fingerprint(text + "\nmore")) == [(1, 2)]
    assert changed_paragraphs(fingerprint(text), fingerprint(text)) == []
    marks = {fingerprint(t) for t in ("", " ", "\n", "\n\n", "\n\n\n", "a", "a ", "A", text, edited)}
    assert len(marks) == 10


def test_edited_texts(table):
    rng = random.Random(3)
    rows = [(i * 7, " ".join(rng.choice(["mañana", "one", "two.", "🎉", "x\n", "long-word"]) for _ in range(rng.choice([0, 1, 5, 90]))))
            for i in range(60)] + [(2, None), (3, "")]
    got = {r.doc_id: r for r in edit_fingerprints(table([(*r, 1) for r in rows], "doc_id long, text string, bucket int"), 5).collect()}
    down = sorted(rows, reverse=True)
    assert len(got) == len(rows)
    for (doc, text), (_, after) in zip(down, down[1:] + down[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        r = got[doc]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert r.near_edited == likeness(r.fingerprint, r.edited_fingerprint)
        assert r.near_next == likeness(fingerprint(text), fingerprint(after))


def test_odd_rows(table):
    rows = [(None, "a"), (1, "b b b"), (1, "b b b"), (1, "c")]
    assert edit_fingerprints(table(rows, "doc_id long, text string"), 3).count() == 4
    assert edit_fingerprints(table([], "doc_id long, text string"), 3).count() == 0
    one = edit_fingerprints(table([(5, "abcdef")], "doc_id long, text string"), 3).first()
    assert one.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and one.near_next == 1.0
