"""Toxicity and quality models on held-out documents, and on odd rows."""

import os

import pytest

from cartwheel.llm import jobs, quality, toxicity


def area(rows):
    """Chance that a document with label 1 scores above one with label 0."""
    good, bad = ([s for s, y in rows if y == v] for v in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize("job,label,least", [(jobs.document_toxicity, "toxic", 0.85), (jobs.document_quality, "quality", 0.98)])
def test_held_out_documents(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    scored = job(spark, folder)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    known = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("score", label)
    assert area([tuple(r) for r in known.collect()]) > least


@pytest.mark.parametrize("module,add", [(toxicity, toxicity.with_toxicity), (quality, quality.with_quality)])
def test_odd_rows(table, module, add):
    docs = table([(1, None, "x"), (1, "", "x"), (None, "some words " * 9000, "y")], "doc_id long, text string, score string")
    empty = table([], "doc_id long, toxic int, quality int")
    made_up = [(f"fair words number {k}", 1) for k in range(30)] + [(f"vile vile words {k}", 0) for k in range(30)]
    for model in (module.fit(docs, empty), module.train(made_up)):
        rows = add(docs, model).collect()
        assert len(rows) == 3 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
        assert rows[0].score == rows[1].score
        assert add(docs.limit(0), model).count() == 0


def test_every_window_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels)
    plain, other = (toxicity._compressor(d).compress for d in (model.ordinary, model.toxic))
    lead = model.ordinary[-toxicity.LEAD:] + b" "
    some = 0
    for text in ["", "one", *(r.text or "" for r in docs.orderBy("doc_id").limit(300).collect())]:
        words = text.lower().encode().split()
        windows = [lead + b" ".join(words[k:k + 2]) + b" " for k in range(0, len(words), 2)]
        saved = toxicity.savings(text, model.ordinary, model.toxic).tolist()
        assert saved == [len(plain(w)) - len(other(w)) for w in windows]
        some += sum(map(bool, saved))
    assert some > 100
