"""The stages one after the other on the small tables."""

import os

import corpus_pipeline
from cartwheel.llm.mixing import mix_sources, tempered_weights


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        docs = spark.createDataFrame(out.collect(), out.schema)
        assert docs.columns == (columns + ["slot"] if name == "mixing" else columns), name
        assert 0 < docs.count() <= left, name
        left = docs.count()
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(rows) == left and all(r.restored for r in rows)


def test_stored_documents_keep_their_place_in_the_mix(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    stored = str(tmp_path / "mixed")
    stages["mixing"](spark, docs, folder).write.option("maxRecordsPerFile", 23).parquet(stored)
    assert len(list((tmp_path / "mixed").glob("part-*"))) > 3
    encoded = stages["encoding"](spark, spark.read.parquet(stored), folder)
    expected = {r.doc_id: r.slot for r in mix_sources(docs, tempered_weights(docs)).collect()}
    assert {r.doc_id: r.slot for r in encoded.collect()} == expected
    assert len(set(expected.values())) > 3 and None not in expected.values()


def test_encoding_follows_the_mix_it_is_given(spark, table):
    docs = table([(i, "ab"[i % 2], "text " * 9) for i in range(60)], "doc_id long, source string, text string")
    mixed = mix_sources(docs, {"a": 3.0, "b": 1.0}, block_chars=90)
    encoded = dict(corpus_pipeline.STAGES)["encoding"](spark, mixed, "")
    assert {r.doc_id: r.slot for r in encoded.collect()} == {r.doc_id: r.slot for r in mixed.collect()}
