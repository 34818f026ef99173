"""Jobs over the stored tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (fingerprints, main_text, mixing, near_text, near_vectors, nearest, phrases, pieces,
                           quality, repeated_lines, resampling, toxicity, url_filter)
from cartwheel.sources.tables import read_table

#: Listed addresses with the verdict for them and what lies below them.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow"))


def _fold(parts: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are 85 % alike."""
    return near_text.near_duplicates(read_table(spark, folder, "documents"), 3, 85, 100)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where(_fold(4) != 2))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, and how alike they are."""
    return fingerprints.edit_fingerprints(read_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs)).drop("text")


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return pieces.encode_texts(read_table(spark, folder, "documents"), piece_vocabulary(tokenizer_dir))


def piece_vocabulary(tokenizer_dir: str | None = None) -> pieces.Vocabulary:
    """The vocabulary in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return pieces.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the listed addresses on the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the later copies of passages of 50 words or more."""
    return repeated_lines.drop_repeated_passages(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = quality.fit(docs, labels.where(_fold(5) != 0))
    return quality.with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_text(read_table(spark, folder, "pages"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with cosines of 0.93 or more."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts, and the score of all."""
    return resampling.resample(*(read_table(spark, folder, t) for t in ("documents", "benchmark")))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
