"""From raw documents to token ids: filter, deduplicate, mix and encode.

``STAGES`` lists the steps.  Each takes the session, the documents left by the step before
and the folder with the other tables, and all but the last return documents.  The mix adds
their ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import jobs, mixing, near_text, pieces, repeated_lines, toxicity
from cartwheel.plans.common import materialize
from cartwheel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model, trained on the labelled ones, rejects."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.chance_of_toxicity(model, docs["text"]) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete the later copies of passages that repeat."""
    return repeated_lines.drop_repeated_passages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    found = near_text.near_duplicates(docs)
    gone = found.where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the documents into a mix of sources that lifts small ones."""
    return mixing.in_mixed_order(docs, mixing.tempered_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the ``slot`` that the mix gave it.

    Stored files are not read back in the order they were written, so readers sort by the slot.
    """
    return pieces.encode_texts(docs, jobs.piece_vocabulary(), keep=("slot",))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
