"""Document fingerprints: Merkle trees over sections, paragraphs and their phrases.

A fingerprint is one string, ``root:section/section``, where a section is
``paragraph;paragraph`` and a paragraph the 8-digit hashes of its phrases.  The root
covers everything, so equal roots mean equal texts; where roots differ, the branches
show which paragraphs do, and the phrases shared tell how much of a text is left.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases end after certain letters or marks, so that an edit moves no later boundary for long.
_PHRASE = re.compile(r".{16,80}?(?:(?<=[dnst.,;:!?])\s|\Z)|.{1,80}", re.DOTALL)


def fingerprint(text: str, seen: dict[str, tuple[str, str]] | None = None) -> str:
    """The fingerprint of a text; ``seen`` keeps paragraphs for related texts."""
    seen = {} if seen is None else seen
    sections, tops = [], []
    for section in text.split("\n\n"):
        nodes = []
        for paragraph in section.split("\n"):
            if paragraph not in seen:
                leaves = [xxhash.xxh3_64_hexdigest(p) for p in _PHRASE.findall(paragraph)]
                seen[paragraph] = ("".join(leaf[:8] for leaf in leaves), xxhash.xxh3_128_hexdigest("".join(leaves)))
            nodes.append(seen[paragraph])
        sections.append(";".join(n[0] for n in nodes))
        tops.append(xxhash.xxh3_128_hexdigest("".join(n[1] for n in nodes)))
    return xxhash.xxh3_128_hexdigest("".join(tops)) + ":" + "/".join(sections)


def _leaves(mark: str) -> list[str]:
    body = mark[33:].replace(";", "").replace("/", "")
    return [body[i:i + 8] for i in range(0, len(body), 8)]


def likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprints have in common, 0 to 1; 1 for equal roots."""
    if a[:32] == b[:32]:
        return 1.0
    x, y = _leaves(a), _leaves(b)
    both = set(x) & set(y)
    if not both:
        return 0.0
    n, m = Counter(v for v in x if v in both), Counter(v for v in y if v in both)
    return 2 * sum(min(n[v], m[v]) for v in both) / (len(x) + len(y))


def changed_paragraphs(a: str, b: str) -> list[tuple[int, int]]:
    """Section and paragraph numbers, from 0, of the branches in which two trees differ."""
    if a[:32] == b[:32]:
        return []
    x, y = ([s.split(";") for s in mark[33:].split("/")] for mark in (a, b))
    out = []
    for s in range(max(len(x), len(y))):
        p, q = (t[s] if s < len(t) else [] for t in (x, y))
        out += [(s, k) for k in range(max(len(p), len(q))) if p[k:k + 1] != q[k:k + 1]] if p != q else []
    return out


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """``docs`` in descending doc_id, cut into ``bucket`` ranges that each end with the next range's first row.

    That added row has ``extra`` set.  After the last range comes the first.  Only the
    largest id of each range goes through the driver, at most ``parts`` of them.
    """
    low = -2**63
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(low)).alias("place"))
    cuts = docs.select(F.col("place").cast("double").alias("p")).approxQuantile("p", [k / parts for k in range(1, parts)], 0.1 / parts)
    cuts = np.unique(np.array(cuts, float))

    @F.pandas_udf("long")
    def bucket(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy().astype(float)))

    tops = sorted(tuple(r) for r in docs.select("place").groupBy(bucket("place").alias("bucket"))
                  .agg(F.max("place")).collect())
    follows = {top: tops[(k + 1) % len(tops)][0] for k, (_, top) in enumerate(tops)}

    @F.pandas_udf("array<long>")
    def buckets(place: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, place.to_numpy().astype(float)).tolist()
        return pd.Series([[b] if p not in follows else [b, follows[p]] for b, p in zip(own, place.tolist())])

    spread = docs.select("*", F.posexplode(buckets("place")).alias("extra", "bucket"))
    return (spread.repartition(parts, "bucket")
            .sortWithinPartitions("bucket", "extra", F.desc("place"), F.xxhash64("text")))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def edit_fingerprints(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of every text and of its edited form, with their likeness.

    The edited form has the last third of the code points replaced by as many from the
    start of the next document in descending doc_id (all of it if it is shorter); after the
    last document comes the first.  Null texts count as empty.  Rows without a doc_id come
    last.  Rows that repeat a doc_id follow each other in an order set by their text.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(frames):
        held = None
        for frame in frames:
            out = []
            for doc, text, extra, bucket in zip(frame["doc_id"], frame["text"], frame["extra"], frame["bucket"]):
                text = text or ""
                seen: dict = {}
                mark = fingerprint(text, seen)
                if held and held[4] == bucket and not held[3]:
                    old, cut = held[1], len(held[1]) // 3
                    edited = old[:len(old) - cut] + text[:cut]
                    other = fingerprint(edited, held[5])
                    out.append((held[0], len(old), hashlib.sha256(edited.encode()).hexdigest(), held[2], other,
                                likeness(held[2], other), likeness(held[2], mark)))
                held = (None if pd.isna(doc) else int(doc), text, mark, extra, bucket, seen)
            done = pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")])
            yield done.astype({"doc_id": "Int64"})
    ordered = with_next(docs, parts).select("doc_id", "text", "extra", "bucket")
    return ordered.mapInPandas(run, RESULT)
