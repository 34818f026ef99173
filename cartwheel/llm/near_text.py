"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact confirmation.

1. Every document becomes a set of word shingles, a MinHash sketch and band keys.
   Documents with equal sets form one class, so copies are compared once.
2. Classes that share a band key are compared sketch by sketch in batches of hashes.
   After each batch, pairs whose posterior chance of reaching the similarity is below
   ``miss`` are dropped; the rest link classes into candidate groups.
3. Within each candidate group the full shingle sets decide.  Classes that are already
   connected are not compared again, so a group yields links in proportion to its size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.grouping import find, groups, union
from cartwheel.llm.hashing import BASE, chunks, mix, words
from cartwheel.plans.common import materialize

ROWS, BANDS = 6, 20
HASHES = ROWS * BANDS
BATCH = 24
#: Classes compared at once.
BLOCK = 256

_RANDOM = np.random.default_rng(7)
_MULTIPLY = _RANDOM.integers(0, 2**64, HASHES, dtype=np.uint64) | np.uint64(1)
_ADD = _RANDOM.integers(0, 2**64, HASHES, dtype=np.uint64)


def shingles(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each UTF-8 text.

    Words are runs without ASCII white space, with A-Z in lower case.  A text of fewer
    words than ``size`` has its whole sequence as its one shingle, one without words none.
    """
    out = []
    for w in words(texts):
        n = min(size, len(w))
        h = np.full(len(w) - n + 1 if n else 0, np.uint64(n), np.uint64)
        for k in range(n):
            h = mix(h + w[k:len(w) - n + 1 + k])
        out.append(np.unique(h))
    return out


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """32-bit MinHash values, one row for each set; all sets hold something."""
    flat = np.concatenate(sets)
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((flat * _MULTIPLY[k] + _ADD[k]) >> np.uint64(32), at)
    return out


def _as_bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


SKETCH = ("doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary")


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Set size, an identity of the set, band keys and sketch of every document."""
    def run(batches):
        for batch in batches:
            texts = _as_bytes(batch.column(1))
            for part in chunks(texts):
                sets = shingles(texts[part], size)
                full = [i for i, s in enumerate(sets) if len(s)]
                ids = np.zeros((len(sets), 2), np.int64)
                bands: list = [None] * len(sets)
                marks: list = [None] * len(sets)
                if full:
                    low = _minima([sets[i] for i in full])
                    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
                    for r in range(ROWS):
                        keys = mix(keys * BASE + low[:, r::ROWS].astype(np.uint64))
                    small = low.astype(np.uint8)
                    for at, i in enumerate(full):
                        ids[i] = (sets[i].sum().view(np.int64), mix(sets[i]).sum().view(np.int64))
                        bands[i] = keys[at].view(np.int64)
                        marks[i] = small[at].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(ids[:, 0]), pa.array(ids[:, 1]), pa.array(bands, pa.list_(pa.int64())),
                     pa.array(marks, pa.binary())],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SKETCH)


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each batch, how many hashes must agree so far for a pair to stay.

    With a flat prior, the posterior chance that the similarity is reached after ``k``
    of ``m`` hashes agree is that of at most ``k`` successes in ``m + 1`` draws.
    """
    out = []
    for m in range(BATCH, HASHES + 1, BATCH):
        below, k = 0.0, -1
        while below < miss:
            k += 1
            below += math.comb(m + 1, k) * similarity**k * (1 - similarity)**(m + 1 - k)
        out.append(k)
    return out


def _survivors(members: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Links between classes that share a bucket and outlast every batch of hashes."""
    need = least_matches(similarity, miss)

    def run(frames):
        for g in groups(frames, ["bucket"]):
            ids = g["doc_id"]
            marks = np.frombuffer(b"".join(g["sketch"]), np.uint8).reshape(len(ids), HASHES)
            parent = list(range(len(ids)))
            found = []
            for j in range(1, len(ids)):
                left = np.arange(j)
                agree = np.zeros(j, np.int64)
                for b, least in enumerate(need):
                    part = slice(b * BATCH, (b + 1) * BATCH)
                    agree = agree + (marks[left, part] == marks[j, part]).sum(1)
                    left, agree = left[agree >= least], agree[agree >= least]
                    if not len(left):
                        break
                found += [(ids[j], ids[i]) for i in left.tolist() if union(parent, i, j)]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])
    return members.mapInPandas(run, "a long, b long")


def _confirmed(members: DataFrame, num: int, den: int) -> DataFrame:
    """Links whose full sets have ``den * intersection >= num * union``, enough to connect.

    Members of a tile carry ``color``, the component they are known to be in, and ``side``:
    0 is compared with all, 1 only with side 0.
    """
    def run(frames):
        for g in groups(frames, ["grp", "tile"]):
            ids, side = g["doc_id"], g["side"]
            sets = [np.frombuffer(s, np.uint64) for s in g["shingles"]]
            first: dict = {}
            parent = [first.setdefault(c, i) for i, c in enumerate(g["color"].tolist())]
            found = []
            for j in range(1, len(ids)):
                for i in range(j):
                    n, m = len(sets[i]), len(sets[j])
                    if (side[i] and side[j]) or den * min(n, m) < num * max(n, m):
                        continue
                    if find(parent, i) != find(parent, j):
                        same = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if den * same >= num * (n + m - same):
                            union(parent, i, j)
                            found.append((ids[j], ids[i]))
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])
    return members.mapInPandas(run, "a long, b long")


def _by_group(df: DataFrame, *keys: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, "doc_id")


def near_duplicates(docs: DataFrame, size: int = 5, num: int = 80, den: int = 100,
                    miss: float = 1e-4) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs``.

    Documents are linked when ``den`` times the intersection of their shingle sets is at
    least ``num`` times the union; ``component_id`` is the smallest doc_id reachable and
    ``kept`` marks it.  Texts that are null, empty or without words link with nothing.
    Rows without a doc_id stay, with no component, and count as kept.  Rows that repeat a
    doc_id are one document with several texts.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    sets = ["n_shingles", "set_a", "set_b"]
    every = materialize(spark, sketches(docs, size), "sketches")
    known = every.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy(*sets).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))

    # Buckets of one class need no work; a bucket beyond a block's size joins as a whole.
    lead = known.join(classes.select(*sets, F.col("first_id").alias("doc_id")), [*sets, "doc_id"], "left_semi")
    lead = lead.dropDuplicates(["doc_id", *sets])
    keyed = lead.select("doc_id", F.explode("bands").alias("bucket"))
    shared = (keyed.groupBy("bucket").agg(F.count("*").alias("members"), F.min("doc_id").alias("top"))
              .where("members > 1"))
    placed = materialize(spark, keyed.join(shared, "bucket"), "buckets")
    busy = placed.where(F.col("members") <= BLOCK)
    marked = busy.join(lead.select("doc_id", "sketch"), "doc_id").select("bucket", "doc_id", "sketch")
    maybe = _survivors(_by_group(marked, "bucket"), num / den, miss).unionByName(
        placed.where(F.col("members") > BLOCK).select(F.col("doc_id").alias("a"), F.col("top").alias("b")))
    groups_ = materialize(spark, connected_components(maybe).withColumnRenamed("component_id", "grp"), "groups")
    blocks = groups_.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))

    # Full sets, only of the classes in a group.
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .join(groups_, F.col("doc_id") == F.col("id")).join(blocks, "grp"))

    def full_sets(frames):
        for f in frames:
            texts = [(t or "").encode() for t in f["text"]]
            for part in chunks(texts):
                yield f.iloc[part].drop(columns="text").assign(
                    shingles=[s.tobytes() for s in shingles(texts[part], size)])
    full = texts.select("grp", "blocks", "doc_id", "text").mapInPandas(
        full_sets, "grp long, blocks long, doc_id long, shingles binary")
    full = materialize(spark, full.withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")), "sets")
    each = full.withColumns({"tile": F.col("block"), "side": F.lit(0), "color": F.col("doc_id")})
    links = materialize(spark, _confirmed(_by_group(each, "grp", "tile"), num, den), "links")
    wide = full.where("blocks > 1")
    if wide.limit(1).count():
        links = links.unionByName(_across(wide, groups_, links, num, den))

    copies = classes.where("n > 1")
    same = known.join(copies, sets).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    parts = connected_components(links.unionByName(same))
    out = every.select("doc_id", "n_shingles").join(parts, F.col("doc_id") == F.col("id"), "left")
    first = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", first.alias("component_id"),
                      F.coalesce(F.col("doc_id") == first, F.lit(True)).alias("kept"))


def _across(wide: DataFrame, members: DataFrame, links: DataFrame, num: int, den: int) -> DataFrame:
    """Links between blocks of the groups that are too large for one block.

    First each block meets up to four classes that stand for the whole group, which connects
    most of a group of near copies.  Then only classes outside the group's largest
    component are compared with the whole group: any link still missing has one of them.
    """
    spark = wide.sparkSession
    leaders = (wide.groupBy("grp", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)).alias("slot"))
               .agg(F.min("doc_id").alias("doc_id")).drop("slot"))
    top = wide.join(leaders, ["grp", "doc_id"], "left_semi")
    meet = (wide.withColumn("tile", F.col("block")).withColumn("side", F.lit(1))
            .unionByName(top.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                         .withColumn("side", F.lit(0))).withColumn("color", F.col("doc_id")))
    links = materialize(spark, links.unionByName(_confirmed(_by_group(meet, "grp", "tile"), num, den)), "links")
    color = connected_components(links)
    known = materialize(spark, wide.join(color, F.col("doc_id") == F.col("id"), "left")
                        .withColumn("color", F.coalesce("component_id", "doc_id"))
                        .drop("id", "component_id"), "colors")
    sizes = known.groupBy("grp", "color").agg(F.count("*").alias("n"))
    main = sizes.groupBy("grp").agg(F.max_by("color", F.struct("n", "color")).alias("main"),
                                    F.ceil((F.sum("n") - F.max("n")) / BLOCK).alias("rest_blocks"))
    known = known.join(main.where("rest_blocks > 0"), "grp")
    span = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rest = (known.where("color <> main").withColumn("row", F.pmod(F.xxhash64("doc_id", F.lit(2)), "rest_blocks"))
            .withColumn("column", span("blocks")).withColumn("side", F.lit(0)))
    whole = (known.withColumn("row", span("rest_blocks")).withColumn("column", F.col("block"))
             .withColumn("side", F.lit(1)))
    tiles = rest.unionByName(whole).withColumn("tile", F.col("row") * F.col("blocks") + F.col("column"))
    return links.unionByName(_confirmed(_by_group(tiles, "grp", "tile"), num, den))
