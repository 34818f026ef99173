"""Near-duplicate embeddings: rotated binary codes, error bounds, exact cosines.

Every vector is turned by random rotations and kept as sign bits with one correction
factor.  Groups of bits place it in buckets.  Within a bucket, bits and factor give an
unbiased estimate of each cosine with a bound on its error: pairs whose bound lies below
the threshold are dropped, and only the rest have their cosine computed exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.grouping import find, groups, union
from cartwheel.llm.hashing import BASE, mix
from cartwheel.plans.common import materialize

CODE_BITS = 256
#: Vectors of a bucket compared at once; larger buckets are split into tiles of blocks.
BLOCK = 512
#: Standard errors that a cosine may lie from its estimate before a pair is missed.
ERRORS = 4.0


@lru_cache(maxsize=16)
def rotations(dims: int) -> np.ndarray:
    """``dims x CODE_BITS`` directions: random rotations side by side, the same everywhere."""
    rng = np.random.default_rng(dims)
    turns = [np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(-(-CODE_BITS // dims))]
    return np.concatenate(turns, 1)[:, :CODE_BITS]


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of the turned unit vectors, and each one's product with its own bits."""
    turned = unit @ rotations(unit.shape[1])
    bits = turned > 0
    return bits, np.abs(turned).sum(1)


def estimate(bits: np.ndarray, factor: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of coded vectors (rows) with plain ones, and each row's error bound."""
    turned = (unit @ rotations(unit.shape[1])).astype(np.float32)
    signs = np.where(bits, np.float32(1), np.float32(-1))
    cosine = signs @ turned.T / factor[:, None]
    # The share of a vector that its own code holds; the rest is noise spread over all bits.
    held = np.clip(factor / (np.sqrt(CODE_BITS) * np.sqrt(max(1.0, CODE_BITS / unit.shape[1]))), 1e-6, 1)
    free = min(unit.shape[1], CODE_BITS) - 1
    return cosine, ERRORS * np.sqrt((1 - held**2) / held**2 / max(free, 1))


CODED = ("vec_id long, same_a long, same_b long, buckets array<long>, code binary, factor double, "
         "vector binary")


def codes(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Code, buckets and identity of every vector that can have a cosine and has a label."""
    def run(batches):
        for batch in batches:
            lists = batch.column(2)
            length = np.array([-1 if n is None else n for n in pa.compute.list_value_length(lists).to_pylist()])
            start = np.concatenate([[0], np.cumsum(np.maximum(length, 0))])
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for dims in sorted(set(length[length > 0].tolist())):
                rows = np.flatnonzero(length == dims)
                x = flat[start[rows][:, None] + np.arange(dims)]
                fine = np.isfinite(x).all(1) & (x != 0).any(1)
                rows, x = rows[fine], x[fine] + 0.0
                if not len(rows):
                    continue
                label = labels[rows].astype(np.int64).view(np.uint64)
                scaled = x / np.abs(x).max(1, keepdims=True)
                sign, factor = encode(scaled / np.linalg.norm(scaled, axis=1, keepdims=True))
                weights = np.uint64(1) << np.arange(bits, dtype=np.uint64)
                part = sign[:, :bits * tables].reshape(len(rows), tables, bits) @ weights
                where = mix(part + mix(np.arange(tables, dtype=np.uint64) + mix(label + np.uint64(dims))[:, None] * BASE))
                raw = x.view(np.uint64).reshape(len(rows), dims)
                keys = mix(np.arange(2 * dims, dtype=np.uint64) + np.uint64(1)).reshape(2, dims) | np.uint64(1)
                same = [(mix(raw + k) * k).sum(1) + mix(label) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), *(pa.array(s.view(np.int64)) for s in same),
                     pa.array(list(where.view(np.int64)), pa.list_(pa.int64())),
                     pa.array([b.tobytes() for b in np.packbits(sign, axis=1)], pa.binary()), pa.array(factor),
                     pa.array([v.tobytes() for v in x], pa.binary())],
                    ["vec_id", "same_a", "same_b", "buckets", "code", "factor", "vector"])
    usable = vectors.where("label is not null and embedding is not null")
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").mapInArrow(run, CODED)


def _tile_links(members: DataFrame, threshold: float) -> DataFrame:
    """For each vector of a tile, how many others it links with there, and one it connects to.

    A pair counts only in the first bucket that it shares, so no pair is counted twice.
    """
    def run(frames):
        for g in groups(frames, ["bucket", "tile"]):
            n, ids, block = len(g["vec_id"]), g["vec_id"], g["block"]
            if n < 2:
                continue
            x = np.frombuffer(b"".join(g["vector"]), np.float64).reshape(n, -1)
            x = x / np.abs(x).max(1, keepdims=True)
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            bits = np.unpackbits(np.frombuffer(b"".join(g["code"]), np.uint8).reshape(n, -1), axis=1).astype(bool)
            cosine, error = estimate(bits, g["factor"], x)
            near = np.triu(cosine + error[:, None] >= threshold, 1)
            if len(set(block.tolist())) > 1:
                near &= block[:, None] != block
            a, b = np.nonzero(near)
            if not len(a):
                continue
            exact = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
            a, b = a[exact], b[exact]
            where = np.stack(g["buckets"])
            shared = where[a] == where[b]
            mine = shared.argmax(1) == np.argmax(where[0] == g["bucket"][0])
            a, b = a[mine], b[mine]
            if not len(a):
                continue
            weight = g["copies"].astype(np.float64)
            count = np.bincount(a, weight[b], n) + np.bincount(b, weight[a], n)
            parent = list(range(n))
            for i, j in zip(a.tolist(), b.tolist()):
                union(parent, i, j)
            linked = np.flatnonzero(count)
            yield pd.DataFrame({"a": ids[linked], "b": ids[[find(parent, i) for i in linked.tolist()]],
                                "n": count[linked].astype(np.int64)})
    return members.mapInPandas(run, "a long, b long, n long")


def near_vectors(vectors: DataFrame, threshold: float = 0.93, bits: int = 12, tables: int = 20) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors``.

    Rows with equal labels are linked when their cosine, in double precision, is at least
    ``threshold``.  ``n_links`` counts the other rows linked directly, ``component_id`` is
    the smallest vec_id reachable, ``kept`` marks it.  Rows without a label, and vectors that
    are null, empty, zero or hold null or non-finite components, link with nothing, nor do
    vectors of different lengths.  Rows without a vec_id are kept and linked with nothing.
    Two vectors at cosine c share a bucket with chance ``1 - (1 - (1 - acos(c)/pi)^bits)^tables``:
    99 % at 0.93 by default, more above.  ``bits * tables`` is at most ``CODE_BITS``.
    """
    spark = vectors.sparkSession
    same = ["same_a", "same_b"]
    coded = materialize(spark, codes(vectors.where("vec_id is not null"), bits, tables), "codes")
    classes = materialize(spark, coded.groupBy(*same).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "classes")
    lead = (coded.join(classes, [F.col("vec_id") == F.col("first_id"), *(coded[c] == classes[c] for c in same)])
            .select(*coded.columns[:1], "copies", "buckets", "code", "factor", "vector").dropDuplicates(["vec_id", "code"]))
    keyed = lead.select("vec_id", F.explode("buckets").alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    placed = (keyed.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("members") / BLOCK))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("tile", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
              .select("bucket", "tile", "block", "vec_id"))
    tiles = placed.join(lead, "vec_id").repartition("bucket", "tile").sortWithinPartitions("bucket", "tile", "vec_id")
    links = materialize(spark, _tile_links(tiles, threshold), "links")
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    parts = connected_components(links).withColumnRenamed("id", "first_id")
    found = (coded.select("vec_id", *same).join(classes, same).join(counts, "first_id", "left")
             .join(parts, "first_id", "left")
             .groupBy(F.col("vec_id").alias("id"))
             .agg(F.max(F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                  F.min(F.coalesce("component_id", "first_id")).alias("component_id")))
    out = vectors.select(F.col("vec_id").cast("long")).join(found, F.col("vec_id") == F.col("id"), "left")
    first = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                      first.alias("component_id"), F.coalesce(F.col("vec_id") == first, F.lit(True)).alias("kept"))
