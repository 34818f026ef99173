"""Mixing sources to target weights by fair scheduling.

Each source is cut into blocks of equal size.  A source with weight w must have run its
k-th block after ``k / w`` slots at the earliest and ``(k + 1) / w`` at the latest.  Running
the released block with the earliest deadline first keeps every source within one block of
its share at any point of the mix.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def schedule(weights: Mapping[str | None, float],
             blocks: Mapping[str | None, int]) -> Iterator[tuple[str | None, int, int, int, int]]:
    """``source, block, release, deadline, slot`` of so many blocks of each source, by slot.

    Weights count by their exact ratios, so that no error adds up over a long mix.
    """
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    total = sum(map(Fraction, weights.values()))
    names = [s for s in weights if blocks.get(s)]
    every = [(total / Fraction(weights[s])).as_integer_ratio() for s in names]
    waiting, ready, slot = [(0, i, 0) for i in range(len(names))], [], 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, i, k = heapq.heappop(waiting)
            slots, per = every[i]
            heapq.heappush(ready, (-(-(k + 1) * slots // per), i, k, release))
            if k + 1 < blocks[names[i]]:
                heapq.heappush(waiting, ((k + 1) * slots // per, i, k + 1))
        deadline, i, k, release = heapq.heappop(ready)
        yield names[i], k, release, deadline, slot
        slot += 1


def tempered_weights(docs: DataFrame, power: float = 0.5) -> dict[str | None, float]:
    """Each source's characters to a power below one, which lifts small sources.

    One number for each source goes through the driver.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("n"))
    return {s: float(n) ** power for s, n in sorted(sizes.collect(), key=str)}


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float], block_chars: int = 100_000) -> DataFrame:
    """``docs`` with ``block, release, deadline, slot``; the mix is the order of ``slot``.

    A block holds the documents of a source that start within the same ``block_chars``
    characters of it.  Every document has its place: once a source is used up, the others go
    on among themselves at the same ratios.  Documents of sources without a weight get null.
    A null source is a source of its own, a null text an empty one, and repeated rows stay.
    Columns of ``docs`` with the added names are replaced.  The driver plans the mix and holds
    a row for each block: 300,000 for 30 GB of text.
    """
    spark = docs.sparkSession
    added = ["block", "release", "deadline", "slot"]
    docs = docs.drop(*added)
    # Each source is numbered in slices, so that a large source is not one task's work:
    # as many slices as a slice of a source that holds everything has documents.
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1
    order = F.xxhash64("doc_id", "text")
    sizes = docs.groupBy("source").agg(F.sum(size).alias("chars"), F.count("*").alias("docs")).collect()
    slices = math.isqrt(sum(r.docs for r in sizes)) + 1
    here = docs.select("*", size.alias("_size"), order.alias("_order"), F.pmod(order, F.lit(slices)).alias("_slice"))
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (here.groupBy("source", "_slice").agg(F.sum("_size").alias("n"))
               .select(F.col("source").alias("_of"), F.col("_slice").alias("_in"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("source", "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    placed = (here.withColumn("_start", F.sum("_size").over(within) - F.col("_size"))
              .join(offsets, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_in")))
              .withColumn("block", F.floor((F.col("_start") + F.col("_offset")) / block_chars)))
    blocks = {r.source: (r.chars - 1) // block_chars + 1 for r in sizes}
    names = ["_name", "_k", "_release", "_deadline", "_slot"]
    types = [pa.string(), *[pa.int64()] * 4]
    rows = list(schedule(weights, blocks))
    plan = spark.createDataFrame(pa.table([pa.array([r[c] for r in rows], kind) for c, kind in enumerate(types)], names))
    placed = placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_name"))
                         & (F.col("block") == F.col("_k")), "left")
    return placed.select(*docs.columns, "block", *(F.col(f"_{c}").alias(c) for c in added[1:]))


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float], **options) -> DataFrame:
    """The rows of ``docs`` sorted into the mix, with their ``slot`` in it as the last column.

    Stored rows may be read back in another order; the slot keeps their place.
    """
    mixed = mix_sources(docs, weights, **options)
    return (mixed.orderBy(F.col("slot").asc_nulls_last(), F.xxhash64("doc_id", "text"))
            .select(*[c for c in docs.columns if c != "slot"], "slot"))
