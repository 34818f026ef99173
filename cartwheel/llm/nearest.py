"""Nearest neighbours of many vectors: multiprobe p-stable hashing, exact distances.

Each table of a hashing cuts space into cells: a vector's place along a few random
directions, in steps of one width.  A query looks into its own cell and then into
neighbouring ones, in the order in which they are likely to hold near vectors, judged by
how close the query lies to each border.  What the tables find is merged by exact distance.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.llm.hashing import BASE, mix
from cartwheel.plans.common import materialize

#: Vectors that a task compares with queries at once; fuller cells are split into blocks.
BLOCK = 4096
#: Queries searched exactly to choose the hashing, and the share of their neighbours it must find.
SAMPLE, RECALL = 100, 0.96
#: Large cells up to this number are broadcast.
FEW = 500_000


class Hashing(NamedTuple):
    """``functions`` directions a table, cells ``width`` wide, ``probes`` cells a query and table."""

    tables: int
    functions: int
    width: float
    probes: int

    def places(self, x: np.ndarray) -> np.ndarray:
        """Place of each vector along each direction, in cells: rows x tables x functions."""
        rng = np.random.default_rng(x.shape[1])
        turn = rng.standard_normal((x.shape[1], self.tables, 32))[:, :, :self.functions]
        shift = rng.random((self.tables, 32))[:, :self.functions]
        return np.clip(np.einsum("nd,dtf->ntf", x, turn) / self.width, -2.0**40, 2.0**40) + shift

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        return _names(np.floor(self.places(x)).astype(np.int64), x.shape[1])

    def probed(self, x: np.ndarray) -> list[list[np.ndarray]]:
        """For each vector and table, the cells to look into, likeliest first."""
        places = self.places(x)
        low = np.floor(places)
        out = []
        for inside, own in zip(places - low, low.astype(np.int64)):
            found = []
            for table in range(self.tables):
                steps = neighbouring(inside[table], self.probes)
                found.append(_names(own[table] + steps, x.shape[1], table))
            out.append(found)
        return out


def _names(cells: np.ndarray, dims: int, table: int | None = None) -> np.ndarray:
    """One number for each cell, different for each table and length of vectors."""
    odd = mix(np.arange(cells.shape[-1], dtype=np.uint64) + np.uint64(1)) | np.uint64(1)
    tables = np.arange(cells.shape[-2]) if table is None else np.array([table])
    own = mix(tables.astype(np.uint64) + np.uint64(64 * dims)) * BASE
    return mix((cells.view(np.uint64) * odd).sum(-1, dtype=np.uint64) + own).view(np.int64)


def neighbouring(inside: np.ndarray, most: int) -> np.ndarray:
    """Steps from a cell to the ``most`` likeliest ones, itself first.

    ``inside`` is the place within the cell along each direction, from 0 to 1.  A step over
    a border costs the squared distance to it; sets of steps come in order of their sum.
    """
    n = len(inside)
    cost = np.concatenate([inside, 1 - inside]) ** 2
    order = np.argsort(cost, kind="stable").tolist()
    cost = np.sort(cost).tolist()
    out = [np.zeros(n, np.int64)]
    heap = [(cost[0], (0,))] if n else []
    while heap and len(out) < most:
        total, chosen = heapq.heappop(heap)
        last = chosen[-1]
        if last + 1 < 2 * n:
            heapq.heappush(heap, (total + cost[last + 1], (*chosen, last + 1)))
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
        borders = [order[c] for c in chosen]
        if len({b % n for b in borders}) == len(borders):
            step = np.zeros(n, np.int64)
            for b in borders:
                step[b % n] = 1 if b >= n else -1
            out.append(step)
    return np.stack(out)


def closest(asked: np.ndarray, x: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` rows of ``x`` nearest to each asked vector: asked row, row and exact distance.

    Products rule out most rows; the distances of the rest are summed from differences, so
    that equal vectors have equal distances.  Ties go to the smaller ``first``.
    """
    out = []
    size = (x * x).sum(1)
    for low in range(0, len(asked), 256):
        q = asked[low:low + 256]
        rough = size - 2 * (q @ x.T)
        limit = np.full(len(q), np.inf)
        if len(x) > k:
            limit = np.partition(rough, k - 1, 1)[:, k - 1]
            limit += 1e-9 * ((q * q).sum(1) + size.max())
        a, b = np.nonzero(rough <= limit[:, None])
        distance = np.sqrt(((q[a] - x[b]) ** 2).sum(1))
        order = np.lexsort([first[b], distance, a])
        a, b, distance = a[order], b[order], distance[order]
        keep = np.arange(len(a)) - np.searchsorted(a, a) < k
        out.append((a[keep] + low, b[keep], distance[keep]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _by_length(frame: pd.DataFrame, column: str = "vector"):
    for _, part in frame.groupby(frame[column].map(len), sort=False):
        yield part, _stack(part[column])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has a direction: no null or non-finite component, and not all zero."""
    fine = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & fine
                         & F.exists("vector", lambda v: v != 0))


def choose_hashing(classes: DataFrame, asked: DataFrame, k: int, tables: int, probes: int) -> Hashing:
    """The finest hashing that finds ``RECALL`` of the neighbours of a sample of queries.

    ``SAMPLE`` queries are compared with all vectors.  They and their neighbours, at most
    ``SAMPLE * (k + 2)`` vectors, come to the driver; all else is measured on them.
    """
    sample = asked.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toPandas()
    known = [(part["id"].to_numpy(), x) for part, x in _by_length(sample)] if len(sample) else []

    def compare(frames):
        for frame in frames:
            for part, x in _by_length(frame):
                for ids, q in known:
                    if q.shape[1] == x.shape[1]:
                        a, b, distance = closest(q, x, part["first"].to_numpy(), k + 1)
                        yield pd.DataFrame({"id": ids[a], "distance": distance, "vector": part["vector"].to_numpy()[b]})

    kind = classes.schema["vector"].dataType.simpleString()
    near = classes.select("first", "vector").mapInPandas(compare, f"id long, distance double, vector {kind}")
    best = Window.partitionBy("id").orderBy("distance")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).where("distance > 0").toPandas()
    finest = max(0, math.ceil(math.log2(max(1, classes.count() / 256))))
    pairs = []
    for ids, q in known:
        rows = near[near["id"].isin(ids)]
        if len(rows):
            pairs.append((q, np.searchsorted(np.sort(ids), rows["id"]), np.argsort(ids), _stack(rows["vector"])))
    if not pairs:
        return Hashing(tables, 0, 1.0, 1)
    along = np.concatenate([Hashing(tables, 8, 1.0, 1).places(x).ravel() for *_, x in pairs])
    width = 3 * float(np.subtract(*np.percentile(along, [75, 25]))) / 1.35 or 1.0
    for functions in range(min(finest, 32), 0, -1):
        hashing = Hashing(tables, functions, width, probes)
        rank = []
        for q, who, order, x in pairs:
            probed, cells = hashing.probed(q), hashing.cells(x)
            for row, own in zip(order[who], cells):
                hits = [np.flatnonzero(p == c) for p, c in zip(probed[row], own)]
                rank.append(min((int(h[0]) for h in hits if len(h)), default=probes))
        needed = int(np.quantile(rank, RECALL, method="higher")) + 1
        if needed <= probes:
            return hashing._replace(probes=needed)
    return Hashing(tables, 0, width, 1)


def _in_cells(classes: DataFrame, hashing: Hashing) -> DataFrame:
    """Every vector once for each table, with its cell."""
    def run(frames):
        for frame in frames:
            for part, x in _by_length(frame):
                cells = hashing.cells(x)
                for table in range(hashing.tables if hashing.functions else 1):
                    yield part.assign(cell=cells[:, table])
    return classes.mapInPandas(run, f"{_ddl(classes)}, cell long")


def _in_probed_cells(asked: DataFrame, hashing: Hashing) -> DataFrame:
    """Every query once for each cell it looks into."""
    def run(frames):
        for frame in frames:
            for part, x in _by_length(frame):
                found = [np.concatenate(p if hashing.functions else p[:1]) for p in hashing.probed(x)]
                rows = part.take(np.repeat(np.arange(len(part)), [len(f) for f in found]))
                yield rows.assign(cell=np.concatenate(found))
    return asked.mapInPandas(run, f"{_ddl(asked)}, cell long")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _search(classes: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The nearest classes of each query in each of its cells: ``id, distance, first, ids``.

    Both inputs have a ``cell``.  The vectors of a cell lie in blocks of about ``BLOCK``; its
    queries visit every block and stream past, so only one block is held.
    """
    spark = classes.sparkSession
    full = classes.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    full = materialize(spark, full, "full-cells")
    full = F.broadcast(full) if full.count() <= FEW else full
    blocks = F.coalesce("blocks", F.lit(1))
    held = classes.join(full, "cell", "left").select(
        "cell", F.pmod(F.xxhash64("first"), blocks).alias("block"), F.lit(0).alias("side"),
        F.col("first").alias("id"), "ids", "vector")
    asks = asked.join(full, "cell", "left").select(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), F.lit(1).alias("side"),
        "id", F.lit(None).cast("array<long>").alias("ids"), "vector")

    def run(frames):
        here, parts, block = None, [], None
        for frame in frames:
            keys = frame[["cell", "block", "side"]].to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
            found = []
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                cell, part = tuple(keys[low, :2]), frame.iloc[low:high]
                if keys[low, 2] == 0:
                    parts = [*parts, part] if cell == here else [part]
                    here, block = cell, None
                elif cell == here:
                    if block is None:
                        rows = pd.concat(parts)
                        block = rows["id"].to_numpy(), rows["ids"].to_numpy(), _stack(rows["vector"])
                    first, ids, x = block
                    a, b, distance = closest(_stack(part["vector"]), x, first, k)
                    found.append(pd.DataFrame({"id": part["id"].to_numpy()[a], "distance": distance,
                                               "first": first[b], "ids": ids[b]}))
            if found:
                yield pd.concat(found)

    rows = held.unionByName(asks).repartition("cell", "block").sortWithinPartitions("cell", "block", "side")
    return rows.mapInPandas(run, "id long, distance double, first long, ids array<long>")


def _best(found: DataFrame, k: int, times: int) -> DataFrame:
    """The ``k`` nearest classes of each query; each may have been found up to ``times`` times."""
    order = Window.partitionBy("id").orderBy("distance", "first")
    again = (F.lag("first").over(order) == F.col("first")) & (F.lag("distance").over(order) == F.col("distance"))
    cut = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k * times)
    once = cut.withColumn("again", F.coalesce(again, F.lit(False))).where("not again")
    return once.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("again", "n")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 2,
                    probes: int = 32) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of ``vectors`` to each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are not read.  ``score`` is
    the Euclidean distance in double precision, ``rank`` counts from 1, and ties go to the
    smaller vec_id.  Rows with the query's own id are no candidates.  Rows without an id, and
    vectors that are null, empty, zero or hold null or non-finite components, take no part;
    vectors of different lengths never meet.  A row that occurs twice is two candidates.

    Equal vectors are searched as one, so a vector with very many copies costs no more than
    another; the ``k + 1`` smallest ids of its rows stand for them.  Most of the true neighbours
    are found, not all: see ``choose_hashing``.  A query with fewer than ``k`` finds is compared
    with all vectors.
    """
    spark = vectors.sparkSession
    same = [F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")]
    rows = usable(vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")))
    copy = Window.partitionBy("a", "b").orderBy("id")
    classes = (rows.select("*", *same).withColumn("n", F.row_number().over(copy)).where(F.col("n") <= k + 1)
               .groupBy("a", "b").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.min("id").alias("first"),
                                      F.min_by("vector", "id").alias("vector")))
    classes = materialize(spark, classes.select("first", "ids", "vector"), "vectors")
    asking = usable(queries.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")))
    asking = materialize(spark, asking.select("*", *same), "queries")
    asked = asking.groupBy("a", "b").agg(F.min("id").alias("id"), F.min_by("vector", "id").alias("vector"))
    asked = materialize(spark, asked, "asked")
    asks = asked.select("id", "vector")

    hashing = choose_hashing(classes, asks, k, tables, probes)
    found = _search(_in_cells(classes, hashing), _in_probed_cells(asks, hashing), k + 1)
    found = materialize(spark, _best(found, k + 1, tables), "found")
    short = asks.join(found.groupBy("id").count().where(F.col("count") > k).select("id"), "id", "left_anti")
    short = materialize(spark, short, "short")
    if hashing.functions and not short.isEmpty():
        length = F.size("vector").cast("long").alias("cell")
        rest = _best(_search(classes.select("*", length), short.select("*", length), k + 1), k + 1, 1)
        found = found.join(short.select("id"), "id", "left_anti").unionByName(rest)

    who = asking.select(F.col("id").alias("query_id"), "a", "b").distinct().join(
        asked.select("a", "b", "id"), ["a", "b"]).select("query_id", "id")
    each = (who.join(found, "id").select("query_id", F.explode("ids").alias("vec_id"), F.col("distance").alias("score"))
            .where("vec_id <> query_id"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
