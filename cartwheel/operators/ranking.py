"""Global minimum ranks without moving every row into one task.

``rank().over(Window.orderBy(x))`` sorts the whole table in a single task.  The
rank of a value is instead ``1 + number of rows with a smaller value``, which a
histogram of distinct values gives with a running sum.  The histogram has one
row per distinct value (recency: one per day plus the no-purchase sentinel;
frequency: at most about sqrt(2 x purchases) values), so the running sum runs
on a small table.

Quintile scores only depend on which of five rank bins a value falls in, and
ranks are monotone in the value, so each bin is a contiguous value range.  The
bins reduce to at most five (lo, hi) rows per group, a proven size bound, and
rows are scored by a broadcast range lookup with no shuffle of the rows.

Where nearly every row has a value of its own, such as money spent, the histogram is as
large as the table.  ``running_total`` then sums it over sorted ranges side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.functions.rfm import quintile_bucket
from cartwheel.session import materialize


def running_total(df: DataFrame, order: list[Column], weight: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over this row and all that come before it in ``order``.

    The rows are written in sorted ranges.  Each range is summed in a task of its own and
    starts from the total of the ranges before it, so no task sorts the whole table.  Rows
    equal in ``order`` share a range and follow each other in any order.
    """
    ranged = df.repartitionByRange(*order).withColumns({"_range": F.spark_partition_id(), "_weight": weight})
    ranged = materialize(df.sparkSession, ranged, "ranges")
    # One row for each task that wrote, so it is summed in one place and broadcast.
    totals = ranged.groupBy("_range").agg(F.sum("_weight").alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(out, F.col("_start") + F.sum("_weight").over(inside))
            .drop("_range", "_weight", "_start"))


def rank_histogram(df: DataFrame, value: str, ascending: bool,
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct values (per ``keys``) with their minimum rank and the largest rank.

    Columns: keys, value, ``_n`` (rows with the value), ``rank`` and ``max_rank``.
    """
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).asc() if ascending else F.col(value).desc()
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = hist.withColumn("rank", F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1)
    return ranked.withColumn("max_rank", F.max("rank").over(Window.partitionBy(*keys)))


def with_min_rank(df: DataFrame, value: str, ascending: bool, rank_col: str,
                  fraction_col: str | None = None) -> DataFrame:
    """Add the global minimum rank of ``value`` (and rank / largest rank).

    The histogram has one row per distinct value, not per row of ``df``, so it
    is broadcast: a value that most rows share never gathers them in one task.
    Use it for values with few distinct ones, such as days and counts.
    """
    hist = rank_histogram(df, value, ascending).select(
        value, F.col("rank").alias(rank_col), "max_rank")
    out = df.join(F.broadcast(hist), value, "left")
    if fraction_col:
        out = out.withColumn(fraction_col, F.col(rank_col) / F.col("max_rank"))
    return out.drop("max_rank")


def bucket_edges(df: DataFrame, value: str, ascending: bool,
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """The value range of each quintile bucket: at most five rows per group.

    Columns: keys, ``bucket`` (1..5), ``lo``, ``hi`` (inclusive value bounds).
    """
    hist = rank_histogram(df, value, ascending, keys)
    bucketed = hist.withColumn("bucket", quintile_bucket(F.col("rank"), F.col("max_rank")))
    return bucketed.groupBy(*keys, "bucket").agg(F.min(value).alias("lo"), F.max(value).alias("hi"))


def bucket_edges_of_many(df: DataFrame, value: str, ascending: bool) -> DataFrame:
    """``bucket_edges`` for a column with about as many different values as rows."""
    order = F.col(value).asc() if ascending else F.col(value).desc()
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_total(hist, [order], F.col("_n"), "_upto").select(
        value, (F.col("_upto") - F.col("_n") + 1).alias("rank"))
    bucket = quintile_bucket(F.col("rank"), ranked.agg(F.max("rank")).scalar())
    return ranked.groupBy(bucket.alias("bucket")).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))


def with_bucket(df: DataFrame, edges: DataFrame, value: str, out: str,
                keys: tuple[str, ...] = ()) -> DataFrame:
    """Add the quintile bucket of ``value`` by a broadcast lookup in ``edges``.

    ``edges`` has at most five rows per group of ``keys``, so broadcasting it is
    bounded by the number of groups, not by the data.
    """
    e = edges.select(*[F.col(k).alias(f"_e_{k}") for k in keys],
                     F.col("bucket").alias(out), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    cond = F.col(value).between(F.col("_lo"), F.col("_hi"))
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_e_{k}"))
    joined = df.join(F.broadcast(e), cond, "inner")
    return joined.drop("_lo", "_hi", *[f"_e_{k}" for k in keys])
