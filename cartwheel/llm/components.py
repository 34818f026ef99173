"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.plans.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` of every linked node; the smallest id names a component.

    ``links`` has two id columns ``a`` and ``b``, in any order and with repeats; rows
    with a null or with equal ids are ignored.  Alternating stars: each round points
    every node's larger neighbours, then its smaller ones, at the smallest node seen,
    until all components are stars.  Rounds grow with the logarithm of the longest
    chain.  A round is written to the shared work folder, so a lost executor costs one
    round at most, and no node's neighbours are ever gathered in one place.
    """
    spark = links.sparkSession
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = materialize(spark, edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a")
                 .select(F.inline(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
                 .where("a <> b").distinct())
        edges = materialize(spark, small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    tops = edges.groupBy(F.col("b").alias("id")).agg(F.min("b").alias("component_id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(tops)
