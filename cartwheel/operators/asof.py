"""As-of join: the state of a key that held at the time of each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_state(events: DataFrame, history: DataFrame, key: str, at: str, value: str, block: int) -> DataFrame:
    """Add ``value`` of the key's latest ``history`` row at or before each event's ``at``.

    ``at`` is a whole number in both tables, such as seconds.  The value is null if the key
    has no earlier row, and also if that row holds null: older rows do not stand in for it.
    Of several rows of a key at the same time the largest value counts.  Events without a
    key or a time keep a null.

    Events never meet all rows of their key.  Time is cut into blocks of length ``block``.
    Each block of a key starts with the row that held before it, and is then walked through in
    order of time, so a key with very many events is spread over as many tasks as it has blocks.
    ``events`` is read twice; callers write it first if it is costly to compute.
    """
    number = F.floor(F.col(at) / block)
    changes = (history.where(F.col(key).isNotNull() & F.col(at).isNotNull())
               .select(key, F.struct(F.col(at).cast("long").alias("since"), F.col(value)).alias("_state"),
                       number.alias("_block")))

    # One row for each block in which a key has changes or events.
    wanted = events.select(key, number.alias("_block")).distinct().withColumns(
        {"_state": F.lit(None).cast(changes.schema["_state"].dataType), "_wanted": F.lit(True)})
    blocks = (changes.withColumn("_wanted", F.lit(False)).unionByName(wanted)
              .groupBy(key, "_block").agg(F.max("_state").alias("_last"), F.bool_or("_wanted").alias("_wanted")))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.withColumn("_state", F.last("_last", ignorenulls=True).over(before))
              .where(F.col("_wanted") & F.col("_state").isNotNull()).select(key, "_block", "_state"))

    marks = changes.unionByName(starts).withColumns({"_at": F.col("_state.since"), "_event": F.lit(None).cast("boolean")})
    rows = events.withColumns({"_block": number, "_at": F.col(at).cast("long"), "_event": F.lit(True)})
    so_far = (Window.partitionBy(key, "_block").orderBy("_at", F.col("_event").asc_nulls_first(), "_state")
              .rowsBetween(Window.unboundedPreceding, 0))
    joined = rows.unionByName(marks, allowMissingColumns=True).withColumn(
        "_held", F.last("_state", ignorenulls=True).over(so_far))
    return joined.where("_event").select(*events.columns, F.col(f"_held.{value}").alias(value))
