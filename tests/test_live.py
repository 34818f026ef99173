"""Publishing the figures of a batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.sources.tables import read_table
from cartwheel.streaming import live


def test_figures_are_worked_out_once(spark, tmp_path):
    worked = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(n):
        worked.add(1)
        return n
    live._publish("figures", spark.range(30).select(seen("id").alias("n")), 4, str(tmp_path))
    assert worked.value == 30
    assert sorted(map(tuple, read_table(spark, str(tmp_path), "figures").collect())) == [(n, 4) for n in range(30)]
