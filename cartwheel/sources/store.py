"""A versioned Parquet table store for the tables the jobs keep.

Each write of a table goes to a fresh version folder
``<root>/<table>/v=<sequence>``.  Spark writes ``_SUCCESS`` only when the job
commits, and readers take the newest version that has it, so a failed write
never replaces the current table, and a job may read the current version of a
table while it writes the next one (an in-place overwrite of a path the plan
reads would delete its own input).  Older versions stay for audit and rollback;
the store never deletes anything.

Paths go through Hadoop's FileSystem API, so the root may be any shared file
system the cluster can reach.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        fs, p = self._fs(self.table_dir(name))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v="):
                if fs.exists(self._Path(child, "_SUCCESS")):
                    found.append(child.getName())
        return [f"{self.table_dir(name)}/{v}" for v in sorted(found)]

    def current(self, name: str) -> str | None:
        """Path of the newest committed version, or None if there is none."""
        versions = self.versions(name)
        return versions[-1] if versions else None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version; an empty table of ``schema`` if none exists yet."""
        path = self.current(name)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no committed version")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new current version; returns its path."""
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.table_dir(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a database table, split into ``partitions`` ranges of ``partition_column``."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Write a table to a database in batches of ``batch_size`` rows per insert."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)
