"""Raw log sources: headerless CSV files and delivered log lines.

``scan_csv`` reads CSV files with the declared five-field schema; a field that
does not fit its type becomes null and the row stays.  ``parse_lines`` does the
same for a table of delivered lines, with stricter integer rules and a reason
for every line it cannot use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartwheel.functions.parse import line_status, parsed_fields, strip_line
from cartwheel.sources.tables import RAW_SCHEMA


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``user_id,item_id,category_id,behavior_type,timestamp`` CSV.

    Text arrives as it was written, outer spaces and backslashes included; a quote within
    quoted text is doubled.  Empty fields are null.  A record ends with its line.
    """
    rows = (spark.read.schema(RAW_SCHEMA)
            .option("header", "false").option("mode", "PERMISSIVE").option("escape", '"')
            .csv(path))
    return rows.withColumn("behavior_type", F.nullif("behavior_type", F.lit("")))


def scan_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a document database's export of the log: one JSON document a line.

    Whole numbers are plain or wrapped as ``{"$numberLong": "7"}``.  Missing fields, and empty
    behaviour codes, are null; fields other than the five of the log are not read.
    """
    numbers = [f.name for f in RAW_SCHEMA.fields if f.name != "behavior_type"]
    rows = spark.read.schema(", ".join(f"{f.name} string" for f in RAW_SCHEMA.fields)).json(path)
    wrapped = r'^(?:\{\s*"\$numberLong"\s*:\s*)?"?(-?[0-9]+)"?\s*\}?$'
    return rows.select(*[
        F.regexp_extract(c, wrapped, 1).try_cast("bigint").alias(c) if c in numbers
        else F.nullif(c, F.lit("")).alias(c) for c in RAW_SCHEMA.names])


#: Copies of a record are made in lists of at most this length.
COPIES = 10_000


def merge_deliveries(deliveries: list[DataFrame]) -> DataFrame:
    """The records of one log that arrived in several deliveries, which may overlap.

    Equal records stay as often as the delivery with most of them holds them: a record that
    two deliveries carry is one event, and one that a delivery repeats is several.  Records are
    counted before they are shuffled, and shuffled once.
    """
    all_rows = None
    for i, rows in enumerate(deliveries):
        tagged = rows.withColumn("_source", F.lit(i))
        all_rows = tagged if all_rows is None else all_rows.unionByName(tagged)
    columns = deliveries[0].columns
    counts = [F.count_if(F.col("_source") == i) for i in range(len(deliveries))]
    times = all_rows.groupBy(*columns).agg(F.array_max(F.array(*counts)).alias("_n"))
    lists = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPIES).cast("long")))
    copies = F.explode(F.array_repeat(F.lit(1), F.least(F.lit(COPIES), F.col("_n") - F.col("_from")).cast("int")))
    return times.withColumn("_from", lists).select(*columns, copies.alias("_copy")).drop("_copy")


def _first_rows(rows: DataFrame, file: str, block: str, order: Column, n: int) -> DataFrame:
    """The first ``n`` rows by ``file``, ``block`` and, within a block, ``order``.

    Rows are counted per block.  The cut is a prefix, so the block it falls in and
    the rows to take from it say it all: this one row comes back to the driver.
    Blocks before it are only filtered, and just that block's rows are numbered.
    """
    running = Window.orderBy(file, block)
    counts = rows.groupBy(file, block).agg(F.count(F.lit(1)).alias("_rows"))
    last = (counts.withColumn("_before", F.sum("_rows").over(running) - F.col("_rows"))
            .where(F.col("_before") < n).orderBy(F.desc("_before")).first())
    if last is None:
        return rows.limit(0)
    before = (F.col(file) < last[file]) | ((F.col(file) == last[file]) & (F.col(block) < last[block]))
    inside = (F.col(file) == last[file]) & (F.col(block) == last[block])
    take = n - last["_before"]
    if take >= last["_rows"]:
        return rows.where(before | inside)
    numbered = rows.where(inside).withColumn("_order", order).withColumn(
        "_pos", F.row_number().over(Window.partitionBy(file, block).orderBy("_order")))
    return rows.where(before).unionByName(numbered.where(F.col("_pos") <= take).drop("_order", "_pos"))


def first_csv_rows(spark: SparkSession, path: str, n: int = 1_000_000) -> DataFrame:
    """The first ``n`` rows of headerless CSV log files in file order, before cleaning.

    File order is the file path, then the position in the file.  Each input
    split (a byte range of one file) is read front to back by one task, so
    ``monotonically_increasing_id`` follows line order within a split.
    """
    rows = scan_csv(spark, path).select(
        "*", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"))
    return _first_rows(rows, "_file", "_block", F.monotonically_increasing_id(), n).drop("_file", "_block")


def split_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines with their stripped text, fields and line-level status.

    Keeps ``file_name``, ``line_no`` and the original ``line``; adds ``_text``,
    ``_fields`` and ``_status`` (empty, header, field_count, or null when the
    line has five fields).
    """
    text = strip_line(F.col("line"))
    return (lines
            .withColumn("_text", text)
            .withColumn("_fields", F.split(F.col("_text"), ",", -1))
            .withColumn("_status", line_status(F.col("_text"), F.col("_fields"))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per delivered line: file_name, line_no and the five typed fields.

    Invalid lines (empty, header, wrong field count) give five nulls.  Nothing
    is filtered: repeated lines give repeated values.
    """
    split = split_lines(lines)
    return split.select(
        "file_name", "line_no",
        *parsed_fields(F.col("_text"), F.col("_fields"), F.col("_status")))


def parse_lines_with_status(lines: DataFrame) -> DataFrame:
    """Parsed lines that also keep ``line`` and the line-level ``_status``."""
    split = split_lines(lines)
    return split.select(
        "file_name", "line_no", "line", "_status",
        *parsed_fields(F.col("_text"), F.col("_fields"), F.col("_status")))


# Line numbers are grouped into blocks of this many for the first-lines cut, so
# the rows that need ordering never exceed one block, however large a file is.
LINE_BLOCK = 1_000_000


def first_lines(lines: DataFrame, n: int = 1_000_000, block: int = LINE_BLOCK) -> DataFrame:
    """The first ``n`` lines in file order (file_name, then line_no), all kept.

    A global sort-and-limit would funnel every task's top ``n`` rows into one
    task.  Here at most the lines of one block of ``block`` line numbers are
    ordered, however large a file is.  Lines need a file name and a number.
    """
    known = lines.where(F.col("file_name").isNotNull() & F.col("line_no").isNotNull())
    blocked = known.withColumn("_block", F.floor(F.col("line_no") / F.lit(block)))
    return _first_rows(blocked, "file_name", "_block", F.col("line_no"), n).drop("_block")
