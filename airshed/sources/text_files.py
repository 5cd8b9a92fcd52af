"""Read a folder of text files as numbered lines, distributed.

``spark.read.text`` yields lines but no line numbers, and a large file is split
across tasks.  Each task reads its split in file order, so a line's number is
the count of lines in the earlier splits of its file plus its position inside
its own split.  Positions come from ``monotonically_increasing_id`` (which is
consecutive within a task), split sizes from a small aggregate with one row per
split, and a running sum over splits orders them.  The per-split table holds
one row per file split, so adaptive execution broadcasts it only when it is
small and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_line_columns(text: DataFrame) -> DataFrame:
    """``line, source_file, split_start, modified_at`` of a DataFrame read with the text source."""
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add exact 1-based line numbers to :func:`text_line_columns` output of a batch read.

    Returns ``source_file, line_no, modified_at, line``.
    """
    raw = lines.withColumn("position", F.monotonically_increasing_id())
    splits = raw.groupBy("source_file", "split_start").agg(
        F.min("position").alias("first_position"),
        F.count(F.lit(1)).alias("split_lines"),
    )
    earlier = Window.partitionBy("source_file").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("split_lines").over(earlier), F.lit(0)))
    return raw.join(splits, ["source_file", "split_start"]).select(
        "source_file",
        (F.col("lines_before") + F.col("position") - F.col("first_position") + F.lit(1)).alias("line_no"),
        "modified_at",
        "line",
    )


def read_numbered_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Lines of every file under ``path`` as ``source_file, line_no, modified_at, line``.

    Lines end at ``\\n`` only, so a carriage return before it stays part of the
    line text.  Files are found recursively.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return number_lines(text_line_columns(reader.text(path)))
