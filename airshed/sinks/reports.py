"""Text reports, typed tables and quarantine folders.

A report is a folder of text files of ``key<TAB>value`` lines.  Ranked reports
(a handful of rows) go to one file in rank order; large reports such as weekly
means are written in parallel, sorted within each file.  Doubles in report
text use Java's layout (:func:`airshed.functions.report_text.double_text`).

Save modes follow the jobs' needs: ``errorifexists`` into a fresh run folder
for reports that must never overwrite, ``overwrite`` for outputs that replace
their folder on each run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.report_text import report_line

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_report(
    df: DataFrame,
    key: Column,
    value: Column,
    path: str,
    order: Sequence[Column] | None = None,
    mode: str = "errorifexists",
    files: int | None = 1,
) -> None:
    """Write ``key<TAB>value`` lines of ``df`` as text under ``path``.

    With ``files=1`` and an ``order`` the lines land in that order in a single
    file.  With ``files=None`` every task writes its own part, sorted by
    ``order`` within it.
    """
    staged = df.select(report_line(key, value).alias("value"), *(order or []))
    if files is not None:
        staged = staged.repartition(files)
    if order:
        staged = staged.sortWithinPartitions(*order)
    staged.select("value").write.mode(mode).option("lineSep", "\n").text(path)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    open_files: int = 0,
) -> None:
    """Write ``df`` as a Parquet table; by default a rerun replaces it.

    Spark sorts each task's rows by partition, to write one file at a time.  A
    table of few partitions needs no sort when a task may keep ``open_files``
    files open; if there are more partitions, the remaining rows are sorted.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf = df.sparkSession.conf
    previous = conf.get(OPEN_FILES_SETTING)
    # Spark turns to sorting as soon as it has opened the number of files set here.
    conf.set(OPEN_FILES_SETTING, str(open_files + 1) if open_files else previous)
    try:
        writer.parquet(path)
    finally:
        conf.set(OPEN_FILES_SETTING, previous)


def write_quarantine(malformed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rejected lines, with file and line number, as a Parquet table."""
    malformed.write.mode(mode).parquet(path)


def key_of(*parts: Column | str) -> Column:
    """Report key joining parts with ``-`` (``county-week-year``, ``county-Mon-year``)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("-", *[c.cast("string") for c in cols])


# A report line: the key, then a tab, then a value holding no tab.
_REPORT_LINE = r"(?s)\A(.*)\t([^\t]*)\z"


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """``key, value`` of the report lines written under ``path``."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.regexp_extract("value", _REPORT_LINE, 1).alias("key"),
        F.regexp_extract("value", _REPORT_LINE, 2).alias("value"),
    )
