"""Saved weekly-mean text, read back so the change step can restart from it.

Each line is ``county-week-year<TAB>mean``; the mean is a double in Java text
form.  Lines are handled as a table ``source_file, line_no, line``: the stored
weekly lines table (Parquet) or a folder of text files written by
:func:`airshed.plans.jobs.write_weekly_text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.lines import weekly_fields
from airshed.sources.text_files import read_numbered_lines

WEEKLY_LINE_COLUMNS = ("source_file", "line_no", "line")


def read_weekly_lines(spark: SparkSession, path: str) -> DataFrame:
    """The stored weekly lines table (Parquet): ``source_file, line_no, line``."""
    return spark.read.parquet(path)


def read_weekly_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """A folder of saved weekly-mean text files as ``source_file, line_no, line``.

    Spark's bookkeeping files (``_SUCCESS``, names starting with ``_`` or ``.``)
    are skipped by the reader.
    """
    return read_numbered_lines(spark, path).select("source_file", "line_no", "line")


def validate_weekly_lines(lines: DataFrame) -> DataFrame:
    """Every weekly line with ``accepted`` and its ``county, week, year, avg_aqi``."""
    fields = weekly_fields("line")
    return lines.select(
        "source_file",
        "line_no",
        "line",
        fields["accepted"].alias("accepted"),
        fields["county"].alias("county"),
        fields["week"].alias("week"),
        fields["year"].alias("year"),
        fields["avg_aqi"].alias("avg_aqi"),
    )


def parsed_weekly_lines(validated: DataFrame) -> DataFrame:
    """Well-formed weekly lines: ``source_file, line_no, county, week, year, avg_aqi``."""
    return validated.where(F.col("accepted")).select(
        "source_file", "line_no", "county", "week", "year", "avg_aqi"
    )


def malformed_weekly_lines(validated: DataFrame) -> DataFrame:
    """Malformed weekly lines with file and line number: ``source_file, line_no, line``."""
    return validated.where(~F.col("accepted")).select(*WEEKLY_LINE_COLUMNS)


def settled_weekly_means(parsed: DataFrame) -> DataFrame:
    """One mean per ``(county, week, year)``: the one on the greatest ``(source_file, line_no)``.

    A key saved by several runs keeps the latest line; exact repeats collapse.
    The pick is a ``max_by`` aggregate, so it combines map-side.
    """
    latest = F.struct("source_file", "line_no")
    return parsed.groupBy("county", "week", "year").agg(F.max_by("avg_aqi", latest).alias("avg_aqi"))
