"""Raw reading lines as landed by the feed, and their validation.

A landed file is headerless comma-separated text, one reading per line:
``county,aqi,epoch_ms`` with optional extra fields.  Lines are handled as a
table ``source_file, line_no, landed_at, line``: either the stored lines table
(Parquet) or a landing folder of text files read with
:func:`read_landing_folder`.

Validation never fails the job: every line gets ``accepted`` and, when
accepted, its typed fields.  Accepted rows are the readings; the others go to a
quarantine with file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import local_time
from airshed.functions.lines import reading_fields
from airshed.sources.text_files import read_numbered_lines

LINE_COLUMNS = ("source_file", "line_no", "landed_at", "line")
LINES_SCHEMA = "source_file string, line_no bigint, landed_at timestamp, line string"


def read_reading_lines(spark: SparkSession, path: str) -> DataFrame:
    """The stored lines table (Parquet) with columns ``source_file, line_no, landed_at, line``."""
    return spark.read.parquet(path)


def read_landing_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """A landing folder of text files as a lines table.

    ``landed_at`` is the file's modification time and ``source_file`` its full
    path; line numbers are exact even when a large file is split across tasks.
    """
    return read_numbered_lines(spark, path, glob).select(
        "source_file", "line_no", F.col("modified_at").alias("landed_at"), "line"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``accepted`` and its parsed ``county, aqi, epoch_ms``.

    Columns: ``source_file, line_no, landed_at, line, accepted, county, aqi,
    epoch_ms``; rejected lines have NULL fields.  One output row per input row.
    """
    fields = reading_fields("line")
    return lines.select(
        "source_file",
        "line_no",
        "landed_at",
        "line",
        fields["accepted"].alias("accepted"),
        fields["county"].alias("county"),
        fields["aqi"].alias("aqi"),
        fields["epoch_ms"].alias("epoch_ms"),
    )


def accepted_readings(validated: DataFrame) -> DataFrame:
    """Readings of the accepted lines: ``county, aqi, epoch_ms`` plus their file, line and landing time."""
    return validated.where(F.col("accepted")).select(
        "county", "aqi", "epoch_ms", "source_file", "line_no", "landed_at"
    )


def malformed_lines(validated: DataFrame) -> DataFrame:
    """Rejected lines, text unchanged: ``source_file, line_no, landed_at, line``."""
    return validated.where(~F.col("accepted")).select(*LINE_COLUMNS)


def line_readings(lines: DataFrame) -> DataFrame:
    """``county, aqi, epoch_ms`` of the accepted lines of a lines table."""
    return accepted_readings(validate_lines(lines)).select("county", "aqi", "epoch_ms")


def typed_readings(validated: DataFrame, tz: str = "UTC") -> DataFrame:
    """The typed readings table: accepted lines with ``ts`` and their provenance.

    Columns ``county, aqi, epoch_ms, ts, source_file, line_no, landed_at``.
    """
    return accepted_readings(validated).select(
        "county",
        "aqi",
        "epoch_ms",
        local_time("epoch_ms", tz).alias("ts"),
        "source_file",
        "line_no",
        "landed_at",
    )


def strict_readings(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Parse every line or fail the job: the strict mode for feeds that must be clean.

    The check is a filter predicate that raises an error naming the file and
    line number of a malformed line.  Unlike a projected column, a filter is
    never pruned, so even ``count()`` validates every line.  Columns
    ``county, aqi, epoch_ms, ts``.
    """
    fields = reading_fields("line")
    failure = F.raise_error(
        F.concat(
            F.lit("malformed reading line "),
            F.coalesce(F.col("source_file"), F.lit("?")),
            F.lit(":"),
            F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
            F.lit(": "),
            F.substring(F.coalesce(F.col("line"), F.lit("")), 1, 200),
        )
    )
    checked = lines.where(F.when(fields["accepted"], F.lit(True)).otherwise(failure.cast("boolean")))
    return checked.select(
        fields["county"].alias("county"),
        fields["aqi"].alias("aqi"),
        fields["epoch_ms"].alias("epoch_ms"),
        local_time(fields["epoch_ms"], tz).alias("ts"),
    )
