"""Queries over the raw landed lines and the saved weekly text, each a function of ``(spark, data_dir)``.

The lines table ``reading_lines`` holds every landed text line with its file,
line number and landing time; ``weekly_lines`` holds saved weekly-mean text.
Outputs that a query must store (quarantines, typed tables, reports) go under
``output`` when given, else under a folder for the query inside the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import feed, means, sketches, weekly
from airshed.plans import reports
from airshed.plans.archive import archive, table_path
from airshed.plans.staging import stage_lines, store_daily_sums, store_file_counts
from airshed.plans.workspace import job_folder
from airshed.sinks.reports import write_quarantine, write_report
from airshed.sources.landing import (
    accepted_readings,
    read_reading_lines,
    strict_readings,
    validate_lines,
)
from airshed.sources.weekly_text import (
    malformed_weekly_lines,
    parsed_weekly_lines,
    read_weekly_lines,
    settled_weekly_means,
    validate_weekly_lines,
)


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines table of ``data_dir``."""
    return read_reading_lines(spark, table_path(data_dir, "reading_lines"))


def _folder(spark: SparkSession, name: str, data_dir: str, output: str | None) -> str:
    return output or job_folder(spark, name, data_dir)


def validate_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source_file, line_no, accepted, county, aqi, epoch_ms`` for every landed line."""
    v = validate_lines(reading_lines(spark, data_dir))
    return v.select("source_file", "line_no", "accepted", "county", "aqi", "epoch_ms")


def parse_reading_lines(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Strict parse: ``county, aqi, epoch_ms, ts``, failing on the first malformed line."""
    return strict_readings(reading_lines(spark, data_dir), tz)


def quarantine_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per landed file: lines, accepted and malformed counts; malformed lines go to a quarantine folder."""
    folder = _folder(spark, "quarantine_summary", data_dir, output)
    return feed.quarantine_summary(store_file_counts(reading_lines(spark, data_dir), f"{folder}/validated"))


def load_readings_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """Convert landed lines into a typed readings table plus a quarantine; returns the stored readings.

    A rerun on the same input replaces both, never appending lines twice.
    """
    folder = _folder(spark, "load_readings_table", data_dir, output)
    staged = stage_lines(reading_lines(spark, data_dir), f"{folder}/validated", tz)
    return staged.readings()


def landing_lag_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: first and last reading time, landing time, lag in days, accepted count."""
    return feed.landing_lag_by_file(accepted_readings(validate_lines(reading_lines(spark, data_dir))))


def repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings found on more than one landed row, with copies and distinct files."""
    readings = accepted_readings(validate_lines(reading_lines(spark, data_dir)))
    return feed.repeated_readings(readings, tasks=int(spark.conf.get("spark.sql.shuffle.partitions")))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files repeating an earlier file's content under a new path."""
    return feed.redelivered_files(reading_lines(spark, data_dir))


def history_county_year_means(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Mean AQI per county and year over the archive and the validated landed lines together.

    The two sources are unioned with all repeats; malformed lines are
    quarantined.  Sums per source are combined before the final division, so
    each source is aggregated map-side on its own.
    """
    folder = _folder(spark, "history_county_year_means", data_dir, output)
    landed = store_daily_sums(reading_lines(spark, data_dir), f"{folder}/validated")
    both = means.as_sums(archive(spark, data_dir)).unionByName(landed.select("county", "date", *means.SUM_COLUMNS))
    return means.county_year_means(both)


def weekly_means_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly means of the landed lines with re-delivered copies of earlier files left out.

    ``county, week, year, avg_aqi``.  A file whose content repeats an earlier
    file's is dropped whole; repeated rows inside a kept file still count,
    as in the weekly means job.
    """
    lines = feed.without_redeliveries(reading_lines(spark, data_dir))
    return weekly.weekly_means(accepted_readings(validate_lines(lines)))


def approx_counties_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counties reporting per calendar year of the landed lines."""
    readings = accepted_readings(validate_lines(reading_lines(spark, data_dir)))
    return sketches.approx_counties_per_year(readings)


def weekly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved weekly-mean lines table of ``data_dir``."""
    return read_weekly_lines(spark, table_path(data_dir, "weekly_lines"))


def parse_weekly_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Parsed weekly means with file and line; malformed lines are quarantined."""
    validated = validate_weekly_lines(weekly_lines(spark, data_dir))
    folder = _folder(spark, "parse_weekly_lines", data_dir, output)
    write_quarantine(malformed_weekly_lines(validated), f"{folder}/quarantine")
    return parsed_weekly_lines(validated)


def run_largest_weekly_change_restart(lines: DataFrame, folder: str) -> DataFrame:
    """Restart the change step from saved weekly text ``lines`` (``source_file, line_no, line``).

    Malformed lines are quarantined in ``folder/quarantine``; a key saved
    several times keeps the mean on the greatest ``(source_file, line_no)``;
    the report replaces ``folder/report``.  Returns ``county, change``.
    """
    validated = validate_weekly_lines(lines)
    write_quarantine(malformed_weekly_lines(validated), f"{folder}/quarantine")
    weekly_frame = settled_weekly_means(parsed_weekly_lines(validated))
    changes = weekly.largest_weekly_change(weekly_frame)
    out = reports.change_lines(changes)
    write_report(
        out, F.col("key"), F.col("value"), f"{folder}/report", order=[F.col("key")], mode="overwrite", files=None
    )
    return changes


def largest_weekly_change_restart(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Restart the change step from the saved weekly lines of ``data_dir``: ``county, change``."""
    folder = _folder(spark, "largest_weekly_change_restart", data_dir, output)
    return run_largest_weekly_change_restart(weekly_lines(spark, data_dir), folder)
