"""Jobs that bring archive, feed and saved means together, each a function of ``(spark, data_dir)``.

Each job replaces its tables on every run, under ``output`` when given, else in
a folder for the job inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import calendar_year, local_date
from airshed.functions.report_text import double_text
from airshed.operators import history, means, weekly
from airshed.plans.archive import archive
from airshed.plans.feed import reading_lines, weekly_lines
from airshed.plans.staging import QUARANTINE_COLUMNS, store_daily_sums, store_weekly_landings
from airshed.plans.workspace import job_folder
from airshed.sinks.reports import key_of, write_quarantine, write_report, write_table
from airshed.sources.landing import validate_lines
from airshed.sources.weekly_text import (
    malformed_weekly_lines,
    parsed_weekly_lines,
    settled_weekly_means,
    validate_weekly_lines,
)

HISTORY_SCHEMA = (
    "county string, aqi int, epoch_ms bigint, source_file string, line_no bigint, landed_at timestamp, "
    "line string, part string"
)


def store_merged_history(archived: DataFrame, lines: DataFrame, path: str) -> None:
    """Merge archive readings with landed ``lines`` into the table ``path``, replacing it.

    The table is partitioned by ``part``: ``in_both``, ``archive_only`` and
    ``feed_only`` hold the readings, ``quarantine`` the malformed lines with
    file and line number.  Lines are validated and written in one pass.
    """
    # Malformed lines keep their file and text, and so count apart from every reading.
    # As one column they add little to the readings, which fill the memory of the count.
    malformed = F.when(~F.col("accepted"), F.struct(*QUARANTINE_COLUMNS)).alias("malformed")
    landed = validate_lines(lines).select(*history.READING, malformed)
    merged = history.merged_readings(history.count_per_source(archived, landed, "malformed"))
    part = F.when(F.col("malformed").isNotNull(), F.lit("quarantine")).otherwise(F.col("part")).alias("part")
    write_table(merged.select(*history.READING, "malformed.*", part), path, partition_by=["part"], open_files=4)


def merged_history(spark: SparkSession, path: str) -> DataFrame:
    """``county, aqi, epoch_ms, part`` of the merged history stored at ``path``."""
    table = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    return table.where("part != 'quarantine'").select(*history.READING, "part")


def merge_history_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge archive and feed into one history, and count per county and year where its readings come from.

    ``county, year, archive_only, feed_only, in_both, avg_aqi``; readings that
    both sources hold are counted once.
    """
    path = f"{output or job_folder(spark, 'merge_history_job', data_dir)}/history"
    store_merged_history(archive(spark, data_dir), reading_lines(spark, data_dir), path)
    readings = merged_history(spark, path).withColumn("year", calendar_year(local_date("epoch_ms")))
    per_year = readings.groupBy("county", "year").agg(
        *[F.count_if(F.col("part") == part).alias(part) for part in ("archive_only", "feed_only", "in_both")],
        *means.mean_columns(),
    )
    return per_year.select("county", "year", "archive_only", "feed_only", "in_both", means.average().alias("avg_aqi"))


def weekly_mean_versions_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every version of each weekly mean, with the time from and to which it was the current one.

    ``county, week, year, valid_from, valid_to, n_readings, avg_aqi``, stored
    as the table ``versions``.  :func:`airshed.operators.history.means_as_of`
    gives the means of any past date.
    """
    folder = output or job_folder(spark, "weekly_mean_versions_job", data_dir)
    landings = store_weekly_landings(reading_lines(spark, data_dir), f"{folder}/validated")
    write_table(history.weekly_mean_versions(landings), f"{folder}/versions")
    return spark.read.parquet(f"{folder}/versions")


def audit_lines(audit: DataFrame) -> DataFrame:
    """``key, value`` of the weeks that don't agree: ``county-week-year`` and ``<status> saved=..||recomputed=..``."""
    value = F.concat(
        F.col("status"),
        F.lit(" saved="),
        F.coalesce(double_text("saved_avg"), F.lit("")),
        F.lit("||recomputed="),
        F.coalesce(double_text("recomputed_avg"), F.lit("")),
    )
    differing = audit.where("status != 'equal'")
    return differing.select(key_of("county", "week", "year").alias("key"), value.alias("value"))


def saved_weekly_means_audit_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Saved weekly means beside means recomputed from the landed lines, with what differs as a report.

    ``county, week, year, saved_avg, recomputed_avg, status``.  Malformed saved
    lines go to ``quarantine``, malformed landed lines stay in ``validated``.
    """
    folder = output or job_folder(spark, "saved_weekly_means_audit_job", data_dir)
    validated = validate_weekly_lines(weekly_lines(spark, data_dir))
    write_quarantine(malformed_weekly_lines(validated), f"{folder}/quarantine")
    daily = store_daily_sums(reading_lines(spark, data_dir), f"{folder}/validated")
    audit = weekly.compare_means(settled_weekly_means(parsed_weekly_lines(validated)), weekly.weekly_means(daily))
    write_table(audit, f"{folder}/comparison")
    stored = spark.read.parquet(f"{folder}/comparison")
    write_report(
        audit_lines(stored),
        F.col("key"),
        F.col("value"),
        f"{folder}/report",
        order=[F.col("key")],
        mode="overwrite",
        files=None,
    )
    return stored
