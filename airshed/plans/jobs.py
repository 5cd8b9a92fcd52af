"""End-to-end batch jobs: raw landed lines in, text reports out.

Every job reads and validates the lines once
(:func:`airshed.plans.staging.store_daily_sums`), keeps malformed lines in a
quarantine with file and line number instead of failing, computes its result
from exact daily sums per county and writes report lines ``key<TAB>value`` with
doubles in Java text form.

Output layout under a job's ``output`` folder:

* ranking and top-k jobs never overwrite: each run writes
  ``<output>/<run-id>/validated`` and ``<output>/<run-id>/report``;
* weekly means, change and anomaly jobs replace ``<output>/validated`` and
  ``<output>/report`` on every run; the change job keeps its first step's
  output in ``<output>/weekly_means``;
* the all-reports job replaces ``<output>/validated`` and one folder per report.

Each job returns its typed result, recomputed from the stored daily sums when
collected; the all-reports job returns the lines it wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators import weekly
from airshed.plans import reports
from airshed.plans.feed import reading_lines
from airshed.plans.staging import store_daily_sums
from airshed.plans.workspace import job_folder, run_id
from airshed.sinks.reports import read_report_lines, write_report
from airshed.sources.text_files import read_numbered_lines
from airshed.sources.weekly_text import parsed_weekly_lines, settled_weekly_means, validate_weekly_lines


def _ranked_report(result: DataFrame, name: str, path: str) -> None:
    lines = reports.ranked_lines(result, name)
    write_report(lines, F.col("key"), F.col("value"), path, order=[F.col("rank")], mode="errorifexists", files=1)


def _fresh_run(spark: SparkSession, job: str, data_dir: str, output: str | None) -> str:
    return f"{output or job_folder(spark, job, data_dir)}/{run_id()}"


def run_weekday_ranking(lines: DataFrame, folder: str, tz: str = "UTC") -> DataFrame:
    """Weekday ranking job over ``lines``; writes ``folder/validated`` and ``folder/report``."""
    daily = store_daily_sums(lines, f"{folder}/validated", tz)
    result = reports.weekday_ranking(daily, tz)
    _ranked_report(result, "weekday", f"{folder}/report")
    return result


def run_month_ranking(lines: DataFrame, folder: str, tz: str = "UTC") -> DataFrame:
    """Month ranking job over ``lines``."""
    daily = store_daily_sums(lines, f"{folder}/validated", tz)
    result = reports.month_ranking(daily, tz)
    _ranked_report(result, "month", f"{folder}/report")
    return result


def run_lowest_counties(
    lines: DataFrame,
    folder: str,
    year: int = 2020,
    k: int = 10,
    tz: str = "UTC",
) -> DataFrame:
    """Lowest-k counties job over ``lines``."""
    daily = store_daily_sums(lines, f"{folder}/validated", tz)
    result = reports.lowest_counties(daily, year, k, tz)
    _ranked_report(result, "county", f"{folder}/report")
    return result


def run_highest_counties(
    lines: DataFrame,
    folder: str,
    year: int = 2020,
    k: int = 10,
    tz: str = "UTC",
) -> DataFrame:
    """Highest-k counties job over ``lines``."""
    daily = store_daily_sums(lines, f"{folder}/validated", tz)
    result = reports.highest_counties(daily, year, k, tz)
    _ranked_report(result, "county", f"{folder}/report")
    return result


def write_weekly_text(weekly_frame: DataFrame, path: str) -> None:
    """Save weekly means as ``county-week-year<TAB>mean`` text, replacing ``path``."""
    lines = reports.weekly_lines(weekly_frame)
    write_report(lines, F.col("key"), F.col("value"), path, order=[F.col("key")], mode="overwrite", files=None)


def read_weekly_text(spark: SparkSession, path: str) -> DataFrame:
    """Weekly means read back from saved text: ``county, week, year, avg_aqi``."""
    parsed = parsed_weekly_lines(validate_weekly_lines(read_numbered_lines(spark, path)))
    return settled_weekly_means(parsed).select("county", "week", "year", "avg_aqi")


def run_weekly_means(lines: DataFrame, folder: str, tz: str = "UTC") -> DataFrame:
    """Weekly means job: save weekly-mean text to ``folder/report``."""
    daily = store_daily_sums(lines, f"{folder}/validated", tz)
    result = weekly.weekly_means(daily, tz)
    write_weekly_text(result, f"{folder}/report")
    return result


def run_largest_weekly_change(lines: DataFrame, folder: str, tz: str = "UTC") -> DataFrame:
    """Two steps: the weekly means job, then the changes between its means.

    The second step starts only after the first has written its text; any
    failure in the first propagates and stops the job.  It works on the typed
    means, since text can't carry a county whose name holds a tab.
    """
    weekly_frame = run_weekly_means(lines, f"{folder}/weekly_means", tz)
    result = weekly.largest_weekly_change(weekly_frame)
    out = reports.change_lines(result)
    write_report(
        out, F.col("key"), F.col("value"), f"{folder}/report", order=[F.col("key")], mode="overwrite", files=None
    )
    return result


def run_seasonal_anomalies(
    lines: DataFrame,
    folder: str,
    target_year: int = 2020,
    excluded_years: Iterable[int] = (2021,),
    tz: str = "UTC",
) -> DataFrame:
    """Seasonal anomalies job: flag county-months, report, replacing the folder."""
    daily = store_daily_sums(lines, f"{folder}/validated", tz)
    result = reports.seasonal_anomalies(daily, target_year, excluded_years, tz)
    out = reports.anomaly_lines(result)
    write_report(
        out, F.col("key"), F.col("value"), f"{folder}/report", order=[F.col("key")], mode="overwrite", files=None
    )
    return result


def run_all_reports(lines: DataFrame, folder: str, tz: str = "UTC") -> DataFrame:
    """All seven reports from one validation pass; returns ``report, key, value`` of every line written.

    Every report is computed from the same daily sums per county, a table far
    smaller than the readings, and written to ``folder/<report>``.
    """
    spark = lines.sparkSession
    daily = store_daily_sums(lines, f"{folder}/validated", tz)

    weekly_frame = weekly.weekly_means(daily, tz)
    write_weekly_text(weekly_frame, f"{folder}/weekly_means_job")

    by_rank = [F.col("rank")]
    ranked = {
        "weekday_ranking_job": reports.ranked_lines(reports.weekday_ranking(daily, tz), "weekday"),
        "month_ranking_job": reports.ranked_lines(reports.month_ranking(daily, tz), "month"),
        "lowest_counties_job": reports.ranked_lines(reports.lowest_counties(daily, tz=tz), "county"),
        "highest_counties_job": reports.ranked_lines(reports.highest_counties(daily, tz=tz), "county"),
    }
    keyed = {
        "largest_weekly_change_job": reports.change_lines(weekly.largest_weekly_change(weekly_frame)),
        "seasonal_anomalies_job": reports.anomaly_lines(reports.seasonal_anomalies(daily, tz=tz)),
    }
    for name, out in ranked.items():
        write_report(out, F.col("key"), F.col("value"), f"{folder}/{name}", order=by_rank, mode="overwrite", files=1)
    for name, out in keyed.items():
        write_report(
            out, F.col("key"), F.col("value"), f"{folder}/{name}", order=[F.col("key")], mode="overwrite", files=None
        )

    names = [*ranked, "weekly_means_job", *keyed]
    frames = [
        read_report_lines(spark, f"{folder}/{name}").select(F.lit(name).alias("report"), "key", "value")
        for name in names
    ]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union


# Query entry points of (spark, data_dir) ---------------------------------------


def weekday_ranking_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """Weekday ranking from raw lines to a new report folder per run."""
    folder = _fresh_run(spark, "weekday_ranking_job", data_dir, output)
    return run_weekday_ranking(reading_lines(spark, data_dir), folder, tz)


def month_ranking_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """Month ranking from raw lines to a new report folder per run."""
    folder = _fresh_run(spark, "month_ranking_job", data_dir, output)
    return run_month_ranking(reading_lines(spark, data_dir), folder, tz)


def lowest_counties_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ten lowest counties of 2020 from raw lines to a new report folder per run."""
    folder = _fresh_run(spark, "lowest_counties_job", data_dir, output)
    return run_lowest_counties(reading_lines(spark, data_dir), folder)


def highest_counties_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ten highest counties of 2020 from raw lines to a new report folder per run."""
    folder = _fresh_run(spark, "highest_counties_job", data_dir, output)
    return run_highest_counties(reading_lines(spark, data_dir), folder)


def weekly_means_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Weekly means from raw lines, saved as weekly-mean text replacing the output."""
    return run_weekly_means(reading_lines(spark, data_dir), output or job_folder(spark, "weekly_means_job", data_dir))


def largest_weekly_change_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Largest weekly change per county from raw lines through saved weekly text."""
    return run_largest_weekly_change(
        reading_lines(spark, data_dir), output or job_folder(spark, "largest_weekly_change_job", data_dir)
    )


def seasonal_anomalies_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Seasonal anomalies of 2020 from raw lines to a report replacing the output."""
    return run_seasonal_anomalies(
        reading_lines(spark, data_dir), output or job_folder(spark, "seasonal_anomalies_job", data_dir)
    )


def all_reports_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """All reports from one read and validation of the raw lines."""
    return run_all_reports(reading_lines(spark, data_dir), output or job_folder(spark, "all_reports_job", data_dir))
