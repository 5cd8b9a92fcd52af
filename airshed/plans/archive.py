"""Queries over the typed readings archive, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  Readings are
the archive rows whose county, aqi and epoch_ms are all present, repeats
counted; times are UTC wall clock unless a ``tz`` is given.  Every function
returns a lazy DataFrame; the ones whose purpose is to store something write
it and return the stored rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import (
    calendar_year,
    local_date,
    local_time,
    month_name,
    week_number,
    weekday_name,
)
from airshed.operators import anomalies, feed, forecast, means, sketches, weekly
from airshed.plans import reports
from airshed.plans.workspace import job_folder
from airshed.sinks.reports import read_report_lines, write_report, write_table
from airshed.sources.archive import load_archive_readings
from airshed.sources.text_files import read_numbered_lines
from airshed.sources.weekly_text import parsed_weekly_lines, validate_weekly_lines


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the archive table in ``data_dir``."""
    return load_archive_readings(spark, table_path(data_dir, "aqi_archive"))


def calendar_parts(spark: SparkSession, data_dir: str, tz: str = "America/Denver") -> DataFrame:
    """``epoch_ms, ts, weekday, month, year, week`` for every distinct reading time, in ``tz``."""
    times = spark.read.parquet(table_path(data_dir, "aqi_archive")).select("epoch_ms").where(
        F.col("epoch_ms").isNotNull()
    ).distinct()
    ts = local_time("epoch_ms", tz)
    date = local_date("epoch_ms", tz)
    return times.select(
        "epoch_ms",
        ts.alias("ts"),
        weekday_name(date).alias("weekday"),
        month_name(date).alias("month"),
        calendar_year(date).alias("year"),
        week_number(date).alias("week"),
    )


def readings_in_year(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """``county, aqi, epoch_ms`` of the readings in one UTC calendar year."""
    return means.readings_in_year(archive(spark, data_dir), year)


def county_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """``county, n_readings, avg_aqi`` over all years."""
    return means.county_means(archive(spark, data_dir))


def county_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """``county, year, n_readings, avg_aqi``."""
    return means.county_year_means(archive(spark, data_dir))


def county_month_year_sums(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store exact AQI sums per county, year and month; a rerun replaces the table.

    Returns the stored rows.  Month reports (period means, spreads) can be
    recomputed from this table without touching the readings again.
    """
    path = output or f"{job_folder(spark, 'county_month_year_sums', data_dir)}/sums"
    write_table(anomalies.month_year_sums(archive(spark, data_dir)), path)
    return spark.read.parquet(path)


def county_daily_sums(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store exact AQI sums per county and UTC day; a rerun replaces the table.

    ``county, date, n_readings, aqi_sum, aqi_sq_sum``.  Every report of the
    package (rankings, top-k, weekly means and changes, spreads and anomalies)
    can be computed from this table exactly, and it is far smaller than the
    readings.  Returns the stored rows.
    """
    path = output or f"{job_folder(spark, 'county_daily_sums', data_dir)}/sums"
    daily = means.daily_sums(archive(spark, data_dir))
    table = daily.select(
        "county", "date", "n_readings", "aqi_sum", means.exact_square_total(daily).alias("aqi_sq_sum")
    )
    write_table(table, path)
    return spark.read.parquet(path)


def lowest_counties_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``year, county, avg_aqi, rank``: the k lowest counties of each year."""
    return reports.lowest_counties_by_year(archive(spark, data_dir), k)


def highest_counties_by_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``year, county, avg_aqi, rank``: the k highest counties of each year."""
    return reports.highest_counties_by_year(archive(spark, data_dir), k)


def weekday_ranking_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, weekday, avg_aqi, rank`` per calendar year."""
    return reports.weekday_ranking_by_year(archive(spark, data_dir))


def weekday_ranking_in_zone(spark: SparkSession, data_dir: str, tz: str = "America/Denver") -> DataFrame:
    """``weekday, avg_aqi, rank`` with readings placed in a local time zone."""
    return reports.weekday_ranking(archive(spark, data_dir), tz)


def county_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``county, weekday, n_readings, avg_aqi``."""
    return means.county_weekday_profile(archive(spark, data_dir))


def county_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``county, month, n_readings, avg_aqi``."""
    return means.county_month_profile(archive(spark, data_dir))


def weekday_ranking(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """``weekday, avg_aqi, rank`` over all counties and years."""
    return reports.weekday_ranking(archive(spark, data_dir), tz)


def month_ranking(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """``month, avg_aqi, rank`` with years pooled."""
    return reports.month_ranking(archive(spark, data_dir), tz)


def lowest_counties(spark: SparkSession, data_dir: str, year: int = 2020, k: int = 10) -> DataFrame:
    """``county, avg_aqi, rank``: the k lowest county means of a year."""
    return reports.lowest_counties(archive(spark, data_dir), year, k)


def highest_counties(spark: SparkSession, data_dir: str, year: int = 2020, k: int = 10) -> DataFrame:
    """``county, avg_aqi, rank``: the k highest county means of a year."""
    return reports.highest_counties(archive(spark, data_dir), year, k)


def weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """``county, week, year, avg_aqi``."""
    return weekly.weekly_means(archive(spark, data_dir))


def weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``county, year, week, next_year, next_week, change``."""
    return weekly.weekly_changes(weekly.weekly_means(archive(spark, data_dir)))


def largest_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """``county, change``."""
    return weekly.largest_weekly_change(weekly.weekly_means(archive(spark, data_dir)))


def seasonal_anomalies(
    spark: SparkSession, data_dir: str, target_year: int = 2020, excluded_years: Iterable[int] = (2021,)
) -> DataFrame:
    """Flagged county-months of the target year."""
    return anomalies.seasonal_anomalies(archive(spark, data_dir), target_year, excluded_years)


def period_means(
    spark: SparkSession, data_dir: str, target_year: int = 2020, excluded_years: Iterable[int] = (2021,)
) -> DataFrame:
    """``county, month, n_target, target_avg, n_base, past_avg``."""
    return anomalies.period_means(archive(spark, data_dir), target_year, excluded_years)


def baseline_spread(
    spark: SparkSession, data_dir: str, target_year: int = 2020, excluded_years: Iterable[int] = (2021,)
) -> DataFrame:
    """``county, month, target_year, target_avg, past_avg, std_dev`` for every county-month."""
    return anomalies.baseline_spread(archive(spark, data_dir), target_year, excluded_years)


def seasonal_anomalies_every_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``target_year, county, month, target_avg, past_avg, std_dev`` with each year as target."""
    return anomalies.seasonal_anomalies_every_year(archive(spark, data_dir))


def weekly_means_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Weekly means as ``key, value`` report lines, written as text replacing ``output``.

    Returns the lines as written, read back from the folder.
    """
    lines = reports.weekly_lines(weekly.weekly_means(archive(spark, data_dir)))
    path = output or f"{job_folder(spark, 'weekly_means_report', data_dir)}/text"
    write_report(lines, F.col("key"), F.col("value"), path, order=[F.col("key")], mode="overwrite", files=None)
    return read_report_lines(spark, path)


def anomaly_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Seasonal anomalies as ``key, value`` report lines, written as text replacing ``output``.

    Returns the lines as written, read back from the folder.
    """
    lines = reports.anomaly_lines(anomalies.seasonal_anomalies(archive(spark, data_dir)))
    path = output or f"{job_folder(spark, 'anomaly_report', data_dir)}/text"
    write_report(lines, F.col("key"), F.col("value"), path, order=[F.col("key")], mode="overwrite", files=None)
    return read_report_lines(spark, path)


def weekly_text_roundtrip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write weekly means as text, read the folder back and return the parsed means.

    The returned ``county, week, year, avg_aqi`` come from the written files,
    so they prove what a restarted change step would see.
    """
    path = output or f"{job_folder(spark, 'weekly_text_roundtrip', data_dir)}/text"
    lines = reports.weekly_lines(weekly.weekly_means(archive(spark, data_dir)))
    write_report(lines, F.col("key"), F.col("value"), path, order=[F.col("key")], mode="overwrite", files=None)
    parsed = parsed_weekly_lines(validate_weekly_lines(read_numbered_lines(spark, path)))
    return parsed.select("county", "week", "year", "avg_aqi")


def approx_county_aqi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``county, n_readings, p50, p90`` (approximate quantiles, exact counts)."""
    return sketches.approx_county_aqi_quantiles(archive(spark, data_dir))


def weekly_aqi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's forecast of next week's mean AQI from its learned weekly pattern."""
    return forecast.forecast_next_week(weekly.weekly_means(archive(spark, data_dir)))


def weekly_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out check of the weekly forecast: each county's last week forecast from the weeks before.

    ``county, actual, forecast_aqi, naive, model_error, naive_error``, where
    ``naive`` repeats the previous week and the errors are absolute.
    """
    held = forecast.holdout_errors(weekly.weekly_means(archive(spark, data_dir)))
    return held.select(
        "county",
        "actual",
        "forecast_aqi",
        "naive",
        F.abs(F.col("actual") - F.col("forecast_aqi")).alias("model_error"),
        F.abs(F.col("actual") - F.col("naive")).alias("naive_error"),
    )


def weekly_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved weekly keys with more than one distinct mean."""
    lines = spark.read.parquet(table_path(data_dir, "weekly_lines"))
    return feed.weekly_key_conflicts(parsed_weekly_lines(validate_weekly_lines(lines)))
