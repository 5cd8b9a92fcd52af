"""Reports on counties and their monitoring sites, each a function of ``(spark, data_dir)``.

Jobs store their result as a table that a rerun replaces, under ``output`` when
given, else in a folder for the job inside the session's shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import calendar_year, in_common_years, local_date
from airshed.operators import air_days, means, profiles, sites, trends
from airshed.plans.archive import archive, table_path
from airshed.plans.feed import reading_lines
from airshed.plans.staging import store_daily_maxima
from airshed.plans.workspace import job_folder
from airshed.sinks.reports import write_table
from airshed.sources.archive import archive_readings, read_archive


def pollution_episodes_job(
    spark: SparkSession, data_dir: str, output: str | None = None, threshold: int = 100
) -> DataFrame:
    """Runs of consecutive days on which a county's daily AQI was above ``threshold``, from raw lines.

    ``county, first_day, last_day, days, peak_aqi, peak_day``, stored as the
    table ``episodes``; malformed lines stay in ``validated``.
    """
    folder = output or job_folder(spark, "pollution_episodes_job", data_dir)
    daily = store_daily_maxima(reading_lines(spark, data_dir), f"{folder}/validated")
    write_table(air_days.pollution_episodes(daily, threshold), f"{folder}/episodes")
    return spark.read.parquet(f"{folder}/episodes")


def county_yearbook_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each county's air-quality summary per year, stored as the table ``yearbook``.

    Negative readings mark missing values and are left out.
    """
    folder = output or job_folder(spark, "county_yearbook_job", data_dir)
    readings = archive_readings(read_archive(spark, table_path(data_dir, "aqi_archive")), "parameter")
    days = air_days.days_with_parameters(readings.where("aqi >= 0"))
    write_table(air_days.yearbook(days), f"{folder}/yearbook")
    return spark.read.parquet(f"{folder}/yearbook")


def _site_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = archive_readings(read_archive(spark, table_path(data_dir, "aqi_archive")), "site_id")
    return readings.where(F.col("site_id").isNotNull())


def site_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each monitoring site reads beside the other sites of its county, day by day."""
    return sites.site_deviation(sites.compared_days(_site_readings(spark, data_dir)))


def site_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each site's readings moved most against its county's other sites and stayed there."""
    readings = _site_readings(spark, data_dir).where(in_common_years("epoch_ms"))
    return sites.site_shifts(sites.compared_days(readings))


def county_trends(
    spark: SparkSession, data_dir: str, first_year: int = 2012, last_year: int = 2021
) -> DataFrame:
    """Whether each county's air gets better or worse from ``first_year`` to ``last_year``, and how fast."""
    dated = archive(spark, data_dir).select("county", calendar_year(local_date("epoch_ms")).alias("year"), "aqi")
    return trends.county_trends(means.mean_by(dated, "county", "year"), first_year, last_year)


def county_groups(spark: SparkSession, data_dir: str, k: int = 8, output: str | None = None) -> DataFrame:
    """Counties in ``k`` groups by the course of their AQI over the months: ``county, group_no, distance``."""
    path = f"{output or job_folder(spark, 'county_groups', data_dir)}/profiles"
    dated = archive(spark, data_dir).select("county", F.month(local_date("epoch_ms")).alias("m"), "aqi")
    write_table(profiles.monthly_profiles(means.mean_by(dated, "county", "m")), path)
    return profiles.group_profiles(spark.read.parquet(path), k)
