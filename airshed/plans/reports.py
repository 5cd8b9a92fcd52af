"""The six report computations and their text layouts, over any readings frame.

Each function takes readings ``county, aqi, epoch_ms`` (from the archive or
from validated lines) and returns a typed result; each ``*_lines`` function
renders a result as the ``key``/``value`` pair of its report line:

=====================  ==========================  ==========================================
report                 key                         value
=====================  ==========================  ==========================================
weekday ranking        weekday                     avg_aqi
month ranking          month                       avg_aqi
lowest/highest k       county                      avg_aqi
weekly means           county-week-year            avg_aqi
largest change         county                      change
seasonal anomalies     county-Mon-year             <year>avg=<t>||pastAvg=<p>||std_dev=<s>
=====================  ==========================  ==========================================

Doubles are printed in Java's text form.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.report_text import double_text
from airshed.operators import anomalies, means, ranking, weekly
from airshed.sinks.reports import key_of


def weekday_ranking(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``weekday, avg_aqi, rank``: highest mean first, ties by weekday name descending."""
    per_day = means.weekday_means(readings, tz).select("weekday", "avg_aqi")
    return ranking.rank_all(per_day, ranking.by_mean_desc_name_desc("weekday"))


def month_ranking(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``month, avg_aqi, rank``: highest mean first, ties by month name descending."""
    per_month = means.month_means(readings, tz).select("month", "avg_aqi")
    return ranking.rank_all(per_month, ranking.by_mean_desc_name_desc("month"))


def weekday_ranking_by_year(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``year, weekday, avg_aqi, rank``: the weekday ranking of each calendar year."""
    per_day = means.weekday_means_by_year(readings, tz).select("year", "weekday", "avg_aqi")
    return ranking.first_k_per_group(per_day, ["year"], ranking.by_mean_desc_name_desc("weekday"), 7)


def lowest_counties(readings: DataFrame, year: int = 2020, k: int = 10, tz: str = "UTC") -> DataFrame:
    """``county, avg_aqi, rank``: the k lowest county means of a year, ties by county descending."""
    in_year = means.readings_in_year(readings, year, tz)
    per_county = means.county_means(in_year).select("county", "avg_aqi")
    return ranking.first_k(per_county, ranking.by_mean_asc_name_desc("county"), k)


def highest_counties(readings: DataFrame, year: int = 2020, k: int = 10, tz: str = "UTC") -> DataFrame:
    """``county, avg_aqi, rank``: the k highest county means of a year, ties by county ascending."""
    in_year = means.readings_in_year(readings, year, tz)
    per_county = means.county_means(in_year).select("county", "avg_aqi")
    return ranking.first_k(per_county, ranking.by_mean_desc_name_asc("county"), k)


def _county_year_means(readings: DataFrame, tz: str) -> DataFrame:
    return means.county_year_means(readings, tz).select("year", "county", "avg_aqi")


def lowest_counties_by_year(readings: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """``year, county, avg_aqi, rank``: the k lowest counties of every calendar year."""
    per_year = _county_year_means(readings, tz)
    return ranking.first_k_per_group(per_year, ["year"], ranking.by_mean_asc_name_desc("county"), k)


def highest_counties_by_year(readings: DataFrame, k: int = 10, tz: str = "UTC") -> DataFrame:
    """``year, county, avg_aqi, rank``: the k highest counties of every calendar year."""
    per_year = _county_year_means(readings, tz)
    return ranking.first_k_per_group(per_year, ["year"], ranking.by_mean_desc_name_asc("county"), k)


def weekly_means(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``county, week, year, avg_aqi``."""
    return weekly.weekly_means(readings, tz)


def largest_weekly_change(weekly_frame: DataFrame) -> DataFrame:
    """``county, change`` from weekly means."""
    return weekly.largest_weekly_change(weekly_frame)


def seasonal_anomalies(
    readings: DataFrame, target_year: int = 2020, excluded_years: Iterable[int] = (2021,), tz: str = "UTC"
) -> DataFrame:
    """``county, month, target_year, target_avg, past_avg, std_dev`` of the flagged county-months."""
    return anomalies.seasonal_anomalies(readings, target_year, excluded_years, tz)


# Report lines ---------------------------------------------------------------


def ranked_lines(result: DataFrame, name: str, value: str = "avg_aqi") -> DataFrame:
    """``key, value, rank`` of a ranked result (weekdays, months, counties)."""
    return result.select(F.col(name).alias("key"), double_text(value).alias("value"), "rank")


def weekly_lines(weekly_frame: DataFrame) -> DataFrame:
    """``key, value`` of weekly means: ``county-week-year`` and the mean."""
    return weekly_frame.select(
        key_of("county", "week", "year").alias("key"), double_text("avg_aqi").alias("value")
    )


def change_lines(changes: DataFrame) -> DataFrame:
    """``key, value`` of largest changes: county and the signed change."""
    return changes.select(F.col("county").alias("key"), double_text("change").alias("value"))


def anomaly_lines(flagged: DataFrame) -> DataFrame:
    """``key, value`` of anomalies: ``county-Mon-year`` and ``<year>avg=..||pastAvg=..||std_dev=..``."""
    value = F.concat(
        F.col("target_year").cast("string"),
        F.lit("avg="),
        double_text("target_avg"),
        F.lit("||pastAvg="),
        double_text("past_avg"),
        F.lit("||std_dev="),
        double_text("std_dev"),
    )
    return flagged.select(key_of("county", "month", "target_year").alias("key"), value.alias("value"))
