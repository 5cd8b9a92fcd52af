"""Reports on whole days: a county's daily AQI is the highest reading of the day.

A maximum ignores repeats, so re-delivered files change nothing here.  Readings
are reduced to one row per county and day before anything else; what follows
works on at most 366 rows per county and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import calendar_year, local_date

# Highest daily AQI of each category, best air first; days above the last are hazardous.
CATEGORY_LIMITS = {"good": 50, "moderate": 100, "sensitive": 150, "unhealthy": 200, "very_unhealthy": 300}


def pollution_episodes(daily: DataFrame, threshold: int = 100) -> DataFrame:
    """``county, first_day, last_day, days, peak_aqi, peak_day``: runs of consecutive days above ``threshold``.

    ``daily`` holds ``county, date, aqi``, one row per county and day.  Within
    a run, the date moves on as fast as the row number, so their difference
    names the run.  One exchange by county serves the window and the aggregate.
    """
    in_order = Window.partitionBy("county").orderBy("date")
    unhealthy = daily.where(F.col("aqi") > threshold)
    runs = unhealthy.withColumn("run", F.date_sub("date", F.row_number().over(in_order)))
    peak = F.struct(F.col("aqi"), -F.unix_date("date"))
    return runs.groupBy("county", "run").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.max("aqi").alias("peak_aqi"),
        F.max_by("date", peak).alias("peak_day"),
    ).drop("run")


def days_with_parameters(readings: DataFrame) -> DataFrame:
    """``county, date, aqi, parameters``: each day's AQI and the pollutants that reached it.

    ``readings`` holds ``county, aqi, epoch_ms, parameter``.  The first
    aggregate leaves one row per pollutant and day.
    """
    per_parameter = (
        readings.withColumn("date", local_date("epoch_ms"))
        .groupBy("county", "date", "parameter")
        .agg(F.max("aqi").alias("aqi"))
    )
    per_day = per_parameter.groupBy("county", "date").agg(
        F.max("aqi").alias("aqi"), F.collect_list(F.struct("aqi", "parameter")).alias("seen")
    )
    leading = F.filter("seen", lambda s: (s["aqi"] == F.col("aqi")) & s["parameter"].isNotNull())
    return per_day.select("county", "date", "aqi", F.transform(leading, lambda s: s["parameter"]).alias("parameters"))


def yearbook(days: DataFrame) -> DataFrame:
    """One row per county and year: days per AQI category, median, 90th percentile, maximum, main pollutant.

    ``days`` is :func:`days_with_parameters`.  The percentiles are values that
    occurred: the daily AQI at place ``ceil(days / 2)`` and
    ``ceil(9 * days / 10)`` in ascending order.  The main pollutant is the one
    that set the AQI on most days; on a tie the first in byte order.
    """
    # A day comes once per pollutant that set its AQI; only its first row brings the AQI itself.
    each = days.select("county", calendar_year("date").alias("year"), "aqi", F.posexplode_outer("parameters"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    per_parameter = each.groupBy("county", "year", F.col("col").alias("parameter")).agg(
        F.count(F.lit(1)).alias("times"), F.collect_list(F.when(first, F.col("aqi"))).alias("aqis")
    )
    named = F.col("parameter").isNotNull()
    yearly = per_parameter.groupBy("county", "year").agg(
        F.array_sort(F.flatten(F.collect_list("aqis"))).alias("aqis"),
        F.min_by("parameter", F.when(named, F.struct(-F.col("times"), F.col("parameter")))).alias("main_parameter"),
    )
    n = F.size("aqis").cast("bigint")

    def place(numerator: int, denominator: int):
        return F.element_at("aqis", F.call_function("div", n * numerator + (denominator - 1), F.lit(denominator)).cast("int"))

    def days_between(low: int | None, high: int | None):
        above = (lambda a: a > low) if low is not None else (lambda a: F.lit(True))
        upto = (lambda a: a <= high) if high is not None else (lambda a: F.lit(True))
        return F.size(F.filter("aqis", lambda a: above(a) & upto(a))).cast("bigint")

    lows = [None, *CATEGORY_LIMITS.values()]
    names = [*CATEGORY_LIMITS, "hazardous"]
    highs = [*CATEGORY_LIMITS.values(), None]
    return yearly.select(
        "county",
        "year",
        n.alias("days"),
        *[days_between(low, high).alias(name) for name, low, high in zip(names, lows, highs)],
        F.element_at("aqis", -1).alias("max_aqi"),
        place(1, 2).alias("median_aqi"),
        place(9, 10).alias("p90_aqi"),
        "main_parameter",
    )
