"""Weekly means and week-to-successor changes.

A county's weekly mean is keyed by ``(week, year)`` where ``week`` is the
Sunday-start week number of :func:`airshed.functions.calendar.week_number` and
``year`` the reading's own calendar year: late-December days that fall in the
next year's week 1 join January of their own year.

The successor of ``(year, week)`` is ``(year, week + 1)`` when the county has
it, else ``(year + 1, 1)`` when it has that, else there is none.  The fallback
fires at any gap, not only at year end, so a change can span months.

Plan: the weekly means are aggregated first (partial aggregation absorbs a hot
county), then one hash exchange by county feeds both windows and the final
``max_by``.  A county has at most 53 rows per year however many readings it
has, so a window partition stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.means import average, weekly_sums


def weekly_means(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``county, week, year, avg_aqi`` per county and week."""
    sums = weekly_sums(readings, tz)
    return sums.select("county", "week", "year", average().alias("avg_aqi"))


def weekly_changes(weekly: DataFrame) -> DataFrame:
    """``county, year, week, next_year, next_week, change`` for every week with a successor.

    ``weekly`` holds one ``avg_aqi`` per ``(county, week, year)``.  The
    adjacent week comes from ``lead`` over the county's weeks in order; the
    year-after fallback comes from a range frame over the next calendar year.
    """
    in_order = Window.partitionBy("county").orderBy("year", "week")
    next_calendar_year = Window.partitionBy("county").orderBy("year").rangeBetween(1, 1)
    lead_year = F.lead("year").over(in_order)
    lead_week = F.lead("week").over(in_order)
    lead_mean = F.lead("avg_aqi").over(in_order)
    first_week_next_year = F.max(F.when(F.col("week") == 1, F.col("avg_aqi"))).over(next_calendar_year)

    adjacent = (lead_year == F.col("year")) & (lead_week == F.col("week") + 1)
    staged = weekly.select(
        "county",
        "year",
        "week",
        "avg_aqi",
        F.when(adjacent, lead_mean).alias("adjacent_mean"),
        first_week_next_year.alias("fallback_mean"),
    )
    has_adjacent = F.col("adjacent_mean").isNotNull()
    return staged.where(has_adjacent | F.col("fallback_mean").isNotNull()).select(
        "county",
        "year",
        "week",
        F.when(has_adjacent, F.col("year")).otherwise(F.col("year") + 1).alias("next_year"),
        F.when(has_adjacent, F.col("week") + 1).otherwise(F.lit(1)).alias("next_week"),
        (F.coalesce(F.col("adjacent_mean"), F.col("fallback_mean")) - F.col("avg_aqi")).alias("change"),
    )


def largest_change(changes: DataFrame) -> DataFrame:
    """``county, change``: per county the change of largest magnitude, sign kept.

    Among equal magnitudes the earliest ``(year, week)`` wins.  Counties
    without any change give no row.  The aggregate keys on county, the same
    partitioning as the windows that produce ``changes``, so no new exchange.
    """
    pick = F.struct(F.abs(F.col("change")), -F.col("year"), -F.col("week"))
    return changes.groupBy("county").agg(F.max_by("change", pick).alias("change"))


def largest_weekly_change(weekly: DataFrame) -> DataFrame:
    """Per county the largest signed week-to-successor change of ``weekly`` means."""
    return largest_change(weekly_changes(weekly))


def compare_means(saved: DataFrame, recomputed: DataFrame) -> DataFrame:
    """``county, week, year, saved_avg, recomputed_avg, status`` for every week that either side has.

    Both sides hold one ``avg_aqi`` per ``(county, week, year)``.  ``status``
    is ``equal``, ``different``, ``only_saved`` or ``only_recomputed``; means
    are equal only as the same double.
    """
    key = ["county", "week", "year"]
    left = saved.select(*key, F.col("avg_aqi").alias("saved_avg"), F.lit(True).alias("was_saved"))
    right = recomputed.select(*key, F.col("avg_aqi").alias("recomputed_avg"), F.lit(True).alias("was_recomputed"))
    status = (
        F.when(F.col("was_recomputed").isNull(), F.lit("only_saved"))
        .when(F.col("was_saved").isNull(), F.lit("only_recomputed"))
        .when(F.col("saved_avg").eqNullSafe(F.col("recomputed_avg")), F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    return left.join(right, key, "full").select(*key, "saved_avg", "recomputed_avg", status.alias("status"))
