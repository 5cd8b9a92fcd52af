"""Monitoring sites beside the other sites of their county.

A site's day is compared with all readings of the county's other sites on that
day, taken together.  Their sums are the county's sums less the site's own, so
no two sites are ever joined: the work grows with site-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import local_date
from airshed.operators.means import average


def compared_days(readings: DataFrame) -> DataFrame:
    """``county, site_id, date, site_avg, others_avg`` for every day on which another site has readings too.

    ``readings`` holds ``county, aqi, epoch_ms, site_id``, all present.
    """
    per_site = (
        readings.withColumn("date", local_date("epoch_ms"))
        .groupBy("county", "date", "site_id")
        .agg(F.sum(F.col("aqi").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("n"))
    )
    county_day = Window.partitionBy("county", "date")
    beside = per_site.select(
        "*",
        (F.sum("s").over(county_day) - F.col("s")).alias("other_s"),
        (F.sum("n").over(county_day) - F.col("n")).alias("other_n"),
    )
    return beside.where(F.col("other_n") > 0).select(
        "county", "site_id", "date", average("s", "n").alias("site_avg"), average("other_s", "other_n").alias("others_avg")
    )


def site_deviation(days: DataFrame) -> DataFrame:
    """``county, site_id, days, higher_days, lower_days, site_avg, others_avg`` over a site's compared days."""
    return days.groupBy("county", "site_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("site_avg") > F.col("others_avg")).alias("higher_days"),
        F.count_if(F.col("site_avg") < F.col("others_avg")).alias("lower_days"),
        F.avg("site_avg").alias("site_avg"),
        F.avg("others_avg").alias("others_avg"),
    )


# Splits whose errors differ by less than this count as equally good.
SAME_ERROR = 1e-6


def site_shifts(days: DataFrame) -> DataFrame:
    """The day on which each site moved most against the others and stayed there.

    ``county, site_id, shift_day, days_before, days_after, diff_before,
    diff_after`` for every site with two compared days or more.  Splitting a
    site's differences in two lowers the sum of squared distances from the
    average by ``n1 * n2 / n`` times the squared step between both averages, so
    running sums find the best split in one pass.  Among equally good ones the
    earliest wins.
    """
    site = Window.partitionBy("county", "site_id")
    before = site.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    diffs = days.withColumn("d", F.col("site_avg") - F.col("others_avg"))
    # Distances from the site's own average keep the running sums small and precise.
    centred = diffs.withColumn("mean", F.avg("d").over(site)).withColumn("n", F.count(F.lit(1)).over(site))
    split = centred.select(
        "county",
        "site_id",
        "date",
        "mean",
        F.count(F.lit(1)).over(before).alias("n1"),
        F.sum(F.col("d") - F.col("mean")).over(before).alias("s1"),
        "n",
    ).where("n1 > 0")
    n1, n2, s1 = F.col("n1"), F.col("n") - F.col("n1"), F.col("s1")
    gained = split.withColumn("gain", s1 * s1 * F.col("n") / (n1 * n2))
    best = gained.withColumn("best", F.max("gain").over(site)).where(F.col("best") - F.col("gain") < SAME_ERROR)
    first = best.groupBy("county", "site_id").agg(F.min_by(F.struct("date", "n", "n1", "s1", "mean"), "date").alias("x"))
    rest = F.col("x.n") - F.col("x.n1")
    return first.select(
        "county",
        "site_id",
        F.col("x.date").alias("shift_day"),
        F.col("x.n1").alias("days_before"),
        rest.alias("days_after"),
        (F.col("x.mean") + F.col("x.s1") / F.col("x.n1")).alias("diff_before"),
        (F.col("x.mean") - F.col("x.s1") / rest).alias("diff_after"),
    )
