"""How fast a county's air gets better or worse over the years.

The trend is the median of the slopes between all pairs of a county's yearly
means.  A single odd year touches only its own pairs, so it barely moves the
median.  A county has one row per year here, however many readings it has, and
the pairs are made inside that row's array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def county_trends(yearly: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``county, years, slope, rising, falling`` of every county with two years or more.

    ``yearly`` holds ``county, year, n_readings, aqi_sum``.  ``slope`` is in
    AQI points per year and positive when the air gets worse.  Differences of
    means are taken from whole numbers, so equal means are exactly equal and a
    constant added to every reading changes nothing.
    """
    within = yearly.where(F.col("year").between(first_year, last_year))
    years = within.groupBy("county").agg(
        F.array_sort(F.collect_list(F.struct("year", "n_readings", "aqi_sum"))).alias("years")
    )

    def exact(number):
        return number.cast("decimal(19,0)")

    def slope(early, late):
        n1, n2 = exact(early["n_readings"]), exact(late["n_readings"])
        rise = exact(late["aqi_sum"]) * n1 - exact(early["aqi_sum"]) * n2
        return rise.cast("double") / (n1 * n2).cast("double") / (late["year"] - early["year"])

    pairs = F.flatten(
        F.transform(
            "years",
            lambda early: F.transform(
                F.filter("years", lambda late: late["year"] > early["year"]), lambda late: slope(early, late)
            ),
        )
    )
    sloped = years.where(F.size("years") > 1).select("county", "years", F.array_sort(pairs).alias("slopes"))
    n = F.size("slopes")
    low, high = F.floor((n + 1) / 2).cast("int"), F.floor(n / 2).cast("int") + 1
    return sloped.select(
        "county",
        F.size("years").alias("years"),
        ((F.element_at("slopes", low) + F.element_at("slopes", high)) / 2).alias("slope"),
        F.size(F.filter("slopes", lambda s: s > 0)).cast("bigint").alias("rising"),
        F.size(F.filter("slopes", lambda s: s < 0)).cast("bigint").alias("falling"),
    )
