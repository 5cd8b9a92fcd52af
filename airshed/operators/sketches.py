"""Approximate coverage and distribution checks with mergeable sketches.

* Distinct counties per year use an HLL sketch (``hll_sketch_agg``).  Its
  coupon-list mode keeps small cardinalities exact, and with ``lg_k = 16`` the
  relative standard error of large counts is about 0.4%.  A sketch has fixed
  size, merges map-side, and can be stored and unioned later with
  ``hll_union_agg``.
* Per-county quantiles use ``percentile_approx`` (a Greenwald-Khanna summary)
  whose rank error is at most ``n / accuracy``; the answer is always a value
  present in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import calendar_year, local_date

DISTINCT_LG_K = 16
QUANTILE_ACCURACY = 1000


def county_sketches_per_year(readings: DataFrame, tz: str = "UTC", lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """``year, county_sketch``: an HLL sketch of the distinct county strings of each year.

    The sketch library skips empty strings, but an empty county is a county;
    a fixed one-character prefix keeps every value non-empty and distinct
    values distinct.
    """
    dated = readings.select(
        F.concat(F.lit("c"), F.col("county")).alias("county_key"),
        calendar_year(local_date("epoch_ms", tz)).alias("year"),
    )
    return dated.groupBy("year").agg(F.hll_sketch_agg("county_key", lg_k).alias("county_sketch"))


def approx_counties_per_year(readings: DataFrame, tz: str = "UTC", lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """``year, approx_counties``: estimated distinct counties reporting each year."""
    sketches = county_sketches_per_year(readings, tz, lg_k)
    return sketches.select("year", F.hll_sketch_estimate("county_sketch").alias("approx_counties"))


def approx_county_aqi_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``county, n_readings, p50, p90``: approximate median and 90th percentile of AQI per county."""
    per_county = readings.groupBy("county").agg(
        F.count("aqi").alias("n_readings"),
        F.percentile_approx("aqi", [0.5, 0.9], accuracy).alias("q"),
    )
    return per_county.select(
        "county",
        "n_readings",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )
