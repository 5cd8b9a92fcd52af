"""What each month and weekday itself adds to the AQI, by least squares.

A plain mean per month is distorted when dirty counties or bad years have more
readings in some months.  Here every reading is explained as the level of its
county and year plus an effect of its month plus one of its weekday.  Levels
drop out of the equations once each county-year is taken about its own mean, so
what remains is 19 equations, whose coefficients Spark sums up in one pass over
the daily sums.  Only those few numbers reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import MONTH_NAMES, WEEKDAY_NAMES, calendar_year

RESULT_SCHEMA = "part string, name string, n_readings bigint, effect double"

_TERMS = [("month", name) for name in MONTH_NAMES] + [("weekday", name) for name in WEEKDAY_NAMES]


def calendar_effects(daily: DataFrame) -> DataFrame:
    """``part, name, n_readings, effect`` per month and weekday with readings.

    ``daily`` holds ``county, date, n_readings, aqi_sum``.  Effects are in AQI
    points; if several sets fit equally well, it is the one with the smallest
    squares, so the effects of each part add up to 0.
    """
    cells = daily.groupBy(
        "county", calendar_year("date").alias("year"), F.month("date").alias("m"), F.dayofweek("date").alias("d")
    ).agg(F.sum("n_readings").alias("n"), F.sum("aqi_sum").alias("s"))
    terms = F.array(F.col("m") - 1, F.col("d") + 11)
    # Per county-year and term: its readings and their sum.
    shares = cells.select("county", "year", "n", "s", F.explode(terms).alias("term"))
    shares = shares.groupBy("county", "year", "term").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    levels = shares.groupBy("county", "year").agg(
        F.collect_list(F.struct("term", "n", "s")).alias("terms"), (F.sum("n") / 2).alias("n"), (F.sum("s") / 2).alias("s")
    )
    each = levels.select("terms", "n", (F.col("s") / F.col("n")).alias("mean"), F.explode("terms").alias("i"))
    pairs = each.select("i", "n", "mean", F.explode("terms").alias("j"))
    taken = pairs.groupBy(F.col("i.term").alias("i"), F.col("j.term").alias("j")).agg(
        F.sum(F.col("i.n") * F.col("j.n") / F.col("n")).alias("x")
    )
    about_mean = each.groupBy(F.col("i.term").alias("i")).agg(
        F.sum("i.n").alias("n"), F.sum(F.col("i.s") - F.col("i.n") * F.col("mean")).alias("y")
    )
    together = cells.groupBy("m", "d").agg(F.sum("n").alias("n"))

    matrix, right, count = np.zeros((19, 19)), np.zeros(19), np.zeros(19, np.int64)
    for row in together.collect():
        m, d = row.m - 1, row.d + 11
        matrix[m, d] = matrix[d, m] = row.n
    for row in about_mean.collect():
        matrix[row.i, row.i], right[row.i], count[row.i] = row.n, row.y, row.n
    for row in taken.collect():
        matrix[row.i, row.j] -= row.x
    effects = np.linalg.pinv(matrix, rcond=1e-11, hermitian=True) @ right
    rows = [(*term, int(n), float(e)) for term, n, e in zip(_TERMS, count, effects) if n]
    return daily.sparkSession.createDataFrame(rows, RESULT_SCHEMA)
