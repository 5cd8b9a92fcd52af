"""Seasonal anomalies: a county-month's target-year mean against its other years.

Everything derives from one mergeable table of exact sums per
``(county, year, month)``: reading count ``n``, sum ``S`` and sum of squares
``Q``.  For a target year T and excluded years E, per ``(county, month)``:

* target readings: year = T;
* baseline B: years neither T nor in E (later years included);
* N: every non-target reading, i.e. B plus the excluded years.

``past_avg = S_B / n_B`` and the spread is

    std_dev = sqrt( sum over N of (aqi - past_avg)^2 / n_B )
            = sqrt( (n_B^2 Q_N - 2 n_B S_B S_N + n_N S_B^2) / n_B^3 )

so excluded years add squared deviations but not to the divisor; without
excluded-year readings it is the population standard deviation of B.  The
numerator is evaluated exactly in ``decimal(38,0)`` and divided once, so there
is no cancellation error and a group whose baseline is constant has spread
exactly 0.  A mean over no readings is NULL, and NULL never passes the test.

Sums of squares stay in 64-bit integers for |aqi| <= 1024, where no realistic
group can overflow them, and fall back to decimals for larger values, so the
fast path covers nearly all rows while the result stays exact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import calendar_year, month_name_of
from airshed.operators.means import average, exact_square_sum, exact_square_total, is_sums, with_date

_EXACT = "decimal(38,0)"


def month_year_sums(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``county, year, month, n_readings, aqi_sum, aqi_sq_sum`` per county, year and month.

    ``aqi_sq_sum`` is ``decimal(38,0)`` and exact.  The table is additive: sums
    of disjoint batches add up to the sums of their union.  Accepts readings or
    daily sums (:func:`airshed.operators.means.daily_sums`).
    """
    dated = with_date(readings, tz)
    if is_sums(dated) and "aqi_sq_sum" in dated.columns:
        dated = dated.withColumn("sq_small", F.lit(None).cast("bigint")).withColumn("sq_large", F.col("aqi_sq_sum"))
    keyed = dated.select(
        "county",
        calendar_year("date").alias("year"),
        F.month("date").alias("m"),
        *(["n_readings", "aqi_sum", "sq_small", "sq_large"] if is_sums(dated) else ["aqi"]),
    )
    if is_sums(keyed):
        parts = [F.sum(c).alias(c) for c in ("n_readings", "aqi_sum", "sq_small", "sq_large")]
    else:
        parts = [
            F.count("aqi").alias("n_readings"),
            F.sum(F.col("aqi").cast("bigint")).alias("aqi_sum"),
            *exact_square_sum(F.col("aqi")),
        ]
    sums = keyed.groupBy("county", "year", "m").agg(*parts)
    return sums.select(
        "county",
        "year",
        month_name_of("m").alias("month"),
        "n_readings",
        "aqi_sum",
        exact_square_total(sums).alias("aqi_sq_sum"),
    )


def period_sums(sums: DataFrame, target_year: int, excluded_years: Iterable[int] = (2021,)) -> DataFrame:
    """Per ``(county, month)`` the counts and sums of the target, baseline and non-target readings."""
    excluded = [int(y) for y in excluded_years]
    year = F.col("year")
    in_target = year == F.lit(target_year)
    in_base = ~in_target
    if excluded:
        in_base = in_base & ~year.isin(excluded)
    not_target = ~in_target

    def total(cond: Column, col: str, name: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0).cast(sums.schema[col].dataType)).alias(name)

    return sums.groupBy("county", "month").agg(
        total(in_target, "n_readings", "n_target"),
        total(in_target, "aqi_sum", "s_target"),
        total(in_base, "n_readings", "n_base"),
        total(in_base, "aqi_sum", "s_base"),
        total(not_target, "n_readings", "n_other"),
        total(not_target, "aqi_sum", "s_other"),
        total(not_target, "aqi_sq_sum", "q_other"),
    )


def spread(n_base: Column, s_base: Column, n_other: Column, s_other: Column, q_other: Column) -> Column:
    """The baseline spread from exact sums (NULL when the baseline is empty)."""
    nb, sb, no, so = (c.cast(_EXACT) for c in (n_base, s_base, n_other, s_other))
    numerator = nb * nb * q_other.cast(_EXACT) - F.lit(2).cast(_EXACT) * nb * sb * so + no * sb * sb
    denominator = nb * nb * nb
    return F.sqrt(F.try_divide(numerator.cast("double"), denominator.cast("double")))


def period_means_from_sums(
    sums: DataFrame,
    target_year: int = 2020,
    excluded_years: Iterable[int] = (2021,),
) -> DataFrame:
    """``county, month, n_target, target_avg, n_base, past_avg`` from a month-year sums table."""
    p = period_sums(sums, target_year, excluded_years)
    return p.select(
        "county",
        "month",
        "n_target",
        average("s_target", "n_target").alias("target_avg"),
        "n_base",
        average("s_base", "n_base").alias("past_avg"),
    )


def baseline_spread_from_sums(
    sums: DataFrame,
    target_year: int = 2020,
    excluded_years: Iterable[int] = (2021,),
) -> DataFrame:
    """``county, month, target_year, target_avg, past_avg, std_dev`` for every county-month."""
    p = period_sums(sums, target_year, excluded_years)
    return p.select(
        "county",
        "month",
        F.lit(target_year).cast("int").alias("target_year"),
        average("s_target", "n_target").alias("target_avg"),
        average("s_base", "n_base").alias("past_avg"),
        spread(F.col("n_base"), F.col("s_base"), F.col("n_other"), F.col("s_other"), F.col("q_other")).alias("std_dev"),
    )


def beyond_spread(stats: DataFrame) -> DataFrame:
    """Rows whose target mean lies strictly more than ``std_dev`` from the baseline mean.

    Two-sided and strict; a zero spread flags any difference; a NULL mean or
    spread never passes.
    """
    departs = F.abs(F.col("target_avg") - F.col("past_avg")) > F.col("std_dev")
    return stats.where(F.coalesce(departs, F.lit(False)))


def period_means(
    readings: DataFrame,
    target_year: int = 2020,
    excluded_years: Iterable[int] = (2021,),
    tz: str = "UTC",
) -> DataFrame:
    """Target-year and baseline means per county and month name."""
    return period_means_from_sums(month_year_sums(readings, tz), target_year, excluded_years)


def baseline_spread(
    readings: DataFrame,
    target_year: int = 2020,
    excluded_years: Iterable[int] = (2021,),
    tz: str = "UTC",
) -> DataFrame:
    """Means and spread per county and month, before any anomaly filter."""
    return baseline_spread_from_sums(month_year_sums(readings, tz), target_year, excluded_years)


def seasonal_anomalies(
    readings: DataFrame,
    target_year: int = 2020,
    excluded_years: Iterable[int] = (2021,),
    tz: str = "UTC",
) -> DataFrame:
    """County-months whose target-year mean departs from the baseline by more than the spread."""
    return beyond_spread(baseline_spread(readings, target_year, excluded_years, tz))


def seasonal_anomalies_every_year(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """The anomaly test with each year in turn as the target and all other years as baseline.

    ``target_year, county, month, target_avg, past_avg, std_dev``.  One pass:
    per ``(county, month)`` the all-year totals come from a window over the
    month-year sums, and each year's baseline is the totals minus that year.
    No loop over years and no join.
    """
    sums = month_year_sums(readings, tz)
    whole = Window.partitionBy("county", "month")
    with_totals = sums.select(
        "county",
        "month",
        F.col("year").alias("target_year"),
        F.col("n_readings").alias("n_target"),
        F.col("aqi_sum").alias("s_target"),
        (F.sum("n_readings").over(whole) - F.col("n_readings")).alias("n_base"),
        (F.sum("aqi_sum").over(whole) - F.col("aqi_sum")).alias("s_base"),
        (F.sum("aqi_sq_sum").over(whole) - F.col("aqi_sq_sum")).alias("q_base"),
    )
    stats = with_totals.select(
        "target_year",
        "county",
        "month",
        average("s_target", "n_target").alias("target_avg"),
        average("s_base", "n_base").alias("past_avg"),
        spread(F.col("n_base"), F.col("s_base"), F.col("n_base"), F.col("s_base"), F.col("q_base")).alias("std_dev"),
    )
    return beyond_spread(stats)
