"""Mean AQI per key, with exact integer sums.

Every mean in the project is ``sum of aqi / number of readings``, each reading
weighted equally and repeats counted: never a mean of daily or county means.
Sums are 64-bit integers and the mean is one double division, which equals the
exact quotient correctly rounded once the sum is below 2^53.

Calendar keys are grouped as small integers (``dayofweek``, ``month``) and
turned into names only after aggregation, so the hash aggregate works on
integers and the name lookup runs once per group instead of once per reading.
Partial aggregation before the shuffle keeps a hot county (a third of all rows)
down to one row per key per task.

Every function accepts either readings (``county, aqi, epoch_ms``) or
pre-aggregated sums (``county, date, n_readings, aqi_sum``, e.g. from
:func:`daily_sums`): sums are additive, so means from sums equal means from
the readings exactly.  Several reports over the same readings then share one
pass over them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.functions.calendar import (
    calendar_year,
    is_utc,
    local_date,
    local_time,
    month_name_of,
    week_number,
    weekday_name_of,
)


SUM_COLUMNS = ("n_readings", "aqi_sum")

_EXACT = "decimal(38,0)"
_SMALL_AQI = 1024


def exact_square_sum(value: Column) -> list[Column]:
    """Two partial sums, ``sq_small`` and ``sq_large``, whose total is the exact sum of squares.

    Squares stay in 64-bit integers for |aqi| <= 1024, where no realistic
    group can overflow them, and use decimals above that.
    """
    v = value.cast("bigint")
    small = F.abs(v) <= _SMALL_AQI
    return [
        F.sum(F.when(small, v * v)).alias("sq_small"),
        F.sum(F.when(~small, v.cast(_EXACT) * v.cast(_EXACT))).alias("sq_large"),
    ]


def sum_columns() -> list[Column]:
    """Aggregates over readings from which every mean and spread follows exactly."""
    return [
        F.count("aqi").alias("n_readings"),
        F.sum(F.col("aqi").cast("bigint")).alias("aqi_sum"),
        *exact_square_sum(F.col("aqi")),
    ]


def as_sums(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Single readings in the shape of sums, ``county, date, n_readings, aqi_sum``, to union with sums."""
    return with_date(readings, tz).select(
        "county",
        "date",
        F.when(F.col("aqi").isNotNull(), F.lit(1)).otherwise(0).cast("bigint").alias("n_readings"),
        F.col("aqi").cast("bigint").alias("aqi_sum"),
    )


def is_sums(df: DataFrame) -> bool:
    """True when ``df`` holds pre-aggregated sums rather than single readings."""
    return all(c in df.columns for c in SUM_COLUMNS)


def value_columns(df: DataFrame) -> list[str]:
    """The columns a mean needs: ``aqi``, or the partial sums of a sums frame."""
    if is_sums(df):
        return [c for c in df.columns if c in SUM_COLUMNS or c.startswith("sq_") or c == "aqi_sq_sum"]
    return ["aqi"]


def mean_columns(df: DataFrame | None = None) -> list[Column]:
    """Aggregate columns ``n_readings``, ``aqi_sum`` (exact, 64-bit) over readings or sums."""
    if df is not None and is_sums(df):
        return [F.sum("n_readings").alias("n_readings"), F.sum("aqi_sum").alias("aqi_sum")]
    return [
        F.count(F.col("aqi")).alias("n_readings"),
        F.sum(F.col("aqi").cast("bigint")).alias("aqi_sum"),
    ]


def average(total: Column | str = "aqi_sum", count: Column | str = "n_readings") -> Column:
    """``total / count`` as a double; NULL, not an error or NaN, when the count is 0."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.try_divide(t.cast("double"), n.cast("double"))


def mean_by(readings: DataFrame, *keys: Column | str) -> DataFrame:
    """``keys..., n_readings, aqi_sum, avg_aqi`` per distinct key."""
    return readings.groupBy(*keys).agg(*mean_columns(readings)).withColumn("avg_aqi", average())


def with_date(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Readings with their local calendar ``date`` in ``tz`` (sums keep the date they carry)."""
    if "date" in readings.columns:
        return readings
    return readings.withColumn("date", local_date("epoch_ms", tz))


def exact_square_total(sums: DataFrame) -> Column:
    """The exact ``decimal(38,0)`` sum of squares carried by a sums frame."""
    if "aqi_sq_sum" in sums.columns:
        return F.col("aqi_sq_sum").cast(_EXACT)
    return (
        F.coalesce(F.col("sq_small"), F.lit(0)).cast(_EXACT)
        + F.coalesce(F.col("sq_large"), F.lit(0).cast(_EXACT))
    ).cast(_EXACT)


def daily_sums(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``county, date, n_readings, aqi_sum, sq_small, sq_large`` per county and local day.

    The exact square sums come in two parts (see :func:`exact_square_sum`).  Every report of
    this package can be computed from this table instead of the readings.
    """
    return with_date(readings, tz).groupBy("county", "date").agg(*sum_columns())


def weekday_means(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``weekday, n_readings, aqi_sum, avg_aqi`` over all counties and years."""
    dated = with_date(readings, tz)
    means = mean_by(dated.select(F.dayofweek("date").alias("dow"), *value_columns(dated)), "dow")
    return means.select(weekday_name_of("dow").alias("weekday"), "n_readings", "aqi_sum", "avg_aqi")


def month_means(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``month, n_readings, aqi_sum, avg_aqi`` with the same month of all years pooled."""
    dated = with_date(readings, tz)
    means = mean_by(dated.select(F.month("date").alias("m"), *value_columns(dated)), "m")
    return means.select(month_name_of("m").alias("month"), "n_readings", "aqi_sum", "avg_aqi")


def weekday_means_by_year(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``year, weekday, n_readings, aqi_sum, avg_aqi`` per calendar year and weekday."""
    dated = with_date(readings, tz)
    means = mean_by(
        dated.select(calendar_year("date").alias("year"), F.dayofweek("date").alias("dow"), *value_columns(dated)),
        "year",
        "dow",
    )
    return means.select("year", weekday_name_of("dow").alias("weekday"), "n_readings", "aqi_sum", "avg_aqi")


def county_means(readings: DataFrame) -> DataFrame:
    """``county, n_readings, avg_aqi`` over all years."""
    return mean_by(readings, "county").select("county", "n_readings", "avg_aqi")


def county_year_means(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``county, year, n_readings, avg_aqi`` per county and calendar year."""
    dated = with_date(readings, tz)
    keyed = dated.select("county", calendar_year("date").alias("year"), *value_columns(dated))
    return mean_by(keyed, "county", "year").select("county", "year", "n_readings", "avg_aqi")


def county_weekday_profile(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``county, weekday, n_readings, avg_aqi``: each county's weekly pattern."""
    dated = with_date(readings, tz)
    means = mean_by(dated.select("county", F.dayofweek("date").alias("dow"), *value_columns(dated)), "county", "dow")
    return means.select("county", weekday_name_of("dow").alias("weekday"), "n_readings", "avg_aqi")


def county_month_profile(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``county, month, n_readings, avg_aqi``: each county's seasonal profile, years pooled."""
    dated = with_date(readings, tz)
    means = mean_by(dated.select("county", F.month("date").alias("m"), *value_columns(dated)), "county", "m")
    return means.select("county", month_name_of("m").alias("month"), "n_readings", "avg_aqi")


def readings_in_year(readings: DataFrame, year: int, tz: str = "UTC") -> DataFrame:
    """Readings of one calendar year.

    In UTC the year is an epoch-millisecond range, so the predicate reaches the
    Parquet scan as a pushed filter; other zones compare the local year, and
    sums compare the year of the date they carry.
    """
    if "date" in readings.columns:
        return readings.where(F.year("date") == year)
    if is_utc(tz):
        start = _utc_year_start_ms(year)
        end = _utc_year_start_ms(year + 1)
        return readings.where((F.col("epoch_ms") >= start) & (F.col("epoch_ms") < end))
    return readings.where(F.year(local_time("epoch_ms", tz)) == year)


def _utc_year_start_ms(year: int) -> int:
    start = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    return int(start.timestamp()) * 1000


def weekly_sums(readings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``county, week, year, n_readings, aqi_sum`` per county and Sunday-start week."""
    dated = with_date(readings, tz)
    keyed = dated.select(
        "county", week_number("date").alias("week"), calendar_year("date").alias("year"), *value_columns(dated)
    )
    return keyed.groupBy("county", "week", "year").agg(*mean_columns(keyed))
