"""Next-week AQI forecast per county from its weekly pattern.

The model is learned per county from its weekly means, entirely with
aggregates and windows:

1. **Seasonal profile.**  The mean of the county's weekly means for each week
   number across years, shrunk toward the county's overall mean by
   ``shrinkage`` pseudo-weeks, so a week seen once does not dominate.
2. **Persistence.**  Residuals from the profile are correlated from one week
   to the next.  ``phi`` is the least-squares slope of a residual on the
   previous week's residual (``sum r_t r_t+1 / sum r_t^2``), clipped to [0, 1].
3. **Forecast.**  For the week after the county's last observed week:
   ``profile[next week] + phi * last residual``.

The week after ``(year, week)`` is ``(year, week + 1)`` while the Saturday
ending it is still in ``year``, else ``(year + 1, 1)``.  Every step is an
aggregate keyed by county (or county and week), so the work grows with the
number of weekly means, and no county's history passes through one task
beyond its own few hundred weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SHRINKAGE = 2.0


def _profile(weekly: DataFrame, shrinkage: float) -> tuple[DataFrame, DataFrame]:
    county = weekly.groupBy("county").agg(
        F.avg("avg_aqi").alias("county_mean"), F.count(F.lit(1)).alias("n_weeks")
    )
    per_week = weekly.groupBy("county", "week").agg(
        F.sum("avg_aqi").alias("week_sum"), F.count(F.lit(1)).alias("week_n")
    )
    profile = per_week.join(county, "county").select(
        "county",
        "week",
        (
            (F.col("week_sum") + F.lit(shrinkage) * F.col("county_mean"))
            / (F.col("week_n") + F.lit(shrinkage))
        ).alias("seasonal"),
    )
    return profile, county


def _next_week(year: F.Column, week: F.Column) -> tuple[F.Column, F.Column]:
    jan1 = F.make_date(year, F.lit(1), F.lit(1))
    first_saturday = F.date_add(jan1, F.lit(7) - F.dayofweek(jan1))
    next_saturday = F.date_add(first_saturday, week * F.lit(7))
    same_year = F.year(next_saturday) == year
    return (
        F.when(same_year, year).otherwise(year + F.lit(1)).cast("int"),
        F.when(same_year, week + F.lit(1)).otherwise(F.lit(1)).cast("int"),
    )


def fit(weekly: DataFrame, shrinkage: float = DEFAULT_SHRINKAGE) -> tuple[DataFrame, DataFrame]:
    """Learn the model: returns ``(profile, params)``.

    ``profile``: ``county, week, seasonal``.  ``params``: ``county,
    county_mean, n_weeks, phi, last_year, last_week, last_residual``.
    """
    profile, county = _profile(weekly, shrinkage)
    resid = weekly.join(profile, ["county", "week"]).select(
        "county", "year", "week", (F.col("avg_aqi") - F.col("seasonal")).alias("r")
    )
    in_order = Window.partitionBy("county").orderBy("year", "week")
    ny, nw = _next_week(F.col("year"), F.col("week"))
    paired = resid.select(
        "county",
        "year",
        "week",
        "r",
        F.lead("r").over(in_order).alias("r_next"),
        ((F.lead("year").over(in_order) == ny) & (F.lead("week").over(in_order) == nw)).alias("adjacent"),
    )
    adjacent = F.coalesce(F.col("adjacent"), F.lit(False))
    params = paired.groupBy("county").agg(
        F.sum(F.when(adjacent, F.col("r") * F.col("r_next"))).alias("sxy"),
        F.sum(F.when(adjacent, F.col("r") * F.col("r"))).alias("sxx"),
        F.max_by(F.struct("year", "week", "r"), F.struct("year", "week")).alias("last"),
    )
    phi = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(F.try_divide("sxy", "sxx"), F.lit(0.0))))
    params = params.join(county, "county").select(
        "county",
        "county_mean",
        "n_weeks",
        phi.alias("phi"),
        F.col("last.year").alias("last_year"),
        F.col("last.week").alias("last_week"),
        F.col("last.r").alias("last_residual"),
    )
    return profile, params


def forecast_next_week(weekly: DataFrame, shrinkage: float = DEFAULT_SHRINKAGE) -> DataFrame:
    """``county, year, week, forecast_aqi, phi, n_weeks``: the forecast for the week after the last."""
    profile, params = fit(weekly, shrinkage)
    ny, nw = _next_week(F.col("last_year"), F.col("last_week"))
    targets = params.select("*", ny.alias("year"), nw.alias("week"))
    joined = targets.join(profile, ["county", "week"], "left")
    return joined.select(
        "county",
        "year",
        "week",
        (F.coalesce(F.col("seasonal"), F.col("county_mean")) + F.col("phi") * F.col("last_residual")).alias(
            "forecast_aqi"
        ),
        "phi",
        "n_weeks",
    )


def holdout_errors(weekly: DataFrame, shrinkage: float = DEFAULT_SHRINKAGE) -> DataFrame:
    """Backtest: hold out each county's last week, forecast it from the rest.

    Returns ``county, actual, forecast_aqi, naive`` where ``naive`` repeats the
    last training week; counties whose held-out week is not the week right
    after their training history are skipped.
    """
    last = Window.partitionBy("county").orderBy(F.col("year").desc(), F.col("week").desc())
    ranked = weekly.withColumn("pos", F.row_number().over(last))
    held = ranked.where(F.col("pos") == 1).select("county", "year", "week", F.col("avg_aqi").alias("actual"))
    train = ranked.where(F.col("pos") > 1).drop("pos")
    naive = ranked.where(F.col("pos") == 2).select("county", F.col("avg_aqi").alias("naive"))
    predicted = forecast_next_week(train, shrinkage)
    return held.join(predicted, ["county", "year", "week"]).join(naive, "county").select(
        "county", "actual", "forecast_aqi", "naive"
    )
