"""Groups of counties whose AQI takes a similar course over the year.

A county's profile is how far each of its monthly means lies from their
average.  Counties are grouped by k-means: every county belongs to the group
with the nearest centre, and a centre is the average profile of its group.
Spark places the counties and averages the groups; only the k centres of twelve
numbers pass through the driver between rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = range(1, 13)

# Centres that move less than this between two rounds have settled.
SETTLED = 1e-8


def monthly_profiles(months: DataFrame) -> DataFrame:
    """``county, profile`` from ``county, m, avg_aqi``; a month without readings is 0."""
    pivoted = months.groupBy("county").agg(
        F.avg("avg_aqi").alias("level"), *[F.max(F.when(F.col("m") == m, F.col("avg_aqi"))).alias(f"m{m}") for m in MONTHS]
    )
    return pivoted.select(
        "county", F.array(*[F.coalesce(F.col(f"m{m}") - F.col("level"), F.lit(0.0)) for m in MONTHS]).alias("profile")
    )


def _distance(profile: Column, centre: Column) -> Column:
    squares = F.zip_with(profile, centre, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _placed(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """``profiles`` with the number of the nearest centre and the distance to it."""
    all_centres = F.array(*[F.array(*map(F.lit, centre)) for centre in centres])
    options = F.transform(
        all_centres, lambda c, i: F.struct(_distance(F.col("profile"), c).alias("distance"), (i + 1).alias("group_no"))
    )
    return profiles.withColumn("near", F.array_min(options)).select("county", "profile", "near.*")


def _farthest(placed: DataFrame) -> tuple[list[float], float]:
    row = placed.orderBy(F.desc("distance"), "county").first()
    return list(row.profile), row.distance


def group_profiles(profiles: DataFrame, k: int = 8) -> DataFrame:
    """``county, group_no, distance``: each county's group, from 1, and how far it is from the group's centre.

    ``profiles`` is a stored :func:`monthly_profiles`.  Groups start from the
    profiles that lie farthest apart, so there are ``k`` of them unless fewer
    profiles differ, and none is empty.
    """
    first = profiles.orderBy("county").first()
    if first is None:
        return profiles.select("county", F.lit(None).cast("int").alias("group_no"), F.lit(None).cast("double").alias("distance"))
    centres = [list(first.profile)]
    while len(centres) < k:
        profile, distance = _farthest(_placed(profiles, centres))
        if distance == 0:
            break
        centres.append(profile)
    while True:
        placed = _placed(profiles, centres)
        means = placed.groupBy("group_no").agg(F.array(*[F.avg(F.col("profile")[m - 1]) for m in MONTHS]).alias("centre"))
        found = {row.group_no: list(row.centre) for row in means.collect()}
        moved = [found.get(i) or _farthest(placed)[0] for i in range(1, len(centres) + 1)]
        if max(map(math.dist, centres, moved)) < SETTLED and len(found) == len(centres):
            return placed.select("county", "group_no", "distance")
        centres = moved
