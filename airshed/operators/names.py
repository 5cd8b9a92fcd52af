"""One name per county, whatever its spelling.

Spellings that differ only in quotes, spaces or tabs at their ends, or in upper
and lower case, mean the same county.  The most used one becomes its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Changed spellings that may be broadcast; beyond that they are joined by key.
BROADCAST_SPELLINGS = 100_000


def county_names(counts: DataFrame) -> DataFrame:
    """``spelling, county, n_readings``: every spelling and the one name of its county.

    ``counts`` holds ``spelling, n_readings``.  On a tie the first name in byte
    order wins.
    """
    same = Window.partitionBy(F.lower(F.btrim("spelling", F.lit('" \t'))))
    most_used = F.struct(-F.col("n_readings"), F.col("spelling"))
    return counts.select("spelling", F.min_by("spelling", most_used).over(same).alias("county"), "n_readings")


def with_county_names(readings: DataFrame, names: DataFrame) -> DataFrame:
    """``readings`` with every county under its one name.

    ``names`` is a stored :func:`county_names`.  Only spellings that change are
    looked up, so a county with many readings under its own name meets no row.
    """
    changed = names.where("spelling != county").select("spelling", F.col("county").alias("named"))
    if changed.limit(BROADCAST_SPELLINGS + 1).count() <= BROADCAST_SPELLINGS:
        changed = F.broadcast(changed)
    found = readings.join(changed, F.col("county") == F.col("spelling"), "left")
    return found.withColumn("county", F.coalesce("named", "county")).drop("named", "spelling")
