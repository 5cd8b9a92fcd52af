"""One readings history from two sources, and the history of the weekly means themselves.

The archive and the feed overlap: many readings stand in both.  Merging them is
a multiset union, in which a reading stands as often as in the source that has
more of it.  Each source is counted first, so a reading that is repeated a
million times is one row in the shuffle.

Weekly means change as late files land.  :func:`weekly_mean_versions` turns the
sums of every landing into versions with the time span in which each held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.means import average

READING = ("county", "aqi", "epoch_ms")

# Copies of one reading are written in blocks of this many, so that a task never holds more at once.
COPIES_PER_BLOCK = 10_000


def count_per_source(archive: DataFrame, feed: DataFrame, *kept: str) -> DataFrame:
    """``county, aqi, epoch_ms, <kept>, in_archive, in_feed`` per distinct reading.

    ``kept`` names columns of ``feed`` that also tell its rows apart; archive
    rows have NULL there.  Both sources meet in one aggregate, so each reading
    is shuffled once.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    from_feed = feed.select(*READING, *kept, none.alias("a"), one.alias("f"))
    from_archive = archive.select(*READING, one.alias("a"), none.alias("f"))
    both = from_feed.unionByName(from_archive, allowMissingColumns=True)
    return both.groupBy(*READING, *kept).agg(F.sum("a").alias("in_archive"), F.sum("f").alias("in_feed"))


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Every row of ``df`` as often as ``times`` says, at any number of copies."""
    size = F.lit(COPIES_PER_BLOCK).cast("bigint")
    starts = F.when(times > 0, F.sequence(F.lit(0).cast("bigint"), times - 1, size))
    blocks = df.withColumn("_times", times).withColumn("_start", F.explode(starts))
    copies = F.array_repeat(F.lit(0), F.least(F.col("_times") - F.col("_start"), size).cast("int"))
    return blocks.withColumn("_copy", F.explode(copies)).select(*df.columns)


def merged_readings(counted: DataFrame) -> DataFrame:
    """The merged history, each reading with the ``part`` it belongs to.

    ``part`` is ``in_both`` for the copies that both sources have, else
    ``archive_only`` or ``feed_only``.  A reading found a times in the archive
    and f times in the feed gives max(a, f) rows.
    """
    a, f = F.col("in_archive"), F.col("in_feed")
    shared = F.least(a, f)
    parts = F.array(
        F.struct(F.lit("in_both").alias("part"), shared.alias("copies")),
        F.struct(F.lit("archive_only").alias("part"), (a - shared).alias("copies")),
        F.struct(F.lit("feed_only").alias("part"), (f - shared).alias("copies")),
    )
    found = counted.withColumn("_in", F.explode(F.filter(parts, lambda p: p["copies"] > 0)))
    rest = [c for c in counted.columns if c not in ("in_archive", "in_feed")]
    return repeat_rows(found.select(*rest, "_in.part", "_in.copies"), F.col("copies")).drop("copies")


def weekly_mean_versions(landings: DataFrame) -> DataFrame:
    """``county, week, year, valid_from, valid_to, n_readings, avg_aqi``: every version of each weekly mean.

    ``landings`` holds ``county, week, year, landed_at, n_readings, aqi_sum``,
    one row per week and landing.  A version holds from its landing to the
    next one that brings the week a reading; the last has no ``valid_to``.
    """
    in_order = Window.partitionBy("county", "week", "year").orderBy("landed_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_readings = F.sum("n_readings").over(so_far)
    return landings.select(
        "county",
        "week",
        "year",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
        n_readings.alias("n_readings"),
        average(F.sum("aqi_sum").over(so_far), n_readings).alias("avg_aqi"),
    )


def means_as_of(versions: DataFrame, instant: Column) -> DataFrame:
    """``county, week, year, avg_aqi`` as a report published at ``instant`` had them."""
    held = (F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))
    return versions.where(held).select("county", "week", "year", "avg_aqi")
