"""How complete weekly means are when published some weeks after the week's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

US_PER_DAY = 86_400_000_000

# A mean that is off by more than this many AQI points counts as far off.
FAR_OFF = 5


def publication_delays(landings: DataFrame) -> DataFrame:
    """``delay, readings, missing, changed, far_off`` per delay in weeks that any reading has.

    ``landings`` holds ``county, week, year, landed_at, n_readings, aqi_sum``.
    A week ends with the Saturday that its number counts in its year.  For each
    delay: the readings landed by then, the weeks without any of them, and the
    weeks whose mean so far still differs, at all or by more than five points,
    from the final one.  Means are compared as fractions of whole numbers.
    """
    january = F.make_date("year", F.lit(1), F.lit(1))
    end = F.date_add(january, F.lit(8) - F.dayofweek(january) + 7 * (F.col("week") - 1))
    after = F.unix_micros("landed_at") - F.unix_date(end).cast("bigint") * US_PER_DAY
    weeks = F.call_function("div", after + (7 * US_PER_DAY - 1), F.lit(7 * US_PER_DAY))
    delay = F.when(after > 0, weeks).otherwise(0).alias("delay")
    steps = landings.groupBy("county", "week", "year", delay).agg(
        F.sum("n_readings").alias("n"), F.sum("aqi_sum").alias("s")
    )

    group = Window.partitionBy("county", "week", "year")
    in_order = group.orderBy("delay")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def exact(column):
        return column.cast("decimal(19,0)")

    n, s = exact(F.sum("n").over(so_far)), exact(F.sum("s").over(so_far))
    all_n, all_s = exact(F.sum("n").over(group)), exact(F.sum("s").over(group))
    off = F.abs(s * all_n - all_s * n)
    judged = steps.select(
        "*",
        F.row_number().over(in_order).alias("step"),
        (off > 0).cast("int").alias("changed"),
        (off > n * all_n * FAR_OFF).cast("int").alias("far_off"),
    )
    # What each step adds to the number of weeks in each state.
    moves = judged.select(
        "county", "week", "year", "delay", "n", (F.col("step") == 1).cast("int").alias("started"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(in_order), F.lit(0))).alias(c) for c in ("changed", "far_off")],
    )
    per_delay = moves.groupBy("delay").agg(*[F.sum(c).alias(c) for c in ("n", "started", "changed", "far_off")])
    # One row per week of delay is left, a few thousand at most, so one task can add them up.
    upto = Window.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.orderBy("delay").rowsBetween(1, Window.unboundedFollowing)
    return per_delay.select(
        "delay",
        F.sum("n").over(upto).alias("readings"),
        F.coalesce(F.sum("started").over(later), F.lit(0)).alias("missing"),
        F.sum("changed").over(upto).alias("changed"),
        F.sum("far_off").over(upto).alias("far_off"),
    )
