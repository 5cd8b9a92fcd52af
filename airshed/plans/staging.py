"""Validate landed lines once and store what later steps need.

Reports need no single readings.  :func:`store_daily_sums` validates and
aggregates the lines in one pass and stores exact sums per county and day, so
what a report job writes grows with counties and days, not with readings.
:func:`store_file_counts` does the same per landed file.  :func:`stage_lines`
stores every typed reading, for the readings table itself.

Other jobs store other aggregates in the same way.

All of them keep malformed lines untouched in the same table, as rows of kind
``quarantine`` with file, line number and landing time.  The written table
cuts the lineage back to the raw files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import calendar_year, in_common_years, local_date, local_time, week_number
from airshed.operators.means import sum_columns
from airshed.sources.landing import validate_lines

STAGED_SCHEMA = (
    "county string, aqi int, epoch_ms bigint, ts timestamp_ntz, source_file string, "
    "line_no bigint, landed_at timestamp, line string, kind string"
)

READING_COLUMNS = ("county", "aqi", "epoch_ms", "ts", "source_file", "line_no", "landed_at")
QUARANTINE_COLUMNS = ("source_file", "line_no", "landed_at", "line")


@dataclass(frozen=True)
class Staged:
    """Handles on a staged table."""

    spark: SparkSession
    path: str

    def _table(self) -> DataFrame:
        return self.spark.read.schema(STAGED_SCHEMA).parquet(self.path)

    def readings(self) -> DataFrame:
        """Typed readings: ``county, aqi, epoch_ms, ts, source_file, line_no, landed_at``."""
        return self._table().where(F.col("kind") == "reading").select(*READING_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Malformed lines: ``source_file, line_no, landed_at, line``."""
        return self._table().where(F.col("kind") == "quarantine").select(*QUARANTINE_COLUMNS)


def stage_lines(lines: DataFrame, path: str, tz: str = "UTC", mode: str = "overwrite") -> Staged:
    """Validate ``lines`` and write readings and quarantine to ``path`` in one pass.

    With the default mode a rerun replaces the staged table, so the same lines
    are never stored twice.
    """
    v = validate_lines(lines)
    ok = F.col("accepted")
    staged = v.select(
        "county",
        "aqi",
        "epoch_ms",
        local_time("epoch_ms", tz).alias("ts"),
        "source_file",
        "line_no",
        "landed_at",
        F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, F.lit("reading")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    staged.write.mode(mode).partitionBy("kind").parquet(path)
    return Staged(lines.sparkSession, path)


def _store_aggregate(validated: DataFrame, keys: list[Column], sums: list[Column], path: str) -> DataFrame:
    """Aggregate accepted lines by ``keys`` and keep each malformed line as a row; returns the stored table."""
    kind = F.when(F.col("accepted"), F.lit("reading")).otherwise(F.lit("quarantine")).alias("kind")
    counted = validated.groupBy(kind, *keys).agg(F.count(F.lit(1)).alias("n_lines"), *sums)
    # A malformed line that landed several times is kept as often.
    malformed = F.col("kind") == "quarantine"
    times = F.when(malformed, F.col("n_lines")).otherwise(1).cast("int")
    rows = counted.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))).drop("_copy")
    rows = rows.withColumn("n_lines", F.when(malformed, F.lit(1)).otherwise(F.col("n_lines")).cast("bigint"))
    rows.write.mode("overwrite").parquet(path)
    return validated.sparkSession.read.schema(rows.schema).parquet(path)


def _if_malformed(*names: str) -> list[Column]:
    return [F.when(~F.col("accepted"), F.col(name)).alias(name) for name in names]


def store_daily_sums(lines: DataFrame, path: str, tz: str = "UTC") -> DataFrame:
    """Validate ``lines`` and replace ``path`` with daily sums and quarantine; returns the daily sums.

    ``county, date, n_readings, aqi_sum, sq_small, sq_large`` as
    :func:`airshed.operators.means.daily_sums` gives them.
    """
    dated = validate_lines(lines).withColumn("date", F.when(F.col("accepted"), local_date("epoch_ms", tz)))
    keys = [F.col("county"), F.col("date"), *_if_malformed(*QUARANTINE_COLUMNS)]
    stored = _store_aggregate(dated, keys, sum_columns(), path)
    return stored.where(F.col("kind") == "reading").drop("kind", "n_lines", *QUARANTINE_COLUMNS)


def store_file_counts(lines: DataFrame, path: str) -> DataFrame:
    """Validate ``lines`` and replace ``path`` with line counts per file and quarantine.

    Returns ``source_file, landed_at, accepted, n_lines``; a file may have several rows.
    """
    keys = [F.col("source_file"), F.col("landed_at"), *_if_malformed("line_no", "line")]
    stored = _store_aggregate(validate_lines(lines), keys, [], path)
    return stored.select("source_file", "landed_at", (F.col("kind") == "reading").alias("accepted"), "n_lines")


def store_daily_maxima(lines: DataFrame, path: str) -> DataFrame:
    """Validate ``lines`` and replace ``path`` with each county's daily AQI and quarantine.

    Returns ``county, date, aqi``, the highest reading of each UTC day in the
    years 1 to 9999.
    """
    validated = validate_lines(lines)
    dated = validated.where(~F.col("accepted") | in_common_years("epoch_ms")).withColumn(
        "date", F.when(F.col("accepted"), local_date("epoch_ms"))
    )
    keys = [F.col("county"), F.col("date"), *_if_malformed(*QUARANTINE_COLUMNS)]
    stored = _store_aggregate(dated, keys, [F.max("aqi").alias("aqi")], path)
    return stored.where(F.col("kind") == "reading").select("county", "date", "aqi")


def store_weekly_landings(lines: DataFrame, path: str) -> DataFrame:
    """Validate ``lines`` and replace ``path`` with what each landing brought to each week, and quarantine.

    Returns ``county, week, year, landed_at, n_readings, aqi_sum``.
    """
    ok = F.col("accepted")
    date = F.when(ok, local_date("epoch_ms"))
    keyed = validate_lines(lines).select(
        "*", week_number(date).alias("week"), calendar_year(date).alias("year"), F.when(ok, F.col("landed_at")).alias("landed")
    )
    keys = [F.col("county"), F.col("week"), F.col("year"), F.col("landed"), *_if_malformed(*QUARANTINE_COLUMNS)]
    sums = [F.count("aqi").alias("n_readings"), F.sum(F.col("aqi").cast("bigint")).alias("aqi_sum")]
    stored = _store_aggregate(keyed, keys, sums, path).where(F.col("kind") == "reading")
    return stored.select("county", "week", "year", F.col("landed").alias("landed_at"), "n_readings", "aqi_sum")


def quarantined(spark: SparkSession, path: str, kind: str = "kind") -> DataFrame:
    """Malformed lines kept in the table stored at ``path``: ``source_file, line_no, landed_at, line``.

    ``kind`` names the column that tells them from the table's other rows.
    """
    return spark.read.parquet(path).where(F.col(kind) == "quarantine").select(*QUARANTINE_COLUMNS)
