"""The typed readings archive.

The archive holds one row per reading with typed columns ``county``, ``aqi``,
``epoch_ms`` (milliseconds since 1970 UTC), ``parameter`` and ``site_id``; any
of them may be NULL.  Queries use the *readings* of the archive: rows whose
county, aqi and epoch_ms are all present, every repeat counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_COLUMNS = ("county", "aqi", "epoch_ms")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive table as stored (Parquet)."""
    return spark.read.parquet(path)


def archive_readings(archive: DataFrame, *more: str) -> DataFrame:
    """``county, aqi, epoch_ms`` of the rows where all three are non-NULL.

    ``more`` names further columns to keep, which may be NULL.  The NULL checks
    reach the Parquet scan as pushed filters, and only these columns are read.
    """
    present = F.col("county").isNotNull() & F.col("aqi").isNotNull() & F.col("epoch_ms").isNotNull()
    return archive.select(*READING_COLUMNS, *more).where(present)


def load_archive_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings of the archive stored at ``path``."""
    return archive_readings(read_archive(spark, path))
