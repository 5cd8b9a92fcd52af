"""Reading the corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.plans.workspace import run_id, shared_root

# Small rows, such as pairs of ids, that one task writes in well under a second.
ROWS_PER_TASK = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """Write a result under the shared checkpoint folder and read it back.

    This cuts the lineage: later steps re-read the files when an executor is
    lost, and never recompute what was written. Given about how many small
    ``rows`` there are, few of them are written by few tasks, not as one tiny
    file for each shuffle partition.
    """
    spark = df.sparkSession
    if rows is not None:
        df = df.coalesce(1 + rows // ROWS_PER_TASK)
    path = f"{shared_root(spark)}/airshed/corpus/{name}/{run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int, limit: int) -> DataFrame:
    """Hint a broadcast only for a counted table of at most ``limit`` rows."""
    return F.broadcast(df) if rows <= limit else df
