"""Rankings and top-k lists.

Orders are given as Spark sort columns; strings compare byte for byte (UTF-8
binary), so case, spaces, quotes and accents all matter.

* :func:`rank_all` numbers every row of a *small* result (at most a dozen
  calendar names) with a global window.
* :func:`first_k` sorts and keeps the first k: the plan is
  ``TakeOrderedAndProject``, a per-task top-k merged once, so it scales with the
  number of input rows and never sorts them globally.
* :func:`first_k_per_group` keeps k rows per group with ``row_number``; Spark
  plans a partial ``WindowGroupLimit`` before the shuffle, so only k rows per
  group and task cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_all(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``rank``, the 1-based position under ``order``; no two rows share a rank.

    Only for results with a handful of rows (weekdays, months): the window has
    no partition key and runs in one task.
    """
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def first_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` with ``rank`` 1..k (fewer if fewer rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def first_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with ``rank`` 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def by_mean_desc_name_desc(name: str) -> list[Column]:
    """Highest mean first; equal means by name, descending."""
    return [F.col("avg_aqi").desc(), F.col(name).desc()]


def by_mean_asc_name_desc(name: str) -> list[Column]:
    """Lowest mean first; equal means by name, descending."""
    return [F.col("avg_aqi").asc(), F.col(name).desc()]


def by_mean_desc_name_asc(name: str) -> list[Column]:
    """Highest mean first; equal means by name, ascending (the reverse of the above)."""
    return [F.col("avg_aqi").desc(), F.col(name).asc()]
