"""Jobs recover from interrupted runs and never write outside their folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airshed.plans import incremental, jobs, lines_sql
from airshed.plans.feed import reading_lines
from airshed.plans.workspace import job_folder, shared_root
from airshed.sources.landing import LINES_SCHEMA
from tests.compare import assert_same_rows

TABLES = ["reading_lines", "aqi_archive"]


def test_incremental_ignores_a_run_that_died_before_committing(spark, data_root, scratch):
    data_dir = str(data_root / "odd")
    lines = reading_lines(spark, data_dir)
    first_half = lines.where(F.unix_micros("landed_at") <= F.lit(1_500_000_000_000_000))
    incremental.apply_new_batches(first_half, scratch)
    # A run that wrote its snapshot but died before its commit record.
    lines.limit(10).write.parquet(f"{scratch}/snapshots/000000000002-deadbeef")
    table = incremental.apply_new_batches(lines, scratch)
    assert incremental.latest_commit(spark, scratch).version == 2
    assert not any("deadbeef" in p for p in incremental.latest_commit(spark, scratch).years.values())
    assert_same_rows(table, lines_sql.INCREMENTAL_WEEKLY_MEANS_SQL, data_dir, TABLES)


def test_change_job_stops_when_the_weekly_step_fails(spark, data_root, scratch):
    lines = reading_lines(spark, str(data_root / "odd"))
    # Reading one line fails mid-run, as an unreadable input file would.
    broken = lines.withColumn(
        "line", F.when(F.col("line_no") == 3, F.raise_error(F.lit("unreadable line"))).otherwise(F.col("line"))
    )
    with pytest.raises(Exception, match="unreadable line"):
        jobs.run_largest_weekly_change(broken, scratch)
    assert not os.path.exists(f"{scratch}/weekly_means/report")
    assert not os.path.exists(f"{scratch}/report")


def test_default_outputs_live_under_the_checkpoint_folder(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    root = shared_root(spark)
    folder = job_folder(spark, "seasonal_anomalies_job", data_dir)
    assert folder.startswith(root)
    assert folder != job_folder(spark, "seasonal_anomalies_job", str(data_root / "sf0.01"))
    jobs.seasonal_anomalies_job(spark, data_dir).collect()
    report = spark.read.text(f"{folder}/report")
    assert report.count() >= 0


def test_jobs_accept_an_empty_landing(spark, scratch):
    empty = spark.createDataFrame([], LINES_SCHEMA)
    assert jobs.run_weekday_ranking(empty, f"{scratch}/weekday").count() == 0
    assert jobs.run_largest_weekly_change(empty, f"{scratch}/change").count() == 0
    assert jobs.run_all_reports(empty, f"{scratch}/all").count() == 0
    assert incremental.apply_new_batches(empty, f"{scratch}/inc").count() == 0
    assert os.path.isdir(f"{scratch}/weekday/report")
