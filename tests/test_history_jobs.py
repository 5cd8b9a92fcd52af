"""Merged history, versions and audit of weekly means, and repeats in a stream: hand-computed cases and SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from airshed.operators import history
from airshed.plans import history as plans
from airshed.plans import history_sql, lines_sql, staging
from airshed.sources.landing import LINES_SCHEMA
from airshed.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows

TABLES = ["aqi_archive", "reading_lines", "weekly_lines"]
DAY = 86_400_000
JAN_1_2020 = 1_577_836_800_000


def landed(day: int) -> dt.datetime:
    return dt.datetime(2020, 3, day, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("table_dir", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (plans.merge_history_job, history_sql.MERGE_HISTORY_JOB_SQL),
        (plans.weekly_mean_versions_job, history_sql.WEEKLY_MEAN_VERSIONS_JOB_SQL),
        (plans.saved_weekly_means_audit_job, history_sql.SAVED_WEEKLY_MEANS_AUDIT_JOB_SQL),
    ],
)
def test_jobs_match_reference_sql_and_can_be_rerun(spark, data_root, scratch, table_dir, job, sql):
    data_dir = str(data_root / table_dir)
    assert assert_same_rows(job(spark, data_dir, scratch), sql, data_dir, TABLES) > 0
    assert_same_rows(job(spark, data_dir, scratch), sql, data_dir, TABLES)


def test_a_reading_stands_as_often_as_in_the_source_with_more_of_it(spark, scratch):
    archived = spark.createDataFrame(
        [("a", 10, 0)] * 3 + [("a", 20, 0)] + [("b", 5, 0)], "county string, aqi int, epoch_ms bigint"
    )
    texts = ["a,10,0", "a,10,0", "a,20,0", "a,20,0", "a,30,0", "made-up broken line", "made-up broken line"]
    lines = spark.createDataFrame([("f", i, landed(1), t) for i, t in enumerate(texts)], LINES_SCHEMA)
    plans.store_merged_history(archived, lines, scratch)

    merged = plans.merged_history(spark, scratch).groupBy("county", "aqi", "part").count()
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("a", 10, "archive_only", 1),
        ("a", 10, "in_both", 2),
        ("a", 20, "feed_only", 1),
        ("a", 20, "in_both", 1),
        ("a", 30, "feed_only", 1),
        ("b", 5, "archive_only", 1),
    ]
    assert sorted(staging.quarantined(spark, scratch, "part").select("line_no").collect()) == [(5,), (6,)]


def test_merged_history_is_counted_in_narrow_rows_and_written_unsorted(spark, scratch, monkeypatch):
    archived = spark.createDataFrame([("a", 10, 0)], "county string, aqi int, epoch_ms bigint")
    # Made up for the test: broken lines, one of them empty, that landed twice.
    texts = ["a,10,0", "broken", "broken", ""]
    lines = spark.createDataFrame([("f", min(i, 1), landed(1), t) for i, t in enumerate(texts)], LINES_SCHEMA)
    counted, open_files = [], []
    count, write = history.count_per_source, DataFrameWriter.parquet
    setting = "spark.sql.maxConcurrentOutputFileWriters"

    def seen_write(writer, path):
        open_files.append(spark.conf.get(setting))
        write(writer, path)

    monkeypatch.setattr(history, "count_per_source", lambda *args: counted.append(count(*args)) or counted[-1])
    monkeypatch.setattr(DataFrameWriter, "parquet", seen_write)
    plans.store_merged_history(archived, lines, scratch)
    assert counted[0].columns == ["county", "aqi", "epoch_ms", "malformed", "in_archive", "in_feed"]
    assert (open_files, spark.conf.get(setting)) == (["5"], "0")
    assert plans.merged_history(spark, scratch).collect() == [("a", 10, 0, "in_both")]
    kept = staging.quarantined(spark, scratch, "part").select("source_file", "line_no", "line").collect()
    assert sorted(kept) == [("f", 1, ""), ("f", 1, "broken"), ("f", 1, "broken")]


def test_rows_are_repeated_across_block_borders(spark):
    times = [0, 1, history.COPIES_PER_BLOCK, history.COPIES_PER_BLOCK + 1, 3 * history.COPIES_PER_BLOCK]
    df = spark.createDataFrame([(n,) for n in times], "n bigint")
    counted = {r["n"]: r["count"] for r in history.repeat_rows(df, F.col("n")).groupBy("n").count().collect()}
    assert counted == {n: n for n in times if n}


def test_each_landing_starts_a_version_and_ends_the_one_before(spark, scratch):
    rows = [
        ("f1", 1, landed(1), f"a,10,{JAN_1_2020}"),
        ("f1", 2, landed(1), f"a,20,{JAN_1_2020 + DAY}"),
        ("f2", 1, landed(5), f"a,60,{JAN_1_2020}"),
        ("f3", 1, landed(9), f"a,30,{JAN_1_2020}"),  # leaves the mean as it is
        ("f3", 2, landed(9), f"a,1,{JAN_1_2020 + 7 * DAY}"),
        ("f3", 3, landed(9), "made-up broken line"),
    ]
    sums = staging.store_weekly_landings(spark.createDataFrame(rows, LINES_SCHEMA), scratch)
    versions = history.weekly_mean_versions(sums)
    got = sorted(
        (r.week, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_readings, r.avg_aqi) for r in versions.collect()
    )
    assert got == [(1, 1, 5, 2, 15.0), (1, 5, 9, 3, 30.0), (1, 9, None, 4, 30.0), (2, 9, None, 1, 1.0)]
    assert history.means_as_of(versions, F.lit(landed(4))).collect() == [("a", 1, 2020, 15.0)]
    assert [r.line_no for r in staging.quarantined(spark, scratch).collect()] == [3]


def test_means_as_of_a_date_are_those_of_the_lines_landed_by_then(spark, small_dir, scratch):
    versions = plans.weekly_mean_versions_job(spark, small_dir, scratch)
    cut = "TIMESTAMP '2018-07-01 00:00:00'"
    sql = lines_sql.WEEKLY_MEANS_JOB_SQL.replace("FROM reading_lines", f"FROM reading_lines WHERE landed_at <= {cut}")
    assert assert_same_rows(history.means_as_of(versions, F.expr(cut)), sql, small_dir, TABLES) > 0


def test_audit_reports_only_what_differs(spark, small_dir, scratch):
    audit = plans.saved_weekly_means_audit_job(spark, small_dir, scratch)
    report = spark.read.text(f"{scratch}/report")
    assert report.count() == audit.where("status != 'equal'").count()


def test_streamed_repeats_count_a_file_once_however_it_is_cut(spark, scratch):
    reading = f"a,10,{JAN_1_2020}"
    waves = [
        [("f1", 1, reading), ("f1", 2, "made-up broken line"), ("f1", 3, f"b,1,{JAN_1_2020}")],
        [("f1", 4, reading)],  # the rest of the first file
        [("f2", 1, reading), ("f2", 1, reading)],
        [("f3", 1, f"b,1,{JAN_1_2020}")],
    ]
    expected = [[], [("a", 2, 1)], [("a", 4, 2)], [("a", 4, 2), ("b", 2, 2)]]
    for i, (wave, want) in enumerate(zip(waves, expected)):
        rows = [(file, no, landed(i + 1), line) for file, no, line in wave]
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/{i}")
        now = stream_jobs.repeated_readings_stream(
            spark, f"{scratch}/landing/*", f"{scratch}/state", compact=i == 2, state_partitions=2
        )
        assert sorted((r.county, r.copies, r.files) for r in now.collect()) == want


def test_streamed_repeats_keep_no_state_for_each_reading(spark, scratch):
    rows = [("f1", i, landed(1), f"a,{i % 50},{JAN_1_2020}") for i in range(100)]
    spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(f"{scratch}/landing/0")
    now = stream_jobs.repeated_readings_stream(spark, f"{scratch}/landing/*", f"{scratch}/state")
    assert {(r.copies, r.files) for r in now.collect()} == {(2, 1)} and now.count() == 50
    assert os.path.exists(f"{scratch}/state/checkpoint/offsets")
    assert not os.path.exists(f"{scratch}/state/checkpoint/state")
