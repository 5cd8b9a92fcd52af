"""Hand-computed cases of feeds that crash, repeat, arrive late or carry odd names."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from airshed.operators import feed
from airshed.plans import feed as line_plans
from airshed.plans import incremental, jobs
from airshed.sources.landing import LINES_SCHEMA
from airshed.streaming import jobs as stream_jobs
from airshed.streaming import landing_stream

DAY = 86_400_000
MONDAY = 1_577_664_000_000 + 7 * DAY  # 6 January 2020
LANDED = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)


def landed_file(name: str, lines: list[str], hour: int = 0) -> list[tuple]:
    return [(name, n, LANDED + dt.timedelta(hours=hour), line) for n, line in enumerate(lines, 1)]


def test_largest_change_keeps_a_county_whose_name_holds_a_tab(spark, scratch):
    rows = landed_file("a", [f"East\tHill,10,{MONDAY}", f"East\tHill,25,{MONDAY + 7 * DAY}"])
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    changes = jobs.run_largest_weekly_change(lines, scratch)
    assert [tuple(r) for r in changes.collect()] == [("East\tHill", 15.0)]


def test_jobs_store_days_and_malformed_lines_only(spark, scratch):
    rows = landed_file("a", [f"x,{n},{MONDAY + n}" for n in range(500)] + ["broken"])
    lines = spark.createDataFrame([*rows, rows[-1]], LINES_SCHEMA)
    assert jobs.run_weekday_ranking(lines, scratch).first().avg_aqi == 249.5
    stored = spark.read.parquet(f"{scratch}/validated")
    assert stored.where("kind = 'reading'").count() == 1
    malformed = stored.where("kind = 'quarantine'").select("source_file", "line_no", "line").collect()
    assert [tuple(r) for r in malformed] == [("a", 501, "broken")] * 2


def test_incremental_resumes_after_a_crash_within_a_commit(spark, scratch):
    first = landed_file("a", [f"x,10,{MONDAY}"])
    incremental.apply_new_batches(spark.createDataFrame(first, LINES_SCHEMA), scratch)
    # What a writer leaves that stops before its commit record is complete.
    os.makedirs(f"{scratch}/commits/000000000002/_temporary/0")
    both = spark.createDataFrame([*first, *landed_file("b", [f"x,20,{MONDAY}"], hour=1)], LINES_SCHEMA)
    table = incremental.apply_new_batches(both, scratch).collect()
    assert [(r.n_readings, r.avg_aqi) for r in table] == [(2, 15.0)]


def test_incremental_pushes_the_landing_time_to_the_scan(spark, scratch, capsys):
    spark.createDataFrame(landed_file("a", [f"x,10,{MONDAY}"]), LINES_SCHEMA).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    incremental._landed_after(lines, incremental.Commit(1, 1_500_000_000_000_000)).explain("formatted")
    assert "GreaterThan(landed_at" in capsys.readouterr().out


def test_only_the_first_of_equal_files_counts(spark):
    text = [f"x,10,{MONDAY}", f"y,20,{MONDAY}"]
    rows = [row for n in range(40) for row in landed_file(f"f{n:02d}", text, hour=40 - n)]
    kept = feed.without_redeliveries(spark.createDataFrame(rows + landed_file("other", text[:1]), LINES_SCHEMA))
    assert {r.source_file for r in kept.select("source_file").distinct().collect()} == {"f39", "other"}


def test_stream_finds_copies_of_split_and_late_files(spark, scratch):
    text = [f"x,{n},{MONDAY}" for n in range(4)]
    original, copy = landed_file("original", text), landed_file("copy", text, hour=1)
    waves = [copy[:1], copy[1:], original[:3], original[3:]]
    for n, rows in enumerate(waves):
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/{n}")
        found = stream_jobs.redelivered_files_stream(spark, f"{scratch}/landing/*", f"{scratch}/state")
    assert [(r.copy_file, r.original_file, r.lines) for r in found.collect()] == [("copy", "original", 4)]


@pytest.mark.parametrize("source", ["lines", "text"])
def test_continuous_job_starts_on_a_new_folder(spark, scratch, source):
    rows = landed_file("a", [f"x,10,{MONDAY}", f"x,20,{MONDAY}", "broken"])
    landed = spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1)
    if source == "lines":
        landed.write.parquet(f"{scratch}/landing/1")
    else:
        landed.select(F.col("line")).write.text(f"{scratch}/landing/1")
    running = {query.id for query in spark.streams.active}
    result = stream_jobs.weekday_ranking_stream(
        spark, f"{scratch}/landing/*", f"{scratch}/state", available_now=False, source=source, state_partitions=2
    )
    started = [query for query in spark.streams.active if query.id not in running]
    try:
        assert result is None and len(started) == 2
        written = [f"{scratch}/state/changes/batch_id=0/_SUCCESS"]
        if source == "text":
            written.append(f"{scratch}/state/quarantine/batch_id=0/_SUCCESS")
        deadline = time.monotonic() + 120
        while not all(map(os.path.exists, written)) and time.monotonic() < deadline:
            time.sleep(0.2)
        ranking = landing_stream.current_weekday_ranking(spark, f"{scratch}/state").collect()
        assert [(r.weekday, r.avg_aqi) for r in ranking] == [("Monday", 15.0)]
        assert [r.line for r in landing_stream.quarantined_lines(spark, f"{scratch}/state").collect()] == ["broken"]
    finally:
        for query in started:
            query.stop()


def test_repeats_stay_the_same_however_many_tasks_count_them(spark):
    rows = [("a", 1, 0, "f1")] * 3 + [("a", 1, 0, "f2"), ("a", 2, 0, "f1"), ("b", 1, 0, "f1")]
    rows += [(None, 1, 0, "f1"), (None, 1, 0, "f2"), ("c", None, 0, None), ("c", None, 0, None), ("", 1, 0, "f1")]
    readings = spark.createDataFrame(rows, "county string, aqi int, epoch_ms bigint, source_file string")
    for tasks in (None, 1, 7):
        found = {tuple(r) for r in feed.repeated_readings(readings, tasks).collect()}
        assert found == {("a", 1, 0, 4, 2), (None, 1, 0, 2, 2), ("c", None, 0, 2, 1)}
        assert feed.repeated_readings(readings.limit(0), tasks).collect() == []


def test_repeats_query_combines_no_readings_before_their_first_shuffle(spark, small_dir, capsys):
    line_plans.repeated_readings(spark, small_dir).explain()
    before_first_shuffle = capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]
    assert "FileScan" in before_first_shuffle and "Aggregate" not in before_first_shuffle
