"""Incremental and streaming jobs end where the batch jobs end, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airshed.plans import incremental, jobs, lines_sql
from airshed.plans.feed import reading_lines
from airshed.sources.landing import malformed_lines, read_landing_folder, validate_lines
from airshed.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows

TABLES = ["reading_lines", "aqi_archive"]


def landing_cuts(lines, parts):
    landed = F.unix_micros("landed_at")
    return lines.select(landed.alias("t")).approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)


def test_incremental_runs_merge_to_the_batch_result(spark, data_root, scratch):
    data_dir = str(data_root / "odd")
    lines = reading_lines(spark, data_dir)
    cut = landing_cuts(lines, 2)[0]
    early = lines.where(F.unix_micros("landed_at") <= F.lit(int(cut)))

    first = incremental.apply_new_batches(early, scratch)
    assert first.count() > 0
    commit = incremental.latest_commit(spark, scratch)
    assert commit.version == 1

    full = incremental.apply_new_batches(lines, scratch)
    assert incremental.latest_commit(spark, scratch).version == 2
    assert_same_rows(full, lines_sql.INCREMENTAL_WEEKLY_MEANS_SQL, data_dir, TABLES)

    # Re-applying batches that are already in the table changes nothing.
    again = incremental.apply_new_batches(early, scratch)
    assert incremental.latest_commit(spark, scratch).version == 2
    assert sorted(again.collect()) == sorted(full.collect())


def stage_waves(spark, data_dir, landing, parts=3):
    lines = reading_lines(spark, data_dir)
    landed = F.unix_micros("landed_at")
    bounds = [None, *landing_cuts(lines, parts), None]
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (landed > F.lit(int(bounds[i])))
        if bounds[i + 1] is not None:
            cond = cond & (landed <= F.lit(int(bounds[i + 1])))
        lines.where(cond).coalesce(1).write.parquet(f"{landing}/wave-{i}")
        yield i


STREAM_CASES = [
    ("weekday_ranking_stream", lines_sql.WEEKDAY_RANKING_JOB_SQL),
    ("weekly_means_stream", lines_sql.WEEKLY_MEANS_JOB_SQL),
    ("seasonal_anomalies_stream", lines_sql.SEASONAL_ANOMALIES_JOB_SQL),
    ("largest_weekly_change_stream", lines_sql.LARGEST_WEEKLY_CHANGE_JOB_SQL),
    ("line_quarantine_stream", lines_sql.MALFORMED_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_restarts_end_at_batch_result(spark, data_root, scratch, name, sql):
    data_dir = str(data_root / "odd")
    job = getattr(stream_jobs, name)
    result = None
    for wave in stage_waves(spark, data_dir, f"{scratch}/landing"):
        result = job(spark, f"{scratch}/landing/*", f"{scratch}/state", compact=wave == 1)
    if name != "line_quarantine_stream":
        assert os.path.isdir(f"{scratch}/state/compacted")
    # A run with nothing new must not change the result.
    again = job(spark, f"{scratch}/landing/*", f"{scratch}/state")
    assert_same_rows(result, sql, data_dir, TABLES)
    assert sorted(again.collect()) == sorted(result.collect())


def write_text_landing(spark, data_dir, landing, waves=2):
    """Write each landed file of the lines table as a text file, in waves of landing time."""
    rows = (
        reading_lines(spark, data_dir)
        .dropDuplicates(["source_file", "line_no"])
        .select("source_file", "line_no", "landed_at", "line")
        .collect()
    )
    files = {}
    for r in rows:
        files.setdefault(r.source_file, (r.landed_at, {}))[1][r.line_no] = r.line
    ordered = sorted(files.items(), key=lambda kv: (kv[1][0], kv[0]))
    size = -(-len(ordered) // waves)
    for w in range(waves):
        folder = os.path.join(landing, f"wave-{w}")
        os.makedirs(folder)
        for path, (_, lines) in ordered[w * size : (w + 1) * size]:
            name = path.replace("/", "_")
            with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
                f.write("".join(lines[n] + "\n" for n in sorted(lines)))
        yield w


def test_text_landing_streams_match_batch_jobs(spark, data_root, scratch):
    data_dir = str(data_root / "sf0.001")
    landing = os.path.join(scratch, "landing")
    ranking = quarantine = None
    for _ in write_text_landing(spark, data_dir, landing):
        ranking = stream_jobs.weekday_ranking_stream(spark, f"{landing}/*", f"{scratch}/rank", source="text")
        quarantine = stream_jobs.line_quarantine_stream(spark, f"{landing}/*", f"{scratch}/bad", source="text")
    lines = read_landing_folder(spark, landing)
    batch = jobs.run_weekday_ranking(lines, f"{scratch}/batch")
    assert sorted(ranking.collect()) == sorted(batch.collect())
    expected = sorted(
        (os.path.basename(r.source_file), r.line_no, r.line) for r in malformed_lines(validate_lines(lines)).collect()
    )
    got = sorted((os.path.basename(r.source_file), r.line_no, r.line) for r in quarantine.collect())
    assert got == expected and len(got) > 0


def test_incremental_commits_after_every_few_landings(spark, data_root, scratch):
    data_dir = str(data_root / "sf0.001")
    lines = reading_lines(spark, data_dir)
    landings = lines.select("landed_at").distinct().count()
    table = incremental.apply_new_batches(lines, scratch, batches_per_commit=7)
    assert incremental.latest_commit(spark, scratch).version == -(-landings // 7)
    assert_same_rows(table, lines_sql.INCREMENTAL_WEEKLY_MEANS_SQL, data_dir, TABLES)


def test_incremental_rewrites_only_touched_years(spark, data_root, scratch):
    data_dir = str(data_root / "odd")
    lines = reading_lines(spark, data_dir)
    incremental.apply_new_batches(lines, scratch)
    before = incremental.latest_commit(spark, scratch)
    # A made-up later landing whose readings all fall in 2021.
    later = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    extra = spark.createDataFrame(
        [("landing/extra.csv", 1, later, "001234,40,1617278400000"), ("landing/extra.csv", 2, later, "bad line")],
        "source_file string, line_no bigint, landed_at timestamp, line string",
    )
    table = incremental.apply_new_batches(lines.unionByName(extra), scratch)
    after = incremental.latest_commit(spark, scratch)
    assert after.version == before.version + 1
    changed = {y for y in after.years if after.years[y] != before.years.get(y)}
    assert changed == {2021}
    row = table.where((F.col("county") == "001234") & (F.col("year") == 2021)).collect()
    assert row and row[0].n_readings >= 1


def test_redelivery_stream_finds_the_batch_pairs(spark, data_root, scratch):
    data_dir = str(data_root / "odd")
    found = None
    for _ in stage_waves(spark, data_dir, f"{scratch}/landing"):
        found = stream_jobs.redelivered_files_stream(spark, f"{scratch}/landing/*", f"{scratch}/state")
    assert_same_rows(found, lines_sql.REDELIVERED_FILES_SQL, data_dir, TABLES)


def test_bounded_micro_batches_end_at_the_batch_result(spark, data_root, scratch):
    data_dir = str(data_root / "odd")
    for _ in stage_waves(spark, data_dir, f"{scratch}/landing"):
        pass
    # One file per micro-batch: many batches per catch-up run.
    means = stream_jobs.weekly_means_stream(spark, f"{scratch}/landing/*", f"{scratch}/weekly", max_files_per_trigger=1)
    assert_same_rows(means, lines_sql.WEEKLY_MEANS_JOB_SQL, data_dir, TABLES)
    batches = spark.read.parquet(f"{scratch}/weekly/changes").select("batch_id").distinct().count()
    assert batches > 1
    copies = stream_jobs.redelivered_files_stream(
        spark, f"{scratch}/landing/*", f"{scratch}/copies", max_files_per_trigger=1
    )
    assert_same_rows(copies, lines_sql.REDELIVERED_FILES_SQL, data_dir, TABLES)
