"""Queries over landed lines and saved weekly text against DuckDB reference SQL."""

from __future__ import annotations

import glob

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airshed.plans import feed, jobs, lines_sql
from tests.compare import assert_same_rows

LINE_TABLES = ["reading_lines", "aqi_archive"]

QUERY_CASES = [
    ("validate_reading_lines", lines_sql.VALIDATE_READING_LINES_SQL),
    ("landing_lag_by_file", lines_sql.LANDING_LAG_BY_FILE_SQL),
    ("repeated_readings", lines_sql.REPEATED_READINGS_SQL),
    ("redelivered_files", lines_sql.REDELIVERED_FILES_SQL),
    ("weekly_means_without_redeliveries", lines_sql.WEEKLY_MEANS_WITHOUT_REDELIVERIES_SQL),
]

STORING_CASES = [
    ("quarantine_summary", lines_sql.QUARANTINE_SUMMARY_SQL),
    ("load_readings_table", lines_sql.LOAD_READINGS_TABLE_SQL),
    ("history_county_year_means", lines_sql.HISTORY_COUNTY_YEAR_MEANS_SQL),
]

JOB_CASES = [
    ("weekday_ranking_job", lines_sql.WEEKDAY_RANKING_JOB_SQL),
    ("month_ranking_job", lines_sql.MONTH_RANKING_JOB_SQL),
    ("lowest_counties_job", lines_sql.LOWEST_COUNTIES_JOB_SQL),
    ("highest_counties_job", lines_sql.HIGHEST_COUNTIES_JOB_SQL),
    ("weekly_means_job", lines_sql.WEEKLY_MEANS_JOB_SQL),
    ("largest_weekly_change_job", lines_sql.LARGEST_WEEKLY_CHANGE_JOB_SQL),
    ("seasonal_anomalies_job", lines_sql.SEASONAL_ANOMALIES_JOB_SQL),
]


@pytest.mark.parametrize("name,sql", QUERY_CASES, ids=[c[0] for c in QUERY_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_query_matches_sql(spark, data_root, folder, name, sql):
    data_dir = str(data_root / folder)
    assert_same_rows(getattr(feed, name)(spark, data_dir), sql, data_dir, LINE_TABLES)


@pytest.mark.parametrize("name,sql", STORING_CASES, ids=[c[0] for c in STORING_CASES])
def test_storing_query_matches_sql(spark, data_root, scratch, name, sql):
    data_dir = str(data_root / "odd")
    assert_same_rows(getattr(feed, name)(spark, data_dir, output=scratch), sql, data_dir, LINE_TABLES)


@pytest.mark.parametrize("name,sql", JOB_CASES, ids=[c[0] for c in JOB_CASES])
def test_job_matches_sql(spark, data_root, scratch, name, sql):
    data_dir = str(data_root / "odd")
    assert_same_rows(getattr(jobs, name)(spark, data_dir, output=scratch), sql, data_dir, LINE_TABLES)


def test_weekly_text_queries_match_sql(spark, data_root, scratch):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        feed.parse_weekly_lines(spark, data_dir, output=scratch), lines_sql.PARSE_WEEKLY_LINES_SQL, data_dir, ["weekly_lines"]
    )
    assert_same_rows(
        feed.largest_weekly_change_restart(spark, data_dir, output=scratch),
        lines_sql.LARGEST_WEEKLY_CHANGE_RESTART_SQL,
        data_dir,
        ["weekly_lines"],
    )
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantined.columns == ["source_file", "line_no", "line"]
    assert quarantined.count() > 0


def test_strict_parse_fails_on_malformed_lines(spark, data_root):
    df = feed.parse_reading_lines(spark, str(data_root / "odd"))
    with pytest.raises(PySparkException) as err:
        df.select("aqi").collect()
    assert "malformed reading line" in str(err.value)
    with pytest.raises(PySparkException):
        df.count()


def test_ranking_job_writes_new_folder_per_run(spark, data_root, scratch):
    data_dir = str(data_root / "odd")
    first = jobs.weekday_ranking_job(spark, data_dir, output=scratch).collect()
    jobs.weekday_ranking_job(spark, data_dir, output=scratch)
    runs = sorted(glob.glob(f"{scratch}/run-*"))
    assert len(runs) == 2
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{runs[0]}/report/part-*")))
    lines = text.splitlines()
    assert [ln.split("\t")[0] for ln in lines] == [r.weekday for r in sorted(first, key=lambda r: r.rank)]
    quarantine = spark.read.parquet(f"{runs[0]}/validated").where(F.col("kind") == "quarantine")
    assert quarantine.count() > 0


SINGLE_JOBS = [
    "weekday_ranking_job",
    "month_ranking_job",
    "lowest_counties_job",
    "highest_counties_job",
    "weekly_means_job",
    "largest_weekly_change_job",
    "seasonal_anomalies_job",
]


def _report_text(folder):
    return [
        line
        for path in sorted(glob.glob(f"{folder}/part-*"))
        for line in open(path, encoding="utf-8").read().split("\n")
        if line
    ]


def test_all_reports_equal_single_jobs(spark, data_root, scratch):
    data_dir = str(data_root / "odd")
    combined = jobs.all_reports_job(spark, data_dir, output=f"{scratch}/all").collect()
    assert {r.report for r in combined} == set(SINGLE_JOBS)
    for name in SINGLE_JOBS:
        getattr(jobs, name)(spark, data_dir, output=f"{scratch}/{name}")
        runs = sorted(glob.glob(f"{scratch}/{name}/run-*"))
        report = f"{runs[0]}/report" if runs else f"{scratch}/{name}/report"
        single = _report_text(report)
        mine = [f"{r.key}\t{r.value}" for r in combined if r.report == name]
        assert sorted(single) == sorted(mine), name
        written = _report_text(f"{scratch}/all/{name}")
        if name in SINGLE_JOBS[:4]:
            assert written == single, name
        else:
            assert sorted(written) == sorted(single), name
