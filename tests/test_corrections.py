"""Mended lines, county names, publication delays, calendar effects and county groups."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.functions.lines import line_problem, reading_fields, repaired_line
from airshed.operators import delays, effects, names, profiles
from airshed.plans import corrections, corrections_sql, counties
from tests.compare import assert_same_rows

TABLES = ["aqi_archive", "reading_lines"]


@pytest.mark.parametrize("table_dir", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (corrections.recover_lines_job, corrections_sql.RECOVER_LINES_JOB_SQL),
        (corrections.county_names_job, corrections_sql.COUNTY_NAMES_JOB_SQL),
        (corrections.publication_delay_job, corrections_sql.PUBLICATION_DELAY_JOB_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, data_root, scratch, table_dir, job, sql):
    data_dir = str(data_root / table_dir)
    assert assert_same_rows(job(spark, data_dir, scratch), sql, data_dir, TABLES) > 0


# Made-up broken lines, and what can be said about each.
LINES = {
    "a;45;1000": ("a", 45, 1000, None),
    " a b , 45.0\t,1000\r": ("a b", 45, 1000, None),
    "a,+7.000,-5,more;": ("a", 7, -5, None),
    "a,45.5,1000": (None, None, None, "aqi"),
    "a,45.,1000": (None, None, None, "aqi"),
    "a,NA,soon": (None, None, None, "aqi"),
    "a,5,1e3": (None, None, None, "time"),
    "a,5,,,": (None, None, None, "fields"),
    "a,5": (None, None, None, "fields"),
    "": (None, None, None, "fields"),
}


def test_lines_are_mended_but_not_guessed(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string").withColumn("mended", repaired_line("line"))
    f = reading_fields("mended")
    problem = F.when(~f["accepted"], line_problem("mended"))
    rows = df.select("line", f["county"], f["aqi"], f["epoch_ms"], problem).collect()
    assert {row[0]: tuple(row)[1:] for row in rows} == LINES


def test_most_used_spelling_names_the_county(spark, monkeypatch):
    counts = [("Ñu", 3), ('"ñu" ', 3), ("ñU\t", 1), ("nu", 9), ("", 1), (" ", 2)]
    named = names.county_names(spark.createDataFrame(counts, "spelling string, n_readings bigint"))
    found = {r.spelling: r.county for r in named.collect()}
    assert found == {"Ñu": '"ñu" ', '"ñu" ': '"ñu" ', "ñU\t": '"ñu" ', "nu": "nu", "": " ", " ": " "}
    readings = spark.createDataFrame([("Ñu", 1), ("nu", 2)], "county string, aqi int")
    for limit in (10, 0):
        monkeypatch.setattr(names, "BROADCAST_SPELLINGS", limit)
        assert sorted(names.with_county_names(readings, named).collect()) == [('"ñu" ', 1), ("nu", 2)]


def test_delays_count_from_the_saturday_that_ends_the_week(spark):
    def landed(*at):
        return dt.datetime(*at, tzinfo=dt.timezone.utc)

    # Week 1 of 2020 ends on Saturday 4 January.
    rows = [
        ("a", 1, 2020, landed(2020, 1, 3), 1, 10),
        ("a", 1, 2020, landed(2020, 1, 5, 0, 0, 1), 1, 30),
        ("b", 1, 2020, landed(2020, 1, 12), 2, 20),
        ("b", 1, 2020, landed(2020, 1, 12, 0, 0, 1), 2, 20),
    ]
    schema = "county string, week int, year int, landed_at timestamp, n_readings bigint, aqi_sum bigint"
    found = delays.publication_delays(spark.createDataFrame(rows, schema)).orderBy("delay").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1, 1), (1, 4, 0, 0, 0), (2, 6, 0, 0, 0)]


def test_calendar_effects_equal_a_direct_least_squares_fit(spark):
    rng = np.random.default_rng(4)
    days = []
    for county, level in (("a", 20), ("b", 90), ("c", 50)):
        for offset in rng.choice(1000, 150, replace=False):
            date = dt.date(2018, 3, 1) + dt.timedelta(int(offset))
            n = int(rng.integers(1, 5))
            days.append((county, date, n, int(n * (level + 3 * date.month) + rng.integers(-9, 9))))
    daily = spark.createDataFrame(days, "county string, date date, n_readings bigint, aqi_sum bigint")
    found = {(r.part, r["name"]): (r.n_readings, r.effect) for r in effects.calendar_effects(daily).collect()}

    levels = sorted({(c, d.year) for c, d, _, _ in days})
    design = np.zeros((len(days), 19 + len(levels)))
    for row, (county, date, _, _) in zip(design, days):
        row[[date.month - 1, 12 + (date.weekday() + 1) % 7, 19 + levels.index((county, date.year))]] = 1
    weight = np.sqrt([n for _, _, n, _ in days])
    values = np.array([s / n for _, _, n, s in days])
    fit = np.linalg.lstsq(design * weight[:, None], values * weight, rcond=None)[0]
    months, weekdays = fit[:12] - fit[:12].mean(), fit[12:19] - fit[12:19].mean()
    assert [found[term][1] for term in effects._TERMS] == pytest.approx([*months, *weekdays], abs=1e-6)
    assert sum(n for (part, _), (n, _) in found.items() if part == "month") == sum(n for _, _, n, _ in days)

    raised = daily.withColumn("aqi_sum", F.expr("aqi_sum + if(county = 'a' AND year(date) = 2019, 70 * n_readings, 0)"))
    again = [r.effect for r in effects.calendar_effects(raised).collect()]
    assert again == pytest.approx([effect for _, effect in found.values()], abs=1e-6)


@pytest.mark.parametrize("k", [3, 8])
def test_county_groups_are_settled(spark, small_dir, scratch, k):
    rows = counties.county_groups(spark, small_dir, k, scratch).collect()
    at = {r.county: r.profile for r in spark.read.parquet(f"{scratch}/profiles").collect()}
    assert {r.county for r in rows} == set(at)
    groups = {}
    for r in rows:
        groups.setdefault(r.group_no, []).append(at[r.county])
    assert sorted(groups) == list(range(1, min(k, len({tuple(p) for p in at.values()})) + 1))
    centres = {no: np.mean(members, axis=0) for no, members in groups.items()}
    for r in rows:
        apart = {no: math.dist(at[r.county], centre) for no, centre in centres.items()}
        assert r.distance == pytest.approx(apart[r.group_no], abs=1e-6)
        assert apart[r.group_no] <= min(apart.values()) + 1e-6


def test_equal_profiles_make_one_group(spark):
    rows = [(c, [float(c > "b")] * 12) for c in "abcd"]
    grouped = profiles.group_profiles(spark.createDataFrame(rows, "county string, profile array<double>"), 8)
    found = {r.county: (r.group_no, r.distance) for r in grouped.collect()}
    assert found == {"a": (1, 0.0), "b": (1, 0.0), "c": (2, 0.0), "d": (2, 0.0)}
