"""Episodes, yearbook, sites and trends: hand-computed cases and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.operators import air_days, sites, trends
from airshed.plans import counties, counties_sql
from tests.compare import assert_same_rows

TABLES = ["aqi_archive", "reading_lines"]
DAY = 86_400_000


@pytest.mark.parametrize("table_dir", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (counties.pollution_episodes_job, counties_sql.POLLUTION_EPISODES_JOB_SQL),
        (counties.county_yearbook_job, counties_sql.COUNTY_YEARBOOK_JOB_SQL),
        (counties.site_deviation, counties_sql.SITE_DEVIATION_SQL),
        (counties.site_shifts, counties_sql.SITE_SHIFTS_SQL),
        (counties.county_trends, counties_sql.COUNTY_TRENDS_SQL),
    ],
)
def test_queries_match_reference_sql(spark, data_root, table_dir, query, sql):
    data_dir = str(data_root / table_dir)
    assert assert_same_rows(query(spark, data_dir), sql, data_dir, TABLES) > 0


def test_an_episode_crosses_the_year_and_ends_at_a_day_without_readings(spark):
    days = [("a", "2019-12-30", 90), ("a", "2019-12-31", 120), ("a", "2020-01-01", 150), ("a", "2020-01-02", 150)]
    days += [("a", "2020-01-04", 101), ("a", "2020-01-05", 100), ("b", "2020-01-03", 300)]
    daily = spark.createDataFrame(days, "county string, date string, aqi int").withColumn("date", F.to_date("date"))
    found = air_days.pollution_episodes(daily).orderBy("county", "first_day").collect()
    date = dt.date
    assert [tuple(r) for r in found] == [
        ("a", date(2019, 12, 31), date(2020, 1, 2), 3, 150, date(2020, 1, 1)),
        ("a", date(2020, 1, 4), date(2020, 1, 4), 1, 101, date(2020, 1, 4)),
        ("b", date(2020, 1, 3), date(2020, 1, 3), 1, 300, date(2020, 1, 3)),
    ]


def test_yearbook_takes_percentiles_of_days_and_settles_ties_by_name(spark):
    rows = [("a", aqi, day * DAY, None) for day, aqi in enumerate([10, 60, 110, 160, 210, 310, 20, 30, 40])]
    rows += [("a", 5, 0, "PM10"), ("a", 50, 9 * DAY, "SO2"), ("a", 50, 9 * DAY + 1, "CO"), ("a", 50, 9 * DAY, "CO")]
    readings = spark.createDataFrame(rows, "county string, aqi int, epoch_ms bigint, parameter string")
    book = air_days.yearbook(air_days.days_with_parameters(readings)).collect()
    # Sorted: 10 20 30 40 50 60 110 160 210 310; PM10 never set a day's AQI.
    assert [tuple(r) for r in book] == [("a", 1970, 10, 5, 1, 1, 1, 1, 1, 310, 50, 210, "CO")]


def test_a_site_is_compared_only_on_days_when_another_reads(spark):
    rows = [("a", 10, 0, 1), ("a", 20, 0, 1), ("a", 30, 0, 2), ("a", 60, 0, 3)]
    rows += [("a", 99, DAY, 1), ("a", 50, 2 * DAY, 1), ("a", 50, 2 * DAY, 2), ("b", 70, 0, 1)]
    readings = spark.createDataFrame(rows, "county string, aqi int, epoch_ms bigint, site_id bigint")
    found = {r.site_id: tuple(r)[2:] for r in sites.site_deviation(sites.compared_days(readings)).collect()}
    assert found == {
        1: (2, 0, 1, (15 + 50) / 2, (45 + 50) / 2),
        2: (2, 0, 0, (30 + 50) / 2, (30 + 50) / 2),
        3: (1, 1, 0, 60.0, 20.0),
    }


def test_a_shift_is_the_earliest_of_the_best_splits(spark):
    days = [("a", 1, day, float(x), 0.0) for day, x in enumerate([1, 1, 1, 6, 6])]
    days += [("a", 2, day, 3.0, 0.0) for day in range(3)] + [("a", 3, 0, 1.0, 0.0)]
    frame = spark.createDataFrame(days, "county string, site_id bigint, n int, site_avg double, others_avg double")
    shifts = sites.site_shifts(frame.withColumn("date", F.date_from_unix_date("n"))).orderBy("site_id").collect()
    assert [tuple(r)[1:] for r in shifts] == [
        (1, dt.date(1970, 1, 4), 3, 2, 1.0, 6.0),
        (2, dt.date(1970, 1, 2), 1, 2, 3.0, 3.0),
    ]


def test_one_odd_year_does_not_turn_a_trend(spark):
    means = {2012: 40, 2013: 42, 2014: 44, 2015: 500, 2016: 48}
    rows = [("a", year, 7, 7 * mean) for year, mean in means.items()]
    rows += [("b", 2012, 3, 10), ("b", 2013, 6, 20), ("c", 2012, 1, 5), ("a", 1970, 1, 9_999)]
    yearly = spark.createDataFrame(rows, "county string, year int, n_readings bigint, aqi_sum bigint")
    found = trends.county_trends(yearly, 2012, 2021).orderBy("county").collect()
    assert [tuple(r) for r in found] == [("a", 5, 2.0, 9, 1), ("b", 2, 0.0, 0, 0)]

    shifted = yearly.withColumn("aqi_sum", F.col("aqi_sum") + 12_345 * F.col("n_readings"))
    assert trends.county_trends(shifted, 2012, 2021).orderBy("county").collect() == found
