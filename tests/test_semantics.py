"""Hand-computed cases for the calendar, ranking, weekly-change and anomaly rules.

All readings here are made up for the tests.  Dates are turned into epoch
milliseconds at 12:00 UTC.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.functions.calendar import local_date, local_time, month_name, week_number, weekday_name
from airshed.functions.lines import weekly_fields
from airshed.operators import anomalies, means, weekly
from airshed.operators.feed import landing_lag_by_file
from airshed.plans import archive, reports

READINGS_SCHEMA = "county string, aqi int, epoch_ms bigint"


def noon_ms(day: str) -> int:
    d = dt.datetime.fromisoformat(day).replace(hour=12, tzinfo=dt.timezone.utc)
    return int(d.timestamp()) * 1000


def readings(spark, text: str):
    rows = []
    for record in text.split():
        county, aqi, day = record.split(",")
        rows.append((county, int(aqi), noon_ms(day)))
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def ordered(df, *cols):
    return [tuple(getattr(r, c) for c in cols) for r in df.orderBy("rank").collect()]


def test_calendar_means_and_tie_order(spark):
    df = readings(
        spark,
        "A,10,2020-01-06 B,30,2020-01-13 A,20,2020-02-04 B,45,2019-03-01 A,50,2020-03-06 A,5,2021-04-04",
    )
    assert ordered(reports.weekday_ranking(df), "weekday", "avg_aqi") == [
        ("Friday", 47.5),
        ("Tuesday", 20.0),
        ("Monday", 20.0),
        ("Sunday", 5.0),
    ]
    assert ordered(reports.month_ranking(df), "month", "avg_aqi") == [
        ("Mar", 47.5),
        ("Jan", 20.0),
        ("Feb", 20.0),
        ("Apr", 5.0),
    ]


def test_top_ten_with_tie_across_the_cut(spark):
    recs = [f"C{i:02d},{v},2020-06-15" for i, v in enumerate([10, 10, 10, 40, 50, 60, 70, 80, 90, 100, 100, 100], 1)]
    df = readings(spark, " ".join(recs + ["C01,500,2019-06-15", "C13,1,2021-06-15"]))
    low = [r[0] for r in ordered(reports.lowest_counties(df), "county")]
    high = [r[0] for r in ordered(reports.highest_counties(df), "county")]
    assert low == ["C03", "C02", "C01", "C04", "C05", "C06", "C07", "C08", "C09", "C12"]
    assert high == ["C10", "C11", "C12", "C09", "C08", "C07", "C06", "C05", "C04", "C01"]
    everything = [r[0] for r in ordered(reports.highest_counties(df, k=100), "county")]
    assert everything == [r[0] for r in ordered(reports.lowest_counties(df, k=100), "county")][::-1]


WEEKLY_CASE = """
ADJ,10,2020-01-06   ADJ,20,2020-01-07   ADJ,40,2020-01-13   ADJ,5,2020-01-20
SUN,10,2020-01-04   SUN,18,2020-01-05
GAP,10,2019-03-05   GAP,50,2019-03-19   GAP,100,2020-01-02
WRAP,10,2019-01-02  WRAP,30,2019-12-24  WRAP,90,2019-12-30  WRAP,45,2020-01-02
W53,10,2016-12-20   W53,20,2016-12-27   W53,50,2017-01-03
TIE,10,2020-01-06   TIE,30,2020-01-13   TIE,10,2020-01-20
HOLE,10,2020-03-03  HOLE,99,2020-03-17
SOLO,7,2020-05-05
"""


def test_weekly_means_and_largest_change(spark):
    df = readings(spark, WEEKLY_CASE)
    means = {(r.county, r.year, r.week): r.avg_aqi for r in weekly.weekly_means(df).collect()}
    assert means[("ADJ", 2020, 2)] == 15.0
    assert means[("SUN", 2020, 1)] == 10.0 and means[("SUN", 2020, 2)] == 18.0
    assert means[("GAP", 2019, 10)] == 10.0 and means[("GAP", 2019, 12)] == 50.0
    assert means[("WRAP", 2019, 1)] == 50.0 and means[("WRAP", 2019, 52)] == 30.0
    assert means[("W53", 2016, 53)] == 20.0
    largest = {r.county: r.change for r in weekly.largest_weekly_change(weekly.weekly_means(df)).collect()}
    assert largest == {"ADJ": -35.0, "SUN": 8.0, "GAP": 90.0, "WRAP": 15.0, "W53": 30.0, "TIE": 20.0}


def test_weekly_changes_name_their_successor(spark):
    df = readings(spark, WEEKLY_CASE)
    rows = {(r.county, r.year, r.week): (r.next_year, r.next_week, r.change)
            for r in weekly.weekly_changes(weekly.weekly_means(df)).collect()}
    assert rows[("GAP", 2019, 10)] == (2020, 1, 90.0)
    assert rows[("GAP", 2019, 12)] == (2020, 1, 50.0)
    assert ("HOLE", 2020, 10) not in rows


ANOMALY_CASE = """
HIT,10,2018-01-15       HIT,20,2019-01-15       HIT,30,2020-01-15
LOW,40,2018-01-15       LOW,60,2019-01-15       LOW,10,2020-01-15
EDGE,10,2018-01-15      EDGE,20,2019-01-15      EDGE,20,2020-01-15
LEAK,10,2018-01-15      LEAK,20,2019-01-15      LEAK,30,2020-01-15    LEAK,45,2021-01-15
FLAT,10,2019-01-15      FLAT,11,2020-01-15
FUTURE,10,2022-01-15    FUTURE,20,2023-01-15    FUTURE,30,2020-01-15
NOBASE,30,2020-01-15    NOBASE,10,2021-01-15
NOTARGET,10,2018-01-15  NOTARGET,20,2019-01-15
"""


def test_baseline_spread_and_anomalies(spark):
    df = readings(spark, ANOMALY_CASE)
    stats = {r.county: r for r in anomalies.baseline_spread(df).collect()}
    assert (stats["HIT"].target_avg, stats["HIT"].past_avg, stats["HIT"].std_dev) == (30.0, 15.0, 5.0)
    assert stats["LEAK"].std_dev == pytest.approx(21.794495, abs=1e-6)
    assert stats["FLAT"].std_dev == 0.0
    assert stats["NOBASE"].past_avg is None and stats["NOBASE"].std_dev is None
    assert stats["NOTARGET"].target_avg is None
    flagged = sorted(r.county for r in anomalies.seasonal_anomalies(df).collect())
    assert flagged == ["FLAT", "FUTURE", "HIT", "LOW"]
    lines = {r.key: r.value for r in reports.anomaly_lines(anomalies.seasonal_anomalies(df)).collect()}
    assert lines["HIT-Jan-2020"] == "2020avg=30.0||pastAvg=15.0||std_dev=5.0"


def test_every_year_equals_population_spread(spark):
    df = readings(spark, ANOMALY_CASE)
    every = anomalies.seasonal_anomalies_every_year(df).where(F.col("target_year") == 2020)
    single = anomalies.seasonal_anomalies(df, 2020, ())
    cols = ["county", "month", "target_avg", "past_avg", "std_dev"]
    assert sorted(every.select(cols).collect()) == sorted(single.select(cols).collect())


def test_time_zone_boundary_ignores_session_zone(spark):
    ms = [1577836799999, 1577836800000, 1577862000000]
    df = spark.createDataFrame([(m,) for m in ms], "epoch_ms long")

    def parts(tz):
        d = local_date("epoch_ms", tz)
        out = df.select("epoch_ms", weekday_name(d).alias("w"), month_name(d).alias("m"), F.year(d).alias("y"))
        return [(r.w, r.m, r.y) for r in out.orderBy("epoch_ms").collect()]

    expected_utc = [("Tuesday", "Dec", 2019), ("Wednesday", "Jan", 2020), ("Wednesday", "Jan", 2020)]
    expected_denver = [("Tuesday", "Dec", 2019), ("Tuesday", "Dec", 2019), ("Wednesday", "Jan", 2020)]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            assert parts("UTC") == expected_utc
            assert parts("America/Denver") == expected_denver
            ts = df.select("epoch_ms", local_time("epoch_ms", "America/Denver").alias("t")).orderBy("epoch_ms")
            assert ts.collect()[1].t == dt.datetime(2019, 12, 31, 17, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_week_number_matches_us_calendar_rule(spark):
    days = spark.range(0, 365 * 12).select(F.date_add(F.lit("2014-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    got = {r.d: r.w for r in days.select("d", week_number("d").alias("w")).collect()}
    for d, w in got.items():
        saturday = d + dt.timedelta(days=(5 - d.weekday()) % 7)
        expected = 1 if saturday.year > d.year else (saturday.timetuple().tm_yday - 1) // 7 + 1
        assert w == expected, d


def test_reports_from_daily_sums_equal_reports_from_readings(spark, data_root):
    readings = archive.archive(spark, str(data_root / "odd"))
    daily = means.daily_sums(readings)
    checks = [
        lambda df: reports.weekday_ranking(df),
        lambda df: reports.month_ranking(df),
        lambda df: reports.lowest_counties(df),
        lambda df: reports.highest_counties(df),
        lambda df: reports.lowest_counties_by_year(df),
        lambda df: reports.weekday_ranking_by_year(df),
        lambda df: weekly.weekly_means(df),
        lambda df: anomalies.baseline_spread(df),
        lambda df: anomalies.seasonal_anomalies_every_year(df),
        lambda df: means.county_means(df),
        lambda df: means.county_month_profile(df),
    ]
    for build in checks:
        assert sorted(build(daily).collect()) == sorted(build(readings).collect())


def test_spread_without_excluded_years_is_population_stddev(spark, data_root):
    readings = archive.archive(spark, str(data_root / "odd"))
    ours = {
        (r.county, r.month): r.std_dev
        for r in anomalies.baseline_spread(readings, 2020, ()).collect()
        if r.std_dev is not None
    }
    dated = readings.select("county", "aqi", local_date("epoch_ms").alias("d"))
    baseline = dated.where(F.year("d") != 2020).select("county", month_name("d").alias("month"), "aqi")
    theirs = {
        (r.county, r.month): r.s
        for r in baseline.groupBy("county", "month").agg(F.stddev_pop("aqi").alias("s")).collect()
    }
    assert set(ours) == set(theirs)
    for key, value in ours.items():
        assert value == pytest.approx(theirs[key], rel=1e-9, abs=1e-9)


def brute_force_changes(weekly_rows):
    """Week-to-successor changes and the largest per county, by direct lookup."""
    by_key = {(c, y, w): v for c, w, y, v in weekly_rows}
    changes = {}
    for (c, y, w), v in by_key.items():
        if (c, y, w + 1) in by_key:
            changes[(c, y, w)] = (y, w + 1, by_key[(c, y, w + 1)] - v)
        elif (c, y + 1, 1) in by_key:
            changes[(c, y, w)] = (y + 1, 1, by_key[(c, y + 1, 1)] - v)
    largest = {}
    for (c, y, w), (_, _, ch) in sorted(changes.items()):
        if c not in largest or abs(ch) > abs(largest[c]):
            largest[c] = ch
    return changes, largest


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["A", "B-1", ""]),
            st.integers(1, 53),
            st.integers(2018, 2020),
            st.integers(-3, 3).map(float),
        ),
        min_size=1,
        max_size=40,
        unique_by=lambda t: (t[0], t[1], t[2]),
    )
)
def test_weekly_changes_match_brute_force(spark, rows):
    # Made-up weekly means: small integer values make ties in magnitude common.
    weekly_frame = spark.createDataFrame(rows, "county string, week int, year int, avg_aqi double")
    expected_changes, expected_largest = brute_force_changes(rows)
    got = {(r.county, r.year, r.week): (r.next_year, r.next_week, r.change) for r in weekly.weekly_changes(weekly_frame).collect()}
    assert got == expected_changes
    largest = {r.county: r.change for r in weekly.largest_weekly_change(weekly_frame).collect()}
    assert largest == expected_largest


def test_results_do_not_depend_on_partitioning(spark, data_root):
    readings = archive.archive(spark, str(data_root / "odd"))
    shuffled = readings.repartition(13).sortWithinPartitions(F.rand(5))
    checks = [
        lambda df: reports.weekday_ranking(df),
        lambda df: reports.lowest_counties(df),
        lambda df: reports.highest_counties_by_year(df),
        lambda df: weekly.weekly_changes(weekly.weekly_means(df)),
        lambda df: weekly.largest_weekly_change(weekly.weekly_means(df)),
        lambda df: anomalies.seasonal_anomalies(df),
    ]
    for build in checks:
        assert sorted(build(shuffled).collect()) == sorted(build(readings).collect())


def test_far_epochs_keep_their_calendar(spark):
    """A nanosecond epoch is an accepted reading; its labels repeat every 400 years."""
    day = 86_400_000
    cycle = 146_097 * day
    near = 1_577_836_800_000  # Wednesday, 1 January 2020
    far = near + 60_000 * cycle
    rows = [("a", 10, near), ("a", 20, far), ("a", 30, near - 60_000 * cycle), ("a", 40, 2**63 - 1), ("a", 50, -(2**63))]
    readings = spark.createDataFrame(rows, "county string, aqi int, epoch_ms long")
    date = local_date("epoch_ms")
    got = readings.select("aqi", weekday_name(date).alias("w"), month_name(date).alias("m"), week_number(date).alias("n"), F.year(date).alias("y"))
    by_aqi = {r["aqi"]: r for r in got.collect()}
    assert {(by_aqi[a]["w"], by_aqi[a]["m"], by_aqi[a]["n"]) for a in (10, 20, 30)} == {("Wednesday", "Jan", 1)}
    assert by_aqi[10]["y"] == 2020 and by_aqi[20]["y"] > 4_000_000 and by_aqi[30]["y"] < -4_000_000
    # 2**63 - 1 ms is 106,751,991,167 whole days after Thursday, 1 January 1970; -(2**63) ms lies one day further back.
    names = ["Thursday", "Friday", "Saturday", "Sunday", "Monday", "Tuesday", "Wednesday"]
    assert by_aqi[40]["w"] == names[106_751_991_167 % 7]
    assert by_aqi[50]["w"] == names[-106_751_991_168 % 7]
    missing = spark.range(1).select(weekday_name(F.lit(None).cast("date")).alias("w"), month_name(F.lit(None).cast("date")).alias("m"))
    assert missing.first().asDict() == {"w": None, "m": None}


def test_landing_lag_survives_far_epochs(spark):
    rows = [("f1", dt.datetime(2020, 1, 11), 1_577_836_800_000), ("f2", dt.datetime(2020, 1, 11), 1_577_836_800_000_000_000)]
    readings = spark.createDataFrame(rows, "source_file string, landed_at timestamp, epoch_ms long")
    found = {r["source_file"]: r for r in landing_lag_by_file(readings).collect()}
    assert found["f1"]["max_lag_days"] in (9, 10)  # the driver's time zone shifts the landing by hours
    assert found["f2"]["first_reading"] is None and found["f2"]["accepted"] == 1


def test_saved_weekly_numbers_are_java_text(spark):
    lines = ["a-1-2020\t5.0E-4", "a-1-2020\t5.0e-4", "a-1-2020\t1.0E999", "a-1-2020\t-3.5"]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    got = table.select("line", weekly_fields("line")["accepted"].alias("ok")).collect()
    assert [r["ok"] for r in got] == [True, False, False, True]
