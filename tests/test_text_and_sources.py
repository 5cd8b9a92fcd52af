"""Line validation, weekly text parsing, Java double text and landing-folder reading.

The lines below are made up for the tests, including deliberately broken ones.
"""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.functions.report_text import double_text, java_double_text
from airshed.plans.jobs import read_weekly_text, write_weekly_text
from airshed.sources.landing import read_landing_folder, validate_lines
from airshed.sources.weekly_text import validate_weekly_lines

DIRTY_LINES = [
    ("A,5,1577836800000,x,y", ("A", 5, 1577836800000)),
    (",5,1577836800000", ("", 5, 1577836800000)),
    ('"A",5,1577836800000', ('"A"', 5, 1577836800000)),
    ("A,+5,1577836800000", ("A", 5, 1577836800000)),
    ("A,5,1577836800", ("A", 5, 1577836800)),
    ("A,-1,1577836800000", ("A", -1, 1577836800000)),
    ("North-East,5,1577836800000", ("North-East", 5, 1577836800000)),
    ("Peñón Bajo,7,1577836800000,", ("Peñón Bajo", 7, 1577836800000)),
    ("A,5,1577836800000,,", ("A", 5, 1577836800000)),
    ("county,aqi,time", None),
    ("A, 5,1577836800000", None),
    ("A,5.0,1577836800000", None),
    ("A,,1577836800000", None),
    ("A,NA,1577836800000", None),
    ("A,NaN,1577836800000", None),
    ("A,2147483648,1577836800000", None),
    ("A,5,99999999999999999999", None),
    ("A,5", None),
    ("A,5,", None),
    ("", None),
    (",,,", None),
    ("A;5;1577836800000", None),
    ("A,5,1577836800000\r", None),
    ("A,5, 1577836800000", None),
]


def test_reading_line_validation(spark):
    rows = [("f", i + 1, None, text) for i, (text, _) in enumerate(DIRTY_LINES)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, landed_at timestamp, line string")
    got = {r.line_no: r for r in validate_lines(df).collect()}
    for i, (text, expected) in enumerate(DIRTY_LINES):
        r = got[i + 1]
        if expected is None:
            assert not r.accepted and r.county is None and r.aqi is None and r.epoch_ms is None, text
        else:
            assert r.accepted and (r.county, r.aqi, r.epoch_ms) == expected, text


WEEKLY_TEXT = [
    ("ADJ-2-2020\t15.0", ("ADJ", 2, 2020, 15.0)),
    ("North-East-10-2019\t7.5", ("North-East", 10, 2019, 7.5)),
    ("A-1-2020\t-3.0", ("A", 1, 2020, -3.0)),
    ("A-2-2020\t5.0E-4", ("A", 2, 2020, 0.0005)),
    ("-3-2020\t1.0", ("", 3, 2020, 1.0)),
    ("county-week-year\tmean", None),
    ("A-2-2020 5.0", None),
    ("A-x-2020\t5.0", None),
    ("A-2-2020\t", None),
    ("A-2-2020\tNaN", None),
    ("A-2-2020\tInfinity", None),
    ("A-2-2020\t5.0\r", None),
    ("", None),
]


def test_weekly_line_parsing(spark):
    rows = [("w", i + 1, text) for i, (text, _) in enumerate(WEEKLY_TEXT)]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    got = {r.line_no: r for r in validate_weekly_lines(df).collect()}
    for i, (text, expected) in enumerate(WEEKLY_TEXT):
        r = got[i + 1]
        if expected is None:
            assert not r.accepted, text
        else:
            assert r.accepted and (r.county, r.week, r.year, r.avg_aqi) == expected, text


def test_java_double_text_examples():
    assert [java_double_text(v) for v in [20.0, 37.42857142857143, 5e-4, -3.5, 1e7, 9999999.0, 0.001, 2e23]] == [
        "20.0",
        "37.42857142857143",
        "5.0E-4",
        "-3.5",
        "1.0E7",
        "9999999.0",
        "0.001",
        "2.0E23",
    ]


@settings(max_examples=2000, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e300, max_value=1e300))
def test_java_double_text_round_trips_with_shortest_digits(x):
    text = java_double_text(x)
    assert float(text) == x
    mantissa = text.split("E")[0].lstrip("-")
    digits = mantissa.replace(".", "").lstrip("0").rstrip("0") or "0"
    shortest = repr(abs(x)).split("e")[0].replace(".", "").lstrip("0").rstrip("0") or "0"
    assert len(digits) == len(shortest)
    exponent_form = "E" in text
    assert exponent_form == (x != 0 and not (1e-3 <= abs(x) < 1e7))


def test_double_text_column_keeps_nulls(spark):
    df = spark.createDataFrame([(1.5,), (None,), (float("nan"),), (1e-5,)], "v double")
    for in_jvm in [None, True, False]:
        out = [r.t for r in df.select(double_text("v", in_jvm).alias("t")).collect()]
        assert out == ["1.5", None, "NaN", "1.0E-5"]


def test_double_text_paths_agree_on_common_values(spark):
    values = [20.0, 37.42857142857143, 5e-4, -3.5, 1e7, 9999999.0, 0.001, 33.333333333333336, -0.0, 123456789.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    jvm = [r.t for r in df.select(double_text("v", True).alias("t")).collect()]
    python = [r.t for r in df.select(double_text("v", False).alias("t")).collect()]
    assert jvm == python == [java_double_text(v) for v in values]


def test_weekly_text_round_trip_is_exact(spark, scratch):
    # Made-up weekly means with awkward counties and values.
    rows = [
        ("North-East", 10, 2019, 7.5),
        ("Peñón Bajo", 1, 2020, 37.42857142857143),
        ("A B", 2, 2020, -3.5),
        ("x", 53, 2016, 5e-4),
        ("", 3, 2021, 1e7 + 0.5),
        ("z", 4, 2021, 0.1 + 0.2),
    ]
    df = spark.createDataFrame(rows, "county string, week int, year int, avg_aqi double")
    write_weekly_text(df, f"{scratch}/weekly")
    back = read_weekly_text(spark, f"{scratch}/weekly")
    assert sorted(back.collect()) == sorted(df.collect())


def test_landing_folder_numbers_lines_across_splits(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    # Made-up landed files: one large enough to be split, one with a carriage return and a blank last line.
    big = [f"C{i % 7},{i % 300},{1577836800000 + i}" for i in range(5000)]
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(big) + "\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("county,aqi,time\nA,5,1577836800000\r\nB,6,1577836800000\n\n")
    original = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_landing_folder(spark, folder)
        got = {(os.path.basename(r.source_file), r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", original)
    for i, text in enumerate(big, 1):
        assert got[("a.csv", i)] == text
    assert got[("b.csv", 1)] == "county,aqi,time"
    assert got[("b.csv", 2)] == "A,5,1577836800000\r"
    assert got[("b.csv", 4)] == ""
    assert len(got) == 5004
    accepted = validate_lines(read_landing_folder(spark, folder)).where(F.col("accepted")).count()
    assert accepted == 5001
