"""Sketch accuracy against brute force, forecast held-out accuracy, and physical plans."""

from __future__ import annotations

import contextlib
import io
import math
import random
import re

from pyspark.sql import functions as F

from airshed.operators import forecast, sketches, weekly
from airshed.plans import archive, feed, jobs
from airshed.plans.archive import table_path
from airshed.sources.landing import accepted_readings, read_reading_lines, validate_lines


def test_approx_counties_per_year_within_bounds(spark, data_root):
    for folder in ["sf0.01", "odd"]:
        data_dir = str(data_root / folder)
        got = {r.year: r.approx_counties for r in feed.approx_counties_per_year(spark, data_dir).collect()}
        readings = accepted_readings(validate_lines(read_reading_lines(spark, table_path(data_dir, "reading_lines"))))
        exact = {
            r.year: r.n
            for r in readings.select(F.year(F.timestamp_millis("epoch_ms")).alias("year"), "county")
            .groupBy("year")
            .agg(F.countDistinct("county").alias("n"))
            .collect()
        }
        assert set(got) == set(exact)
        for year, n in exact.items():
            if n < 100:
                assert got[year] == n
            else:
                assert abs(got[year] - n) <= 0.05 * n


def test_distinct_sketch_on_many_counties(spark):
    # Made-up county codes: 20,000 distinct values in one year.
    df = spark.range(200000).select(
        F.format_string("%06d", F.col("id") % 20000).alias("county"),
        F.lit(1).alias("aqi"),
        F.lit(1577836800000).cast("bigint").alias("epoch_ms"),
    )
    (row,) = sketches.approx_counties_per_year(df).collect()
    assert abs(row.approx_counties - 20000) <= 0.05 * 20000


def test_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "odd")
    got = {r.county: r for r in archive.approx_county_aqi_quantiles(spark, data_dir).collect()}
    values = {}
    for r in archive.archive(spark, data_dir).select("county", "aqi").collect():
        values.setdefault(r.county, []).append(r.aqi)
    assert set(got) == set(values)
    for county, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[county].n_readings == n
        for q, v in [(0.5, got[county].p50), (0.9, got[county].p90)]:
            target = math.ceil(q * n)
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            tolerance = 0.01 * n
            assert lo - tolerance <= target <= hi + tolerance, (county, q, v)


def test_forecast_beats_naive_on_seasonal_series(spark):
    # Made-up weekly means: a yearly cycle plus persistent noise, per county.
    rng = random.Random(7)
    rows = []
    for c in range(40):
        level, noise = rng.uniform(20, 80), 0.0
        for year in range(2015, 2021):
            for week in range(1, 53):
                noise = 0.6 * noise + rng.gauss(0, 3)
                rows.append((f"K{c}", week, year, level + 15 * math.sin(2 * math.pi * week / 52) + noise))
    weekly_frame = spark.createDataFrame(rows, "county string, week int, year int, avg_aqi double")
    held = forecast.holdout_errors(weekly_frame).collect()
    assert len(held) == 40
    model = sum(abs(r.actual - r.forecast_aqi) for r in held) / len(held)
    naive = sum(abs(r.actual - r.naive) for r in held) / len(held)
    assert model < naive


def test_forecast_on_archive_has_one_row_per_county(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    out = archive.weekly_aqi_forecast(spark, data_dir)
    counties = archive.archive(spark, data_dir).select("county").distinct().count()
    assert out.count() == counties
    assert out.where(F.col("forecast_aqi").isNull()).count() == 0


def test_forecast_backtest_on_archive(spark, data_root):
    rows = archive.weekly_forecast_backtest(spark, str(data_root / "sf0.01")).collect()
    assert rows
    for r in rows:
        assert r.model_error == abs(r.actual - r.forecast_aqi)
        assert r.naive_error == abs(r.actual - r.naive)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_plans_push_filters_prune_columns_and_avoid_python(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    top = archive.lowest_counties(spark, data_dir)
    text = plan_text(top)
    assert "TakeOrderedAndProject" in text
    assert "PushedFilters: [IsNotNull(county), IsNotNull(aqi), IsNotNull(epoch_ms), GreaterThanOrEqual(epoch_ms" in text
    assert "ReadSchema: struct<county:string,aqi:int,epoch_ms:bigint>" in text
    for df in [
        archive.weekday_ranking(spark, data_dir),
        archive.largest_weekly_change(spark, data_dir),
        archive.seasonal_anomalies(spark, data_dir),
        feed.validate_reading_lines(spark, data_dir),
    ]:
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_per_year_top_k_limits_before_the_shuffle(spark, data_root):
    df = archive.lowest_counties_by_year(spark, str(data_root / "sf0.01"))
    assert "WindowGroupLimit" in plan_text(df)


def test_largest_change_shares_one_exchange_for_windows_and_pick(spark, data_root):
    df = weekly.largest_weekly_change(archive.weekly_means(spark, str(data_root / "sf0.01")))
    plan = plan_text(df)
    tree = plan.split("\n\n(1)")[0]
    assert tree.count("Exchange") == 2
    assert len(re.findall(r"Arguments: hashpartitioning\(county#\d+, \d+\)", plan)) == 1


def test_job_results_survive_repartitioning(spark, data_root, scratch):
    data_dir = str(data_root / "odd")
    lines = read_reading_lines(spark, table_path(data_dir, "reading_lines"))
    a = jobs.run_seasonal_anomalies(lines, f"{scratch}/a").collect()
    b = jobs.run_seasonal_anomalies(lines.repartition(7, "line"), f"{scratch}/b").collect()
    assert sorted(a) == sorted(b)
