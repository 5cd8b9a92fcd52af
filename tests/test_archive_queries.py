"""Archive queries against their DuckDB reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from airshed.plans import archive, archive_sql, lines_sql
from tests.compare import assert_same_rows

CASES = [
    ("weekday_ranking", archive_sql.WEEKDAY_RANKING_SQL),
    ("month_ranking", archive_sql.MONTH_RANKING_SQL),
    ("weekday_ranking_by_year", archive_sql.WEEKDAY_RANKING_BY_YEAR_SQL),
    ("weekday_ranking_in_zone", archive_sql.WEEKDAY_RANKING_IN_ZONE_SQL),
    ("calendar_parts", archive_sql.CALENDAR_PARTS_SQL),
    ("readings_in_year", archive_sql.READINGS_IN_YEAR_SQL),
    ("county_means", archive_sql.COUNTY_MEANS_SQL),
    ("county_year_means", archive_sql.COUNTY_YEAR_MEANS_SQL),
    ("county_weekday_profile", archive_sql.COUNTY_WEEKDAY_PROFILE_SQL),
    ("county_month_profile", archive_sql.COUNTY_MONTH_PROFILE_SQL),
    ("lowest_counties", archive_sql.LOWEST_COUNTIES_SQL),
    ("highest_counties", archive_sql.HIGHEST_COUNTIES_SQL),
    ("lowest_counties_by_year", archive_sql.LOWEST_COUNTIES_BY_YEAR_SQL),
    ("highest_counties_by_year", archive_sql.HIGHEST_COUNTIES_BY_YEAR_SQL),
    ("weekly_means", archive_sql.WEEKLY_MEANS_SQL),
    ("weekly_changes", archive_sql.WEEKLY_CHANGES_SQL),
    ("largest_weekly_change", archive_sql.LARGEST_WEEKLY_CHANGE_SQL),
    ("period_means", archive_sql.PERIOD_MEANS_SQL),
    ("baseline_spread", archive_sql.BASELINE_SPREAD_SQL),
    ("seasonal_anomalies", archive_sql.SEASONAL_ANOMALIES_SQL),
    ("seasonal_anomalies_every_year", archive_sql.SEASONAL_ANOMALIES_EVERY_YEAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_query_matches_sql(spark, data_root, name, sql, folder):
    data_dir = str(data_root / folder)
    df = getattr(archive, name)(spark, data_dir)
    assert_same_rows(df, sql, data_dir, ["aqi_archive"])


def test_county_month_year_sums_stored_and_exact(spark, data_root, scratch):
    data_dir = str(data_root / "odd")
    df = archive.county_month_year_sums(spark, data_dir, output=f"{scratch}/sums")
    assert_same_rows(df, archive_sql.COUNTY_MONTH_YEAR_SUMS_SQL, data_dir, ["aqi_archive"])
    first_count = df.count()
    again = archive.county_month_year_sums(spark, data_dir, output=f"{scratch}/sums")
    assert again.count() == first_count


def test_county_daily_sums_stored_and_reports_agree(spark, data_root, scratch):
    from airshed.operators import anomalies
    from airshed.plans import reports

    data_dir = str(data_root / "odd")
    daily = archive.county_daily_sums(spark, data_dir, output=f"{scratch}/daily")
    assert_same_rows(daily, archive_sql.COUNTY_DAILY_SUMS_SQL, data_dir, ["aqi_archive"])
    readings = archive.archive(spark, data_dir)
    assert sorted(anomalies.baseline_spread(daily).collect()) == sorted(anomalies.baseline_spread(readings).collect())
    assert sorted(reports.weekday_ranking(daily).collect()) == sorted(reports.weekday_ranking(readings).collect())


def test_weekly_key_conflicts_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    df = archive.weekly_key_conflicts(spark, data_dir)
    assert_same_rows(df, lines_sql.WEEKLY_KEY_CONFLICTS_SQL, data_dir, ["weekly_lines"])


def test_text_reports_match_sql_means_in_java_text(spark, data_root, scratch):
    from airshed.functions.report_text import java_double_text
    from tests.compare import duckdb_rows

    data_dir = str(data_root / "odd")
    _, weekly_rows = duckdb_rows(archive_sql.WEEKLY_MEANS_SQL, data_dir, ["aqi_archive"])
    expected = sorted((f"{c}-{w}-{y}", java_double_text(v)) for c, w, y, v in weekly_rows)
    got = archive.weekly_means_report(spark, data_dir, output=f"{scratch}/weekly").collect()
    assert sorted((r.key, r.value) for r in got) == expected
    written = sorted(r.value for r in spark.read.text(f"{scratch}/weekly").collect())
    assert written == sorted(f"{k}\t{v}" for k, v in expected)

    _, flagged = duckdb_rows(archive_sql.SEASONAL_ANOMALIES_SQL, data_dir, ["aqi_archive"])
    expected = sorted(
        (
            f"{c}-{m}-{y}",
            f"{y}avg={java_double_text(t)}||pastAvg={java_double_text(p)}||std_dev={java_double_text(s)}",
        )
        for c, m, y, t, p, s in flagged
    )
    got = archive.anomaly_report(spark, data_dir, output=f"{scratch}/anomalies").collect()
    assert sorted((r.key, r.value) for r in got) == expected
