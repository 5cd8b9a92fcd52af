"""Reference SQL for the queries of :mod:`airshed.plans.counties`, for DuckDB.

Written independently of the Spark plans: episodes start where the day before
was clean, percentiles come from row numbers, the other sites from a join, and
the best split of a site's days from comparing all splits.
"""

from airshed.plans import archive_sql, lines_sql

POLLUTION_EPISODES_JOB_SQL = f"""
WITH {lines_sql.LINE_READINGS},
daily AS (
  SELECT county, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS d, max(aqi) AS aqi
  FROM readings WHERE epoch_ms >= -62135596800000 AND epoch_ms < 253402300800000 GROUP BY 1, 2
),
bad AS (SELECT * FROM daily WHERE aqi > 100),
starts AS (
  SELECT county, d AS first_day FROM bad b
  WHERE NOT EXISTS (SELECT 1 FROM bad p WHERE p.county = b.county AND p.d = b.d - 1)
),
placed AS (
  SELECT b.county, b.d, b.aqi, max(s.first_day) AS first_day
  FROM bad b JOIN starts s ON s.county = b.county AND s.first_day <= b.d GROUP BY ALL
)
SELECT county, first_day, max(d) AS last_day, count(*) AS days, max(aqi) AS peak_aqi, arg_max(d, (aqi, -epoch(d))) AS peak_day
FROM placed GROUP BY county, first_day
"""

COUNTY_YEARBOOK_JOB_SQL = """
WITH readings AS (
  SELECT county, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS d, aqi, parameter FROM aqi_archive
  WHERE county IS NOT NULL AND aqi >= 0 AND epoch_ms IS NOT NULL
),
daily AS (SELECT county, d, CAST(year(d) AS INTEGER) AS year, max(aqi) AS aqi FROM readings GROUP BY county, d),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY county, year ORDER BY aqi) AS place,
         count(*) OVER (PARTITION BY county, year) AS days
  FROM daily
),
leading_days AS (
  SELECT DISTINCT y.county, y.year, y.d, r.parameter
  FROM daily y JOIN readings r ON r.county = y.county AND r.d = y.d AND r.aqi = y.aqi WHERE r.parameter IS NOT NULL
),
main AS (
  SELECT county, year, parameter,
         row_number() OVER (PARTITION BY county, year ORDER BY count(*) DESC, parameter) AS choice
  FROM leading_days GROUP BY county, year, parameter
)
SELECT p.county, p.year, count(*) AS days,
       count(*) FILTER (WHERE aqi <= 50) AS good,
       count(*) FILTER (WHERE aqi BETWEEN 51 AND 100) AS moderate,
       count(*) FILTER (WHERE aqi BETWEEN 101 AND 150) AS sensitive,
       count(*) FILTER (WHERE aqi BETWEEN 151 AND 200) AS unhealthy,
       count(*) FILTER (WHERE aqi BETWEEN 201 AND 300) AS very_unhealthy,
       count(*) FILTER (WHERE aqi > 300) AS hazardous,
       max(aqi) AS max_aqi,
       max(aqi) FILTER (WHERE place = (days + 1) // 2) AS median_aqi,
       max(aqi) FILTER (WHERE place = (9 * days + 9) // 10) AS p90_aqi,
       max(m.parameter) AS main_parameter
FROM placed p LEFT JOIN main m ON m.county = p.county AND m.year = p.year AND m.choice = 1
GROUP BY p.county, p.year
"""

_COMPARED_DAYS = """
WITH readings AS (
  SELECT county, site_id, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS d, aqi FROM aqi_archive
  WHERE county IS NOT NULL AND aqi IS NOT NULL AND epoch_ms IS NOT NULL AND site_id IS NOT NULL
),
own AS (SELECT county, site_id, d, sum(aqi) AS s, count(*) AS n FROM readings GROUP BY ALL),
compared AS (
  SELECT a.county, a.site_id, a.d, any_value(a.s)::DOUBLE / any_value(a.n) AS site_avg,
         sum(b.s)::DOUBLE / sum(b.n) AS others_avg
  FROM own a JOIN own b ON b.county = a.county AND b.d = a.d AND b.site_id <> a.site_id
  GROUP BY a.county, a.site_id, a.d
)"""

SITE_DEVIATION_SQL = f"""
{_COMPARED_DAYS}
SELECT county, site_id, count(*) AS days, count(*) FILTER (WHERE site_avg > others_avg) AS higher_days,
       count(*) FILTER (WHERE site_avg < others_avg) AS lower_days, avg(site_avg) AS site_avg, avg(others_avg) AS others_avg
FROM compared GROUP BY county, site_id
"""

SITE_SHIFTS_SQL = f"""
{_COMPARED_DAYS},
diffs AS (SELECT county, site_id, d, site_avg - others_avg AS x FROM compared),
splits AS (
  SELECT s.county, s.site_id, s.d AS shift_day,
         count(*) FILTER (WHERE p.d < s.d) AS days_before, count(*) FILTER (WHERE p.d >= s.d) AS days_after,
         avg(p.x) FILTER (WHERE p.d < s.d) AS diff_before, avg(p.x) FILTER (WHERE p.d >= s.d) AS diff_after,
         var_pop(p.x) FILTER (WHERE p.d < s.d) * count(*) FILTER (WHERE p.d < s.d)
           + var_pop(p.x) FILTER (WHERE p.d >= s.d) * count(*) FILTER (WHERE p.d >= s.d) AS error
  FROM diffs s JOIN diffs p ON p.county = s.county AND p.site_id = s.site_id
  GROUP BY s.county, s.site_id, s.d
),
best AS (
  SELECT *, min(error) OVER (PARTITION BY county, site_id) AS least FROM splits WHERE days_before > 0
)
SELECT county, site_id, shift_day, days_before, days_after, diff_before, diff_after
FROM (SELECT *, row_number() OVER (PARTITION BY county, site_id ORDER BY shift_day) AS choice
      FROM best WHERE error - least < 0.000001)
WHERE choice = 1
"""

COUNTY_TRENDS_SQL = f"""
WITH yearly AS (
  SELECT county, year, avg_aqi FROM ({archive_sql.COUNTY_YEAR_MEANS_SQL}) WHERE year BETWEEN 2012 AND 2021
),
slopes AS (
  SELECT a.county, (b.avg_aqi - a.avg_aqi) / (b.year - a.year) AS slope
  FROM yearly a JOIN yearly b ON b.county = a.county AND b.year > a.year
)
SELECT county, CAST((SELECT count(*) FROM yearly y WHERE y.county = s.county) AS INTEGER) AS years,
       median(slope) AS slope, count(*) FILTER (WHERE slope > 0) AS rising, count(*) FILTER (WHERE slope < 0) AS falling
FROM slopes s GROUP BY county
"""
