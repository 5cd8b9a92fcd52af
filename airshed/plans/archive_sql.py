"""Reference SQL for the archive queries, written for DuckDB.

Each constant states in plain SQL what the query of the same name in
:mod:`airshed.plans.archive` returns, over the archive registered as the view
``aqi_archive``.  Tests run both and compare.  The SQL is written
independently of the Spark plans: week successors use two joins instead of
windows, and spreads are computed in 128-bit integers.
"""

# The archive's readings: rows with county, aqi and epoch_ms all present.
ARCHIVE_READINGS = """
readings AS (
  SELECT county, aqi, epoch_ms FROM aqi_archive
  WHERE county IS NOT NULL AND aqi IS NOT NULL AND epoch_ms IS NOT NULL
)"""

# Readings with their UTC calendar date `d` and Sunday-start week parts.
_READINGS = ARCHIVE_READINGS + """,
dated AS (
  SELECT county, aqi, epoch_ms, d,
         CAST(year(d) AS INTEGER) AS year,
         strftime(d, '%b') AS month,
         dayname(d) AS weekday,
         CAST(CASE WHEN year(d + CAST(6 - dayofweek(d) AS INTEGER)) > year(d) THEN 1
                   ELSE (dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 END AS INTEGER) AS week
  FROM (SELECT *, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS d FROM readings)
)
"""

WEEKDAY_RANKING_SQL = f"""
WITH {_READINGS},
m AS (SELECT weekday, sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM dated GROUP BY weekday)
SELECT weekday, avg_aqi, CAST(row_number() OVER (ORDER BY avg_aqi DESC, weekday DESC) AS INTEGER) AS rank FROM m
"""

MONTH_RANKING_SQL = f"""
WITH {_READINGS},
m AS (SELECT month, sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM dated GROUP BY month)
SELECT month, avg_aqi, CAST(row_number() OVER (ORDER BY avg_aqi DESC, month DESC) AS INTEGER) AS rank FROM m
"""

WEEKDAY_RANKING_BY_YEAR_SQL = f"""
WITH {_READINGS},
m AS (SELECT year, weekday, sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM dated GROUP BY year, weekday)
SELECT year, weekday, avg_aqi,
       CAST(row_number() OVER (PARTITION BY year ORDER BY avg_aqi DESC, weekday DESC) AS INTEGER) AS rank
FROM m
"""

WEEKDAY_RANKING_IN_ZONE_SQL = """
WITH readings AS (
  SELECT aqi, CAST(timezone('America/Denver', make_timestamp(epoch_ms * 1000) AT TIME ZONE 'UTC') AS DATE) AS d
  FROM aqi_archive
  WHERE county IS NOT NULL AND aqi IS NOT NULL AND epoch_ms IS NOT NULL
),
m AS (SELECT dayname(d) AS weekday, sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM readings GROUP BY 1)
SELECT weekday, avg_aqi, CAST(row_number() OVER (ORDER BY avg_aqi DESC, weekday DESC) AS INTEGER) AS rank FROM m
"""

CALENDAR_PARTS_SQL = """
WITH t AS (
  SELECT DISTINCT epoch_ms FROM aqi_archive WHERE epoch_ms IS NOT NULL
),
l AS (
  SELECT epoch_ms, timezone('America/Denver', make_timestamp(epoch_ms * 1000) AT TIME ZONE 'UTC') AS ts FROM t
)
SELECT epoch_ms, ts, dayname(ts) AS weekday, strftime(ts, '%b') AS month,
       CAST(year(ts) AS INTEGER) AS year,
       CAST(CASE WHEN year(CAST(ts AS DATE) + CAST(6 - dayofweek(ts) AS INTEGER)) > year(ts) THEN 1
                 ELSE (dayofyear(CAST(ts AS DATE) + CAST(6 - dayofweek(ts) AS INTEGER)) - 1) // 7 + 1 END AS INTEGER) AS week
FROM l
"""

READINGS_IN_YEAR_SQL = f"""
WITH {_READINGS}
SELECT county, aqi, epoch_ms FROM dated WHERE year = 2020
"""

COUNTY_MEANS_SQL = f"""
WITH {_READINGS}
SELECT county, count(*) AS n_readings, sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM dated GROUP BY county
"""

COUNTY_YEAR_MEANS_SQL = f"""
WITH {_READINGS}
SELECT county, year, count(*) AS n_readings, sum(aqi)::DOUBLE / count(*) AS avg_aqi
FROM dated GROUP BY county, year
"""

COUNTY_WEEKDAY_PROFILE_SQL = f"""
WITH {_READINGS}
SELECT county, weekday, count(*) AS n_readings, sum(aqi)::DOUBLE / count(*) AS avg_aqi
FROM dated GROUP BY county, weekday
"""

COUNTY_MONTH_PROFILE_SQL = f"""
WITH {_READINGS}
SELECT county, month, count(*) AS n_readings, sum(aqi)::DOUBLE / count(*) AS avg_aqi
FROM dated GROUP BY county, month
"""

COUNTY_MONTH_YEAR_SUMS_SQL = f"""
WITH {_READINGS}
SELECT county, year, month, count(*) AS n_readings, CAST(sum(aqi) AS BIGINT) AS aqi_sum,
       CAST(sum(CAST(aqi AS HUGEINT) * aqi) AS DECIMAL(38,0)) AS aqi_sq_sum
FROM dated GROUP BY county, year, month
"""

COUNTY_DAILY_SUMS_SQL = f"""
WITH {_READINGS}
SELECT county, d AS date, count(*) AS n_readings, CAST(sum(aqi) AS BIGINT) AS aqi_sum,
       CAST(sum(CAST(aqi AS HUGEINT) * aqi) AS DECIMAL(38,0)) AS aqi_sq_sum
FROM dated GROUP BY county, d
"""

LOWEST_COUNTIES_SQL = f"""
WITH {_READINGS},
m AS (SELECT county, sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM dated WHERE year = 2020 GROUP BY county),
r AS (SELECT county, avg_aqi, row_number() OVER (ORDER BY avg_aqi ASC, county DESC) AS rank FROM m)
SELECT county, avg_aqi, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

HIGHEST_COUNTIES_SQL = f"""
WITH {_READINGS},
m AS (SELECT county, sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM dated WHERE year = 2020 GROUP BY county),
r AS (SELECT county, avg_aqi, row_number() OVER (ORDER BY avg_aqi DESC, county ASC) AS rank FROM m)
SELECT county, avg_aqi, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

LOWEST_COUNTIES_BY_YEAR_SQL = f"""
WITH {_READINGS},
m AS (SELECT year, county, sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM dated GROUP BY year, county),
r AS (SELECT year, county, avg_aqi,
             row_number() OVER (PARTITION BY year ORDER BY avg_aqi ASC, county DESC) AS rank FROM m)
SELECT year, county, avg_aqi, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

HIGHEST_COUNTIES_BY_YEAR_SQL = f"""
WITH {_READINGS},
m AS (SELECT year, county, sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM dated GROUP BY year, county),
r AS (SELECT year, county, avg_aqi,
             row_number() OVER (PARTITION BY year ORDER BY avg_aqi DESC, county ASC) AS rank FROM m)
SELECT year, county, avg_aqi, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
"""

_WEEKLY = f"""
{_READINGS},
weekly AS (
  SELECT county, week, year, sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM dated GROUP BY county, week, year
)
"""

WEEKLY_MEANS_SQL = f"""
WITH {_WEEKLY}
SELECT county, week, year, avg_aqi FROM weekly
"""

# Successors by joins: the adjacent week if present, else week 1 of the next year.
CHANGES = """
changes AS (
  SELECT w.county, w.year, w.week,
         CASE WHEN a.county IS NOT NULL THEN w.year ELSE w.year + 1 END AS next_year,
         CASE WHEN a.county IS NOT NULL THEN w.week + 1 ELSE 1 END AS next_week,
         COALESCE(a.avg_aqi, f.avg_aqi) - w.avg_aqi AS change
  FROM weekly w
  LEFT JOIN weekly a ON a.county = w.county AND a.year = w.year AND a.week = w.week + 1
  LEFT JOIN weekly f ON f.county = w.county AND f.year = w.year + 1 AND f.week = 1
  WHERE a.county IS NOT NULL OR f.county IS NOT NULL
)
"""

WEEKLY_CHANGES_SQL = f"""
WITH {_WEEKLY}, {CHANGES}
SELECT county, year, week, CAST(next_year AS INTEGER) AS next_year, CAST(next_week AS INTEGER) AS next_week, change
FROM changes
"""

LARGEST = """
SELECT county, change FROM (
  SELECT county, change,
         row_number() OVER (PARTITION BY county ORDER BY abs(change) DESC, year ASC, week ASC) AS pos
  FROM changes
) WHERE pos = 1
"""

LARGEST_WEEKLY_CHANGE_SQL = f"""
WITH {_WEEKLY}, {CHANGES}
{LARGEST}
"""

# Per county-month sums for target 2020 and excluded 2021, spread in 128-bit integers.
_PERIODS = f"""
{_READINGS},
p AS (
  SELECT county, month,
         count(*) FILTER (WHERE year = 2020) AS n_t,
         COALESCE(sum(aqi) FILTER (WHERE year = 2020), 0) AS s_t,
         count(*) FILTER (WHERE year <> 2020 AND year <> 2021) AS n_b,
         COALESCE(sum(CAST(aqi AS HUGEINT)) FILTER (WHERE year <> 2020 AND year <> 2021), 0) AS s_b,
         count(*) FILTER (WHERE year <> 2020) AS n_n,
         COALESCE(sum(CAST(aqi AS HUGEINT)) FILTER (WHERE year <> 2020), 0) AS s_n,
         COALESCE(sum(CAST(aqi AS HUGEINT) * aqi) FILTER (WHERE year <> 2020), 0) AS q_n
  FROM dated GROUP BY county, month
),
stats AS (
  SELECT county, month, n_t, n_b,
         CASE WHEN n_t > 0 THEN s_t::DOUBLE / n_t END AS target_avg,
         CASE WHEN n_b > 0 THEN s_b::DOUBLE / n_b END AS past_avg,
         CASE WHEN n_b > 0 THEN sqrt(
           CAST(CAST(n_b AS HUGEINT) * n_b * q_n - 2 * CAST(n_b AS HUGEINT) * s_b * s_n + CAST(n_n AS HUGEINT) * s_b * s_b AS DOUBLE)
           / CAST(CAST(n_b AS HUGEINT) * n_b * n_b AS DOUBLE)) END AS std_dev
  FROM p
)
"""

PERIOD_MEANS_SQL = f"""
WITH {_PERIODS}
SELECT county, month, n_t AS n_target, target_avg, n_b AS n_base, past_avg FROM stats
"""

BASELINE_SPREAD_SQL = f"""
WITH {_PERIODS}
SELECT county, month, 2020 AS target_year, target_avg, past_avg, std_dev FROM stats
"""

SEASONAL_ANOMALIES_SQL = f"""
WITH {_PERIODS}
SELECT county, month, 2020 AS target_year, target_avg, past_avg, std_dev FROM stats
WHERE target_avg IS NOT NULL AND past_avg IS NOT NULL AND abs(target_avg - past_avg) > std_dev
"""

SEASONAL_ANOMALIES_EVERY_YEAR_SQL = f"""
WITH {_READINGS},
y AS (
  SELECT county, month, year, count(*) AS n, sum(CAST(aqi AS HUGEINT)) AS s, sum(CAST(aqi AS HUGEINT) * aqi) AS q
  FROM dated GROUP BY county, month, year
),
pairs AS (
  SELECT t.year AS target_year, t.county, t.month, t.n AS n_t, t.s AS s_t,
         COALESCE(sum(b.n), 0) AS n_b, COALESCE(sum(b.s), 0) AS s_b, COALESCE(sum(b.q), 0) AS q_b
  FROM y t LEFT JOIN y b ON b.county = t.county AND b.month = t.month AND b.year <> t.year
  GROUP BY t.year, t.county, t.month, t.n, t.s
),
stats AS (
  SELECT target_year, county, month, s_t::DOUBLE / n_t AS target_avg,
         CASE WHEN n_b > 0 THEN s_b::DOUBLE / n_b END AS past_avg,
         CASE WHEN n_b > 0 THEN sqrt(CAST(CAST(n_b AS HUGEINT) * q_b - s_b * s_b AS DOUBLE)
                                    / CAST(CAST(n_b AS HUGEINT) * n_b AS DOUBLE)) END AS std_dev
  FROM pairs
)
SELECT CAST(target_year AS INTEGER) AS target_year, county, month, target_avg, past_avg, std_dev FROM stats
WHERE past_avg IS NOT NULL AND abs(target_avg - past_avg) > std_dev
"""
