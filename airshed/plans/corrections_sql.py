"""Reference SQL for the jobs of :mod:`airshed.plans.corrections`, for DuckDB.

Written independently of the Spark plans: every delay is judged from all
readings anew, and lines are mended with patterns over the whole line.
"""

from airshed.plans import history_sql, lines_sql

_VALID = """len(p) >= 3
       AND regexp_matches(p[2], '^[+-]?[0-9]+$') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
       AND regexp_matches(p[3], '^[+-]?[0-9]+$') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL"""

RECOVER_LINES_JOB_SQL = f"""
WITH bad AS ({lines_sql.MALFORMED_LINES_SQL}),
spaced AS (
  SELECT *, list_transform(string_split(replace(line, ';', ','), ','), lambda x: trim(x, chr(32) || chr(9) || chr(13))) AS f FROM bad
),
mended AS (
  SELECT *, list_transform(f, lambda x, i: CASE WHEN i = 2 AND regexp_matches(x, '^[+-]?[0-9]+\\.0+$')
                                             THEN string_split(x, '.')[1] ELSE x END) AS p
  FROM spaced
),
judged AS (
  SELECT *, coalesce({_VALID}, FALSE) AS ok,
         coalesce(list_max(list_transform(p, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0) AS n
  FROM mended
)
SELECT source_file, line_no, ok AS recovered, CASE WHEN ok THEN p[1] END AS county,
       CASE WHEN ok THEN CAST(p[2] AS INTEGER) END AS aqi, CASE WHEN ok THEN CAST(p[3] AS BIGINT) END AS epoch_ms,
       CASE WHEN ok THEN NULL WHEN n < 3 THEN 'fields'
            WHEN regexp_matches(p[2], '^[+-]?[0-9]+$') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL THEN 'time'
            ELSE 'aqi' END AS problem
FROM judged
"""

COUNTY_NAMES_JOB_SQL = f"""
WITH {lines_sql.LINE_READINGS},
{history_sql._ARCHIVED},
spellings AS (
  SELECT county AS spelling, count(*) AS n_readings,
         lower(trim(county, chr(34) || chr(32) || chr(9))) AS meant
  FROM (SELECT county FROM readings UNION ALL SELECT county FROM archived) GROUP BY county
)
SELECT spelling, first_value(spelling) OVER (PARTITION BY meant ORDER BY n_readings DESC, spelling) AS county, n_readings
FROM spellings
"""

PUBLICATION_DELAY_JOB_SQL = f"""
{history_sql._DATED_LANDINGS}
late AS (
  SELECT county, week, year, aqi,
         greatest(0, CAST(ceil((epoch_us(landed_at) - epoch_us(CAST(ends AS TIMESTAMP))) / 604800000000.0) AS BIGINT)) AS delay
  FROM (SELECT *, make_date(year, 1, 1) + CAST(6 - dayofweek(make_date(year, 1, 1)) + 7 * (week - 1) + 1 AS INTEGER) AS ends
        FROM dated WHERE year BETWEEN 1 AND 9999)
),
groups AS (SELECT county, week, year, sum(aqi) AS s, count(*) AS n FROM late GROUP BY ALL),
delays AS (SELECT DISTINCT delay FROM late),
early AS (
  SELECT d.delay, g.s, g.n, sum(l.aqi) AS s1, count(l.aqi) AS n1
  FROM delays d CROSS JOIN groups g
  LEFT JOIN late l ON l.county = g.county AND l.week = g.week AND l.year = g.year AND l.delay <= d.delay
  GROUP BY d.delay, g.county, g.week, g.year, g.s, g.n
)
SELECT delay, CAST(sum(n1) AS BIGINT) AS readings, count(*) FILTER (WHERE n1 = 0) AS missing,
       count(*) FILTER (WHERE s1 * n <> s * n1) AS changed,
       count(*) FILTER (WHERE abs(s1 * n - s * n1) > 5 * n * n1) AS far_off
FROM early GROUP BY delay
"""
