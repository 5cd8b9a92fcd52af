"""Reference SQL for the queries over landed lines and saved weekly text, for DuckDB.

The tables are registered as the views ``reading_lines``, ``weekly_lines`` and
``aqi_archive``.  Validation is restated independently of the Spark code:
DuckDB's ``string_split``, RE2 patterns (whose ``$`` matches only at the very
end) and ``TRY_CAST`` range checks.  The report queries reuse the archive SQL
with the archive's readings replaced by the accepted lines.
"""

from airshed.plans import archive_sql

# Every landed line with its split fields and whether it is a valid reading.
_VALIDATED = """
split AS (
  SELECT source_file, line_no, landed_at, line, string_split(line, ',') AS p FROM reading_lines
),
validated AS (
  SELECT source_file, line_no, landed_at, line,
         COALESCE(len(p) >= 3
                  AND regexp_matches(p[2], '^[+-]?[0-9]+$') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL
                  AND regexp_matches(p[3], '^[+-]?[0-9]+$') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL, FALSE) AS accepted,
         p
  FROM split
)"""

# Accepted lines as readings, in place of the archive's readings.
LINE_READINGS = _VALIDATED + """,
readings AS (
  SELECT p[1] AS county, CAST(p[2] AS INTEGER) AS aqi, CAST(p[3] AS BIGINT) AS epoch_ms,
         source_file, line_no, landed_at
  FROM validated WHERE accepted
)"""


def _over_lines(sql: str) -> str:
    return sql.replace(archive_sql.ARCHIVE_READINGS, LINE_READINGS)


VALIDATE_READING_LINES_SQL = f"""
WITH {_VALIDATED}
SELECT source_file, line_no, accepted,
       CASE WHEN accepted THEN p[1] END AS county,
       CASE WHEN accepted THEN CAST(p[2] AS INTEGER) END AS aqi,
       CASE WHEN accepted THEN CAST(p[3] AS BIGINT) END AS epoch_ms
FROM validated
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH {_VALIDATED}
SELECT source_file, min(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS malformed
FROM validated GROUP BY source_file
"""

LOAD_READINGS_TABLE_SQL = f"""
WITH {LINE_READINGS}
SELECT county, aqi, epoch_ms, make_timestamp(epoch_ms * 1000) AS ts, source_file, line_no, landed_at FROM readings
"""

LANDING_LAG_BY_FILE_SQL = f"""
WITH {LINE_READINGS},
f AS (
  SELECT source_file, min(landed_at) AS landed_at, min(epoch_ms) AS first_ms, max(epoch_ms) AS last_ms, count(*) AS accepted
  FROM readings GROUP BY source_file
)
SELECT source_file, landed_at, make_timestamp(first_ms * 1000) AS first_reading, make_timestamp(last_ms * 1000) AS last_reading,
       CAST(floor((epoch_us(landed_at) / 1000.0 - first_ms) / 86400000.0) AS BIGINT) AS max_lag_days, accepted
FROM f
"""

REPEATED_READINGS_SQL = f"""
WITH {LINE_READINGS}
SELECT county, aqi, epoch_ms, count(*) AS copies, count(DISTINCT source_file) AS files
FROM readings GROUP BY county, aqi, epoch_ms HAVING count(*) > 1
"""

# Files compared as exact sets of distinct (line_no, line) pairs.
REDELIVERED_FILES_SQL = """
WITH content AS (SELECT DISTINCT source_file, line_no, line FROM reading_lines),
files AS (
  SELECT source_file, min(landed_at) AS landed_at FROM reading_lines GROUP BY source_file
),
sizes AS (SELECT source_file, count(*) AS lines FROM content GROUP BY source_file),
candidates AS (
  SELECT c.source_file AS copy_file, o.source_file AS original_file, c.lines
  FROM sizes c JOIN sizes o ON c.lines = o.lines AND c.source_file <> o.source_file
),
matched AS (
  SELECT k.copy_file, k.original_file, k.lines, count(*) AS same
  FROM candidates k
  JOIN content a ON a.source_file = k.copy_file
  JOIN content b ON b.source_file = k.original_file AND b.line_no = a.line_no AND b.line = a.line
  GROUP BY k.copy_file, k.original_file, k.lines
)
SELECT m.copy_file, m.original_file, fo.landed_at AS original_landed_at, fc.landed_at AS copy_landed_at, m.lines
FROM matched m
JOIN files fo ON fo.source_file = m.original_file
JOIN files fc ON fc.source_file = m.copy_file
WHERE m.same = m.lines
  AND (fo.landed_at < fc.landed_at OR (fo.landed_at = fc.landed_at AND m.original_file < m.copy_file))
"""

HISTORY_COUNTY_YEAR_MEANS_SQL = f"""
WITH {LINE_READINGS},
both_sources AS (
  SELECT county, aqi, epoch_ms FROM readings
  UNION ALL
  SELECT county, aqi, epoch_ms FROM aqi_archive
  WHERE county IS NOT NULL AND aqi IS NOT NULL AND epoch_ms IS NOT NULL
)
SELECT county, CAST(year(make_timestamp(epoch_ms * 1000)) AS INTEGER) AS year, count(*) AS n_readings,
       sum(aqi)::DOUBLE / count(*) AS avg_aqi
FROM both_sources GROUP BY 1, 2
"""

WEEKDAY_RANKING_JOB_SQL = _over_lines(archive_sql.WEEKDAY_RANKING_SQL)
MONTH_RANKING_JOB_SQL = _over_lines(archive_sql.MONTH_RANKING_SQL)
LOWEST_COUNTIES_JOB_SQL = _over_lines(archive_sql.LOWEST_COUNTIES_SQL)
HIGHEST_COUNTIES_JOB_SQL = _over_lines(archive_sql.HIGHEST_COUNTIES_SQL)
WEEKLY_MEANS_JOB_SQL = _over_lines(archive_sql.WEEKLY_MEANS_SQL)
LARGEST_WEEKLY_CHANGE_JOB_SQL = _over_lines(archive_sql.LARGEST_WEEKLY_CHANGE_SQL)
SEASONAL_ANOMALIES_JOB_SQL = _over_lines(archive_sql.SEASONAL_ANOMALIES_SQL)

# Saved weekly text: county before the last two hyphens, one tab, a Java-form double.
_WEEKLY_PARSED = """
parsed AS (
  SELECT source_file, line_no,
         regexp_extract(line, '^([^\\t]*)-([0-9]+)-([0-9]+)\\t', 1) AS county,
         TRY_CAST(regexp_extract(line, '^([^\\t]*)-([0-9]+)-([0-9]+)\\t', 2) AS INTEGER) AS week,
         TRY_CAST(regexp_extract(line, '^([^\\t]*)-([0-9]+)-([0-9]+)\\t', 3) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(line, '\\t(.*)$', 1) AS DOUBLE) AS avg_aqi
  FROM weekly_lines
  WHERE regexp_matches(line, '^([^\\t]*)-([0-9]+)-([0-9]+)\\t(-?[0-9]+(\\.[0-9]+)?(E-?[0-9]+)?)$')
)"""

PARSE_WEEKLY_LINES_SQL = f"""
WITH {_WEEKLY_PARSED}
SELECT source_file, line_no, county, week, year, avg_aqi FROM parsed
"""

LARGEST_WEEKLY_CHANGE_RESTART_SQL = f"""
WITH {_WEEKLY_PARSED},
weekly AS (
  SELECT county, week, year, arg_max(avg_aqi, (source_file, line_no)) AS avg_aqi
  FROM parsed GROUP BY county, week, year
),
{archive_sql.CHANGES}
{archive_sql.LARGEST}
"""

WEEKLY_KEY_CONFLICTS_SQL = """
WITH parsed AS (
  SELECT source_file, line_no,
         regexp_extract(line, '^([^\\t]*)-([0-9]+)-([0-9]+)\\t(-?[0-9]+(\\.[0-9]+)?(E-?[0-9]+)?)$', 1) AS county,
         TRY_CAST(regexp_extract(line, '^([^\\t]*)-([0-9]+)-([0-9]+)\\t', 2) AS INTEGER) AS week,
         TRY_CAST(regexp_extract(line, '^([^\\t]*)-([0-9]+)-([0-9]+)\\t', 3) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(line, '\\t(.*)$', 1) AS DOUBLE) AS avg_aqi
  FROM weekly_lines
  WHERE regexp_matches(line, '^([^\\t]*)-([0-9]+)-([0-9]+)\\t(-?[0-9]+(\\.[0-9]+)?(E-?[0-9]+)?)$')
)
SELECT county, week, year, count(DISTINCT avg_aqi) AS n_values, count(*) AS n_lines,
       arg_max(avg_aqi, (source_file, line_no)) AS kept_value
FROM parsed GROUP BY county, week, year HAVING count(DISTINCT avg_aqi) >= 2
"""

INCREMENTAL_WEEKLY_MEANS_SQL = _over_lines(
    archive_sql.WEEKLY_MEANS_SQL.replace(
        "SELECT county, week, year, avg_aqi FROM weekly",
        "SELECT county, week, year, n_readings, aqi_sum, avg_aqi FROM weekly",
    ).replace(
        "SELECT county, week, year, sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM dated",
        "SELECT county, week, year, count(*) AS n_readings, CAST(sum(aqi) AS BIGINT) AS aqi_sum,\n"
        "         sum(aqi)::DOUBLE / count(*) AS avg_aqi FROM dated",
    )
)

COUNTY_YEAR_MEANS_JOB_SQL = _over_lines(archive_sql.COUNTY_YEAR_MEANS_SQL)

MALFORMED_LINES_SQL = f"""
WITH {_VALIDATED}
SELECT source_file, line_no, landed_at, line FROM validated WHERE NOT accepted
"""

WEEKLY_MEANS_WITHOUT_REDELIVERIES_SQL = _over_lines(archive_sql.WEEKLY_MEANS_SQL).replace(
    "FROM reading_lines",
    f"FROM reading_lines WHERE source_file NOT IN (SELECT copy_file FROM ({REDELIVERED_FILES_SQL}))",
    1,
)
