"""Reference SQL for the jobs of :mod:`airshed.plans.history`, for DuckDB.

Written independently of the Spark plans: sources meet in a full join instead
of one aggregate, and each version is recomputed from all readings landed by
then instead of from running sums.
"""

from airshed.plans import archive_sql, lines_sql

_ARCHIVED = archive_sql.ARCHIVE_READINGS.replace("readings AS", "archived AS")

MERGE_HISTORY_JOB_SQL = f"""
WITH {lines_sql.LINE_READINGS},
{_ARCHIVED},
f AS (SELECT county, aqi, epoch_ms, count(*) AS n FROM readings GROUP BY ALL),
a AS (SELECT county, aqi, epoch_ms, count(*) AS n FROM archived GROUP BY ALL),
both_counts AS (
  SELECT county, aqi, epoch_ms, coalesce(a.n, 0) AS a, coalesce(f.n, 0) AS f
  FROM a FULL JOIN f USING (county, aqi, epoch_ms)
)
SELECT county, CAST(year(make_timestamp(epoch_ms * 1000)) AS INTEGER) AS year,
       CAST(sum(a - least(a, f)) AS BIGINT) AS archive_only, CAST(sum(f - least(a, f)) AS BIGINT) AS feed_only,
       CAST(sum(least(a, f)) AS BIGINT) AS in_both,
       sum(aqi * greatest(a, f))::DOUBLE / sum(greatest(a, f)) AS avg_aqi
FROM both_counts GROUP BY 1, 2
"""

_DATED_LANDINGS = lines_sql.WEEKLY_MEANS_JOB_SQL.split("weekly AS")[0].replace(
    "SELECT county, aqi, epoch_ms, d,", "SELECT county, aqi, epoch_ms, landed_at, d,"
)

WEEKLY_MEAN_VERSIONS_JOB_SQL = f"""
{_DATED_LANDINGS}
landings AS (SELECT DISTINCT county, week, year, landed_at FROM dated)
SELECT l.county, l.week, l.year, l.landed_at AS valid_from,
       (SELECT min(n.landed_at) FROM landings n
        WHERE n.county = l.county AND n.week = l.week AND n.year = l.year AND n.landed_at > l.landed_at) AS valid_to,
       count(*) AS n_readings, sum(d.aqi)::DOUBLE / count(*) AS avg_aqi
FROM landings l
JOIN dated d ON d.county = l.county AND d.week = l.week AND d.year = l.year AND d.landed_at <= l.landed_at
GROUP BY l.county, l.week, l.year, l.landed_at
"""

SAVED_WEEKLY_MEANS_AUDIT_JOB_SQL = f"""
WITH recomputed AS ({lines_sql.WEEKLY_MEANS_JOB_SQL}),
parsed AS ({lines_sql.PARSE_WEEKLY_LINES_SQL}),
saved AS (
  SELECT county, week, year, arg_max(avg_aqi, (source_file, line_no)) AS avg_aqi FROM parsed GROUP BY ALL
)
SELECT county, week, year, s.avg_aqi AS saved_avg, r.avg_aqi AS recomputed_avg,
       CASE WHEN r.avg_aqi IS NULL THEN 'only_saved' WHEN s.avg_aqi IS NULL THEN 'only_recomputed'
            WHEN s.avg_aqi = r.avg_aqi THEN 'equal' ELSE 'different' END AS status
FROM saved s FULL JOIN recomputed r USING (county, week, year)
"""
