"""airshed: county air-quality analytics on Apache Spark.

Readings are (county, aqi, epoch_ms) rows, either from a typed archive table or
validated from raw landed text lines.  The package ranks weekdays and months by
mean AQI, lists the best and worst counties of a year, computes Sunday-start
weekly means and each county's largest week-to-week change, flags county-months
whose target-year mean departs from their baseline, writes the results as text
reports, and keeps them current incrementally or with Structured Streaming.

Layout:

* ``functions``  Column expressions: calendar parts, line validation, report text.
* ``sources``    Readers for the archive, raw reading lines and saved weekly text.
* ``operators``  DataFrame -> DataFrame steps: means, rankings, changes, anomalies,
                 feed-quality checks, sketches and the weekly forecast.
* ``sinks``      Text reports, tables and quarantine folders.
* ``plans``      Whole queries and end-to-end jobs built from the pieces above.
* ``streaming``  Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
