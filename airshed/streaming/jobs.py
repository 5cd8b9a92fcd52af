"""Streaming report jobs: run over a landing folder, keep state in ``folder``.

Each job starts a sums stream and a quarantine stream over the landed files.
With ``available_now`` (the default) it processes every file present and
stops, which is how a scheduled run catches up; a later run over the same
``folder`` resumes from the checkpoint and picks up only new files.  With
``available_now=False`` the streams keep running on a processing-time trigger
and are found in ``spark.streams.active``.

A catching-up run returns the current result derived from the stored sums; a
continuous one returns None, as there is no result before its first batch.  With
``compact`` a catching-up run also folds the changelog into a snapshot so
later reads stay cheap however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airshed.streaming import landing_stream as ls


def run_streams(
    spark: SparkSession,
    landing: str,
    folder: str,
    keys: Sequence[tuple[str, Column]] | None,
    squares: bool = False,
    available_now: bool = True,
    tz: str = "UTC",
    source: str = "lines",
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the streams of one job; when catching up, run them to the end.

    ``source`` is ``"lines"`` for Parquet files of numbered lines or
    ``"text"`` for comma-separated text files.  ``max_files_per_trigger``
    bounds each micro-batch, so catching up on a large backlog runs as a
    series of bounded batches.  Line files are validated once
    by a staging stream, whose committed readings feed the sums stream and
    whose quarantine part is the quarantine.  Text files need whole files to
    number their lines, so their quarantine is written per micro-batch and
    the sums stream validates the text itself.
    """
    queries: list[StreamingQuery] = []

    def run(query: StreamingQuery) -> None:
        queries.append(query)
        if available_now:
            query.awaitTermination()

    if source == "text":
        if keys is not None:
            lines = ls.text_line_stream(spark, landing, max_files_per_trigger)
            run(ls.start_sums_stream(lines, folder, keys, squares, available_now, tz, state_partitions))
        run(ls.start_text_quarantine_stream(spark, landing, folder, available_now, max_files_per_trigger))
    else:
        ls.create_staged_folder(spark, folder)
        run(ls.start_staging_stream(ls.line_stream(spark, landing, max_files_per_trigger), folder, available_now))
        if keys is not None:
            readings = ls.staged_readings_stream(spark, folder, max_files_per_trigger)
            run(ls.start_sums_stream(readings, folder, keys, squares, available_now, tz, state_partitions))
    return queries


def _job(
    keys: Callable[[], Sequence[tuple[str, Column]]] | None,
    result: Callable[[SparkSession, str], DataFrame],
    squares: bool = False,
) -> Callable[..., DataFrame]:
    def job(
        spark: SparkSession,
        landing: str,
        folder: str,
        available_now: bool = True,
        source: str = "lines",
        compact: bool = False,
        tz: str = "UTC",
        state_partitions: int | None = None,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame | None:
        key_columns = keys() if keys else None
        run_streams(
            spark,
            landing,
            folder,
            key_columns,
            squares,
            available_now,
            tz=tz,
            source=source,
            state_partitions=state_partitions,
            max_files_per_trigger=max_files_per_trigger,
        )
        if not available_now:
            return None
        if compact and key_columns:
            ls.compact_changes(spark, folder, [name for name, _ in key_columns])
        return result(spark, folder)

    return job


weekday_ranking_stream = _job(ls.weekday_keys, ls.current_weekday_ranking)
weekday_ranking_stream.__doc__ = "Keep the weekday ranking current; returns ``weekday, avg_aqi, rank``."

month_ranking_stream = _job(ls.month_keys, ls.current_month_ranking)
month_ranking_stream.__doc__ = "Keep the month ranking current; returns ``month, avg_aqi, rank``."

weekly_means_stream = _job(ls.weekly_keys, ls.current_weekly_means)
weekly_means_stream.__doc__ = "Keep weekly county means current; returns ``county, week, year, avg_aqi``."

county_year_means_stream = _job(ls.county_year_keys, ls.current_county_year_means)
county_year_means_stream.__doc__ = "Keep county-year means current; returns ``county, year, n_readings, avg_aqi``."

seasonal_anomalies_stream = _job(ls.month_year_keys, ls.current_seasonal_anomalies, squares=True)
seasonal_anomalies_stream.__doc__ = "Keep the anomalous 2020 county-months current."

largest_weekly_change_stream = _job(ls.weekly_keys, ls.current_largest_weekly_change)
largest_weekly_change_stream.__doc__ = "Keep each county's largest signed weekly change current; returns ``county, change``."

line_quarantine_stream = _job(None, ls.quarantined_lines)
line_quarantine_stream.__doc__ = "Divert malformed lines to a quarantine as files land; returns the quarantined lines."


def redelivered_files_stream(
    spark: SparkSession,
    landing: str,
    folder: str,
    available_now: bool = True,
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame | None:
    """Flag re-delivered files as line files land; returns every copy found so far.

    ``state_partitions`` is accepted for a uniform call shape; this stream
    keeps no aggregation state.
    """
    lines = ls.line_stream(spark, landing, max_files_per_trigger)
    query = ls.start_redelivery_stream(lines, folder, available_now)
    if not available_now:
        return None
    query.awaitTermination()
    return ls.redelivered_so_far(spark, folder)


def repeated_readings_stream(
    spark: SparkSession,
    landing: str,
    folder: str,
    available_now: bool = True,
    compact: bool = False,
    state_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame | None:
    """Keep the readings that land more than once current; returns ``county, aqi, epoch_ms, copies, files``.

    Reads line files.  Malformed lines are set aside by the staging stream.
    ``state_partitions`` is accepted for a uniform call shape; this stream
    keeps no aggregation state.
    """
    run_streams(spark, landing, folder, None, available_now=available_now, max_files_per_trigger=max_files_per_trigger)
    readings = ls.staged_readings_stream(spark, folder, max_files_per_trigger)
    query = ls.start_repeats_stream(readings, folder, available_now)
    if not available_now:
        return None
    query.awaitTermination()
    if compact:
        ls.compact_changes(spark, folder, ls.READING_KEY)
    return ls.current_repeats(spark, folder)
