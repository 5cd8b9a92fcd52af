"""Run a job from the command line, e.g. under ``spark-submit``.

Examples::

    spark-submit airshed/__main__.py weekday_ranking_job --landing /data/landing --output /data/out
    spark-submit airshed/__main__.py seasonal_anomalies_job --lines /data/reading_lines.parquet --output /data/out
    spark-submit airshed/__main__.py largest_weekly_change_restart --weekly-text /data/weekly --output /data/out
    spark-submit airshed/__main__.py stream_weekly_means --landing '/data/landing/*' --text --output /data/state --continuous

Input is either a landing folder of comma-separated text files (``--landing``)
or a stored lines table (``--lines``); the restart job reads saved weekly-mean
text (``--weekly-text``).  The session comes from ``spark-submit``; nothing
here changes its configuration.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

if __package__ in (None, ""):
    sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession

from airshed.plans import jobs
from airshed.plans.feed import run_largest_weekly_change_restart
from airshed.plans.incremental import apply_new_batches
from airshed.plans.workspace import run_id
from airshed.sources.landing import read_landing_folder, read_reading_lines
from airshed.sources.weekly_text import read_weekly_text_folder
from airshed.streaming import jobs as stream_jobs

LINE_JOBS = {
    "weekday_ranking_job": lambda lines, out, tz: jobs.run_weekday_ranking(lines, out, tz),
    "month_ranking_job": lambda lines, out, tz: jobs.run_month_ranking(lines, out, tz),
    "lowest_counties_job": lambda lines, out, tz: jobs.run_lowest_counties(lines, out, tz=tz),
    "highest_counties_job": lambda lines, out, tz: jobs.run_highest_counties(lines, out, tz=tz),
    "weekly_means_job": lambda lines, out, tz: jobs.run_weekly_means(lines, out, tz),
    "largest_weekly_change_job": lambda lines, out, tz: jobs.run_largest_weekly_change(lines, out, tz),
    "seasonal_anomalies_job": lambda lines, out, tz: jobs.run_seasonal_anomalies(lines, out, tz=tz),
    "all_reports_job": lambda lines, out, tz: jobs.run_all_reports(lines, out, tz),
    "incremental_weekly_means": lambda lines, out, tz: apply_new_batches(lines, out, tz),
}

NEW_FOLDER_PER_RUN = {"weekday_ranking_job", "month_ranking_job", "lowest_counties_job", "highest_counties_job"}

STREAM_JOBS = {
    "stream_weekday_ranking": stream_jobs.weekday_ranking_stream,
    "stream_month_ranking": stream_jobs.month_ranking_stream,
    "stream_weekly_means": stream_jobs.weekly_means_stream,
    "stream_county_year_means": stream_jobs.county_year_means_stream,
    "stream_seasonal_anomalies": stream_jobs.seasonal_anomalies_stream,
    "stream_largest_weekly_change": stream_jobs.largest_weekly_change_stream,
    "stream_line_quarantine": stream_jobs.line_quarantine_stream,
}

# Streams that need numbered lines, so they read landed line files only.
LINE_FILE_STREAMS = {
    "stream_redelivered_files": stream_jobs.redelivered_files_stream,
    "stream_repeated_readings": stream_jobs.repeated_readings_stream,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="airshed", description="County air-quality report jobs on Spark.")
    parser.add_argument(
        "job", choices=sorted([*LINE_JOBS, *STREAM_JOBS, *LINE_FILE_STREAMS, "largest_weekly_change_restart"])
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="landing folder of comma-separated text files")
    source.add_argument("--lines", help="stored lines table (Parquet)")
    source.add_argument("--weekly-text", help="folder of saved weekly-mean text (restart job)")
    parser.add_argument("--output", required=True, help="output folder of the job")
    parser.add_argument("--tz", default="UTC", help="IANA time zone for calendar parts (default UTC)")
    parser.add_argument("--text", action="store_true", help="streams: the landing folder holds text files")
    parser.add_argument("--continuous", action="store_true", help="streams: keep running instead of catching up")
    parser.add_argument("--max-files", type=int, default=None, help="streams: at most this many files per micro-batch")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"airshed-{args.job}").getOrCreate()
    if args.job in LINE_FILE_STREAMS:
        if not args.landing or args.text:
            parser.error(f"{args.job} reads --landing of line files")
        result = LINE_FILE_STREAMS[args.job](
            spark,
            args.landing,
            args.output,
            available_now=not args.continuous,
            max_files_per_trigger=args.max_files,
        )
        if args.continuous:
            spark.streams.awaitAnyTermination()
            return
    elif args.job in STREAM_JOBS:
        if not args.landing:
            parser.error(f"{args.job} reads --landing")
        source = "text" if args.text else "lines"
        job = STREAM_JOBS[args.job]
        if args.continuous:
            job(
                spark,
                args.landing,
                args.output,
                available_now=False,
                source=source,
                tz=args.tz,
                max_files_per_trigger=args.max_files,
            )
            spark.streams.awaitAnyTermination()
            return
        result = job(
            spark,
            args.landing,
            args.output,
            source=source,
            compact=True,
            tz=args.tz,
            max_files_per_trigger=args.max_files,
        )
    elif args.job == "largest_weekly_change_restart":
        if not args.weekly_text:
            parser.error("largest_weekly_change_restart reads --weekly-text")
        result = run_largest_weekly_change_restart(read_weekly_text_folder(spark, args.weekly_text), args.output)
    else:
        if args.weekly_text:
            parser.error(f"{args.job} reads --landing or --lines")
        lines = read_landing_folder(spark, args.landing) if args.landing else read_reading_lines(spark, args.lines)
        output = args.output
        if args.job in NEW_FOLDER_PER_RUN:
            output = f"{output}/{run_id()}"
        result = LINE_JOBS[args.job](lines, output, args.tz)
    result.show(20, truncate=False)


if __name__ == "__main__":
    main()
