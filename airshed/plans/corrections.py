"""Jobs that correct the feed or judge what can be published, each a function of ``(spark, data_dir)``.

Each job replaces its tables on every run, under ``output`` when given, else in
a folder for the job inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.lines import line_problem, reading_fields, repaired_line
from airshed.operators import delays, effects, names
from airshed.plans.archive import archive
from airshed.plans.feed import reading_lines
from airshed.plans.staging import stage_lines, store_daily_sums, store_weekly_landings
from airshed.plans.workspace import job_folder
from airshed.sinks.reports import write_table
from airshed.sources.landing import malformed_lines, validate_lines

RECOVERY_SCHEMA = (
    "source_file string, line_no bigint, landed_at timestamp, line string, county string, aqi int, "
    "epoch_ms bigint, problem string, recovered boolean"
)


def recover_lines_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Readings won back from rejected lines that are only badly written, and what is wrong with the others.

    ``source_file, line_no, recovered, county, aqi, epoch_ms, problem``.  The
    table ``lines`` holds the recovered readings in its part ``recovered=true``
    and the remaining quarantine, with the untouched lines, in the other.
    """
    path = f"{output or job_folder(spark, 'recover_lines_job', data_dir)}/lines"
    rejected = malformed_lines(validate_lines(reading_lines(spark, data_dir)))
    mended = rejected.withColumn("mended", repaired_line("line"))
    fields = reading_fields("mended")
    accepted = fields.pop("accepted")
    judged = mended.select(
        "*",
        *[column.alias(name) for name, column in fields.items()],
        F.when(~accepted, line_problem("mended")).alias("problem"),
        accepted.alias("recovered"),
    )
    write_table(judged.drop("mended"), path, partition_by=["recovered"])
    stored = spark.read.schema(RECOVERY_SCHEMA).parquet(path)
    return stored.select("source_file", "line_no", "recovered", "county", "aqi", "epoch_ms", "problem")


def county_names_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every spelling of a county in archive and feed with the county's one name.

    ``spelling, county, n_readings``.  All readings are stored under these
    names as the table ``readings``; malformed lines stay in ``validated``.
    """
    folder = output or job_folder(spark, "county_names_job", data_dir)
    landed = stage_lines(reading_lines(spark, data_dir), f"{folder}/validated").readings()
    readings = archive(spark, data_dir).unionByName(landed.select("county", "aqi", "epoch_ms"))
    counts = readings.groupBy(F.col("county").alias("spelling")).agg(F.count(F.lit(1)).alias("n_readings"))
    write_table(names.county_names(counts), f"{folder}/names")
    named = spark.read.parquet(f"{folder}/names")
    write_table(names.with_county_names(readings, named), f"{folder}/readings")
    return named


def publication_delay_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """How many weekly means would be missing or wrong if published after each delay: one row per delay."""
    folder = output or job_folder(spark, "publication_delay_job", data_dir)
    landings = store_weekly_landings(reading_lines(spark, data_dir), f"{folder}/validated")
    return delays.publication_delays(landings.where("year BETWEEN 1 AND 9999"))


def calendar_effects_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """How much each month and weekday itself raises or lowers the AQI, apart from county and year."""
    folder = output or job_folder(spark, "calendar_effects_job", data_dir)
    daily = store_daily_sums(reading_lines(spark, data_dir), f"{folder}/validated")
    return effects.calendar_effects(daily.where(F.year("date").between(1, 9999)))
