"""Keep the weekly means table current as new files land.

Batches are the landed lines grouped by ``landed_at`` and taken in landing
order.  The stored table holds exact sums per ``(county, week, year)``:
``n_readings`` and ``aqi_sum``, from which ``avg_aqi`` follows.  Sums are
additive, so merging a batch adds its per-key sums to the stored ones; keys
the batch does not touch keep their values.

The table is stored one folder per calendar year.  A landing mostly touches
the current year (late readings reach back a few weeks), so a commit rewrites
only the years its batch touches and keeps every other year's folder as it
is.  State under the job's folder:

* ``deltas/<tag>``: the batch's own sums, written once so they are computed
  once;
* ``snapshots/<tag>/year_part=<year>``: a rewritten year, never modified after;
* ``commits/<tag>``: one row per year naming the folder that holds it, and
  the latest ``landed_at`` included, written only after the folders exist.
  Every attempt has its own tag, so what a crash leaves blocks no later run.

A run reads the latest commit, takes the lines landed after it, validates
them (malformed lines are set aside in ``quarantine/<tag>``), merges their sums
into the touched years and commits.  A run that dies before committing
leaves unreferenced folders and the next run repeats its work; a batch at or
before the committed landing time is never counted again, so re-applying a
finished batch changes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.means import average, weekly_sums
from airshed.plans.feed import reading_lines
from airshed.plans.workspace import job_folder
from airshed.sources.landing import accepted_readings, malformed_lines, validate_lines

KEYS = ("county", "week", "year")
SUMS_SCHEMA = "county string, week int, year int, n_readings bigint, aqi_sum bigint"
COMMIT_SCHEMA = "version bigint, year_part int, path string, through_us bigint, batches bigint"

# Partition value for readings whose time has no calendar year.
NO_YEAR = -999_999


@dataclass(frozen=True)
class Commit:
    version: int
    through_us: int
    years: dict[int, str] = field(default_factory=dict)


def latest_commit(spark: SparkSession, folder: str) -> Commit | None:
    """The newest committed state, or None before the first run."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{folder}/commits/*")
        top = commits.select(F.max("version").alias("v")).first().v
    except AnalysisException:
        return None
    if top is None:
        return None
    rows = commits.where(F.col("version") == top).collect()
    return Commit(int(top), int(rows[0].through_us), {r.year_part: r.path for r in rows if r.path})


def _read_years(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], SUMS_SCHEMA)
    return spark.read.schema(SUMS_SCHEMA).parquet(*paths)


def stored_sums(spark: SparkSession, folder: str) -> DataFrame:
    """The committed per-key sums (empty before the first run)."""
    commit = latest_commit(spark, folder)
    return _read_years(spark, [] if commit is None else sorted(commit.years.values()))


def weekly_table(sums: DataFrame) -> DataFrame:
    """``county, week, year, n_readings, aqi_sum, avg_aqi`` from stored sums."""
    return sums.select(*KEYS, "n_readings", "aqi_sum", average().alias("avg_aqi"))


def _landed_after(lines: DataFrame, commit: Commit | None) -> DataFrame:
    """Lines a commit doesn't cover; the bare comparison lets the scan skip older landings."""
    if commit is None:
        return lines
    return lines.where(F.col("landed_at") > F.timestamp_micros(F.lit(commit.through_us)))


def _commit_through(lines: DataFrame, folder: str, through_us: int, batches: int, tz: str) -> None:
    """Merge the lines landed after the last commit and up to ``through_us`` into a new commit."""
    spark = lines.sparkSession
    previous = latest_commit(spark, folder)
    pending = _landed_after(lines, previous).where(F.col("landed_at") <= F.timestamp_micros(F.lit(through_us)))
    version = 1 if previous is None else previous.version + 1
    tag = f"{version:012d}-{uuid.uuid4().hex[:8]}"
    validated = validate_lines(pending)
    malformed_lines(validated).write.mode("errorifexists").parquet(f"{folder}/quarantine/{tag}")

    year_part = F.coalesce(F.col("year"), F.lit(NO_YEAR))
    delta_path = f"{folder}/deltas/{tag}"
    weekly_sums(accepted_readings(validated), tz).write.mode("errorifexists").parquet(delta_path)
    delta = spark.read.schema(SUMS_SCHEMA).parquet(delta_path)
    touched = sorted(r.y for r in delta.select(year_part.alias("y")).distinct().collect())

    years = dict(previous.years) if previous is not None else {}
    snapshot = f"{folder}/snapshots/{tag}"
    if touched:
        before = _read_years(spark, [years[y] for y in touched if y in years])
        merged = (
            before.unionByName(delta)
            .groupBy(*KEYS)
            .agg(F.sum("n_readings").alias("n_readings"), F.sum("aqi_sum").alias("aqi_sum"))
            .withColumn("year_part", year_part)
        )
        merged.write.mode("errorifexists").partitionBy("year_part").parquet(snapshot)
        for y in touched:
            years[y] = f"{snapshot}/year_part={y}"
    entries = [(version, y, p, through_us, batches) for y, p in sorted(years.items())] or [
        (version, None, None, through_us, batches)
    ]
    record = spark.createDataFrame(entries, COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").json(f"{folder}/commits/{tag}")


def apply_new_batches(
    lines: DataFrame, folder: str, tz: str = "UTC", batches_per_commit: int | None = None
) -> DataFrame:
    """Merge every batch landed after the last commit into the stored sums; return the table.

    With ``batches_per_commit`` the pending landings are committed in order,
    that many at a time (1 commits after every landing), so the stored table
    after each commit equals the weekly means of everything landed up to it.
    Only one landing time per commit comes back to the driver: the newest of
    the run, or the last of each chunk, found with a distributed top-k.
    """
    spark = lines.sparkSession
    landed_us = F.unix_micros(F.col("landed_at"))

    def pending() -> DataFrame:
        return _landed_after(lines, latest_commit(spark, folder))

    if batches_per_commit is None:
        stats = pending().agg(F.max(landed_us).alias("through"), F.countDistinct("landed_at").alias("batches")).first()
        if stats.through is not None:
            _commit_through(lines, folder, int(stats.through), int(stats.batches), tz)
    else:
        while True:
            chunk = pending().select(landed_us.alias("t")).distinct().orderBy("t").limit(batches_per_commit)
            cut = chunk.agg(F.max("t").alias("through"), F.count(F.lit(1)).alias("batches")).first()
            if cut.through is None:
                break
            _commit_through(lines, folder, int(cut.through), int(cut.batches), tz)
    return weekly_table(stored_sums(spark, folder))


def incremental_weekly_means(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bring the stored weekly means of ``data_dir``'s landed lines up to date and return them."""
    folder = output or job_folder(spark, "incremental_weekly_means", data_dir)
    return apply_new_batches(reading_lines(spark, data_dir), folder)
