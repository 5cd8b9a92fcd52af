"""Feed-quality checks over landed reading lines and saved weekly text.

These answer operational questions about the feed: which files are broken,
how late readings land, which readings or whole files arrive twice, and which
weekly means were saved more than once with different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.calendar import MS_PER_DAY, has_timestamp


def quarantine_summary(counted: DataFrame) -> DataFrame:
    """Per landed file: ``source_file, landed_at, lines, accepted, malformed``.

    ``counted`` holds ``source_file, landed_at, accepted, n_lines``.  Every file gets a row, including files with no valid line.
    """
    counts = counted.groupBy("source_file").agg(
        F.first("landed_at", ignorenulls=True).alias("landed_at"),
        F.sum("n_lines").alias("lines"),
        F.sum(F.when(F.col("accepted"), F.col("n_lines")).otherwise(0)).alias("accepted"),
    )
    return counts.select(
        "source_file", "landed_at", "lines", "accepted", (F.col("lines") - F.col("accepted")).alias("malformed")
    )


def landing_lag_by_file(readings: DataFrame) -> DataFrame:
    """Per file with readings: reading-time range, landing time, lag in whole days and count.

    ``readings`` are accepted readings with ``source_file, landed_at,
    epoch_ms``.  ``max_lag_days`` is the floor of the days from the earliest
    reading to the landing (negative when the reading is after the landing).  A
    reading time outside the timestamp range is NULL, its lag is still given.
    """
    per_file = readings.groupBy("source_file").agg(
        F.first("landed_at", ignorenulls=True).alias("landed_at"),
        F.min("epoch_ms").alias("first_ms"),
        F.max("epoch_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("accepted"),
    )
    landed_ms = F.unix_micros(F.col("landed_at")) / F.lit(1000)
    lag_ms = landed_ms - F.col("first_ms")
    return per_file.select(
        "source_file",
        "landed_at",
        F.when(has_timestamp("first_ms"), F.timestamp_millis("first_ms")).alias("first_reading"),
        F.when(has_timestamp("last_ms"), F.timestamp_millis("last_ms")).alias("last_reading"),
        F.floor(lag_ms / F.lit(MS_PER_DAY)).cast("bigint").alias("max_lag_days"),
        "accepted",
    )


def repeated_readings(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Readings ``(county, aqi, epoch_ms)`` found on more than one row, with ``copies`` and ``files``.

    A first shuffle brings the copies of a reading in one file together and
    marks one of them, a second one counts copies and marks per reading.  A
    single shuffle by reading would send every copy of a hot reading (a file
    re-delivered many times) to one task; this way they are spread by file and
    summed up before they meet.

    Nearly every reading stands once, so counting before the first shuffle would
    save no rows and fill each task's memory.  ``tasks`` is the number of tasks
    that share the rows then; by default Spark merges small ones.
    """
    copy = ["epoch_ms", "county", "aqi", "source_file"]  # the time first, as it tells most rows apart in the sort
    rows = readings.select(*copy)
    if tasks:
        rows = rows.repartition(tasks, *copy)
    in_file = F.row_number().over(Window.partitionBy(*copy).orderBy(F.lit(1)))
    per_reading = rows.withColumn("in_file", in_file).groupBy("county", "aqi", "epoch_ms").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(F.col("in_file") == 1).alias("files")
    )
    return per_reading.where(F.col("copies") > 1)


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file an order-independent fingerprint of its set of ``(line_no, line)`` pairs.

    Each pair hashes to two independent 64-bit values (xxHash64 and a Murmur3
    pair) and a file's fingerprint is their sums plus the pair count and total
    text length: 128 hash bits, so different contents collide with negligible
    probability.  Exact repeats of a row collapse in a first aggregate keyed by
    ``(source_file, line_no)`` whose values are hashes, so the line text itself
    is never shuffled, and a single huge file still spreads over many tasks.
    """
    hashed = lines.select(
        "source_file",
        "line_no",
        "landed_at",
        F.xxhash64("line_no", "line").alias("h1"),
        F.hash(F.col("line"), F.col("line_no")).cast("bigint").alias("h2a"),
        F.hash(F.col("line_no"), F.col("line"), F.lit("pair")).cast("bigint").alias("h2b"),
        F.length("line").alias("chars"),
    )
    pairs = hashed.groupBy("source_file", "line_no").agg(
        F.first("landed_at").alias("landed_at"),
        F.min("h1").alias("h1"),
        F.min(F.col("h2a") * F.lit(4294967296) + (F.col("h2b") + F.lit(2147483648))).alias("h2"),
        F.min("chars").alias("chars"),
    )
    return pairs.groupBy("source_file").agg(
        F.first("landed_at").alias("landed_at"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("fp1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("fp2"),
        F.sum("chars").alias("chars"),
        F.count(F.lit(1)).alias("lines"),
    )


def merge_fingerprints(parts: DataFrame) -> DataFrame:
    """One fingerprint per file from those of its parts, each row of a file being in one part."""
    return parts.groupBy("source_file").agg(
        F.first("landed_at").alias("landed_at"), *[F.sum(name).alias(name) for name in FINGERPRINT_KEY]
    )


FINGERPRINT_KEY = ("fp1", "fp2", "chars", "lines")


def match_copies(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs ``(copy, original)`` of files with equal fingerprints, the original landing first.

    ``candidates`` and ``known`` are :func:`file_fingerprints` outputs; every
    candidate is compared with every known file of the same fingerprint, so
    only files with identical content ever meet.
    """
    key = list(FINGERPRINT_KEY)
    original = known.select(
        *key, F.col("source_file").alias("original_file"), F.col("landed_at").alias("original_landed_at")
    )
    copy = candidates.select(
        *key, F.col("source_file").alias("copy_file"), F.col("landed_at").alias("copy_landed_at")
    )
    pairs = copy.join(original, key)
    earlier = (F.col("original_landed_at") < F.col("copy_landed_at")) | (
        (F.col("original_landed_at") == F.col("copy_landed_at")) & (F.col("original_file") < F.col("copy_file"))
    )
    return pairs.where(earlier).select(
        "copy_file", "original_file", "original_landed_at", "copy_landed_at", "lines"
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Pairs of different files with identical content, the copy landing after the original.

    ``copy_file, original_file, original_landed_at, copy_landed_at, lines``.
    The original is the earlier landing; on equal landing times the smaller
    path.  A file equal to several earlier files gives one row per earlier
    file.  Files are matched by an equi-join on their fingerprints, one row
    per file.
    """
    fp = file_fingerprints(lines)
    return match_copies(fp, fp)


def without_redeliveries(lines: DataFrame) -> DataFrame:
    """The lines minus every file that repeats an earlier file's content.

    The earliest delivery of each content is kept, on equal landing times the
    smaller path.  It is found by an aggregate, so a content that lands ten
    thousand times costs ten thousand rows, not their pairs.
    """
    delivery = F.struct("landed_at", "source_file")
    first = file_fingerprints(lines).groupBy(*FINGERPRINT_KEY).agg(F.min(delivery).alias("first"))
    kept = first.select(F.col("first.source_file").alias("_kept"))
    return lines.join(kept, F.col("source_file").eqNullSafe(F.col("_kept")), "left_semi")


def weekly_key_conflicts(parsed: DataFrame) -> DataFrame:
    """Weekly keys saved with at least two distinct means.

    ``county, week, year, n_values, n_lines, kept_value``; ``kept_value`` is
    the mean on the greatest ``(source_file, line_no)``, the one a restarted
    change step keeps.
    """
    per_key = parsed.groupBy("county", "week", "year").agg(
        F.count_distinct("avg_aqi").alias("n_values"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max_by("avg_aqi", F.struct("source_file", "line_no")).alias("kept_value"),
    )
    return per_key.where(F.col("n_values") >= 2)
