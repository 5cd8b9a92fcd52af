"""Structured Streaming versions of the report jobs over landed lines.

Landed lines arrive as files in a landing folder: Parquet files of numbered
lines (:func:`line_stream`) or comma-separated text files
(:func:`text_line_stream`).  Spark's file source picks each file up whole, in
arrival order; ``maxFilesPerTrigger`` bounds a micro-batch.  Every stream
survives restarts through its checkpoint:

* :func:`start_staging_stream` validates line files once into a staged table
  (exactly-once Parquet file sink, partitioned by ``kind``).  Its quarantine
  part is the quarantine, and :func:`staged_readings_stream` feeds its
  readings to the sums streams.  Text files are numbered per micro-batch by
  :func:`start_text_quarantine_stream` instead, since numbering needs whole
  files.
* :func:`start_sums_stream` keeps exact sums per key (``n_readings``,
  ``aqi_sum`` and optionally exact squares) in Spark's state store, with no
  watermark, so a reading however late still updates its key.  It emits the
  updated keys (update mode) into a changelog ``<folder>/changes``
  partitioned by batch id.  ``foreachBatch`` overwrites exactly its own
  partition, so a batch replayed after a crash is not counted twice.
  :func:`current_sums` reads the latest row per key, starting from the
  newest snapshot written by :func:`compact_changes`.
* :func:`start_repeats_stream` counts, for every reading that lands, all its
  staged copies and their files, and writes the repeated ones to the same kind
  of changelog.
* :func:`start_redelivery_stream` fingerprints each batch's files and
  matches them with every file seen before.

Rankings, spreads and largest changes are derived from the current sums with
the same batch operators as the batch jobs.  State grows with the number of
keys (counties x weeks x years at most), not with the number of readings.
For large key counts use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from airshed.functions.calendar import (
    calendar_year,
    local_date,
    month_name_of,
    week_number,
    weekday_name_of,
)
from airshed.operators import anomalies, ranking, weekly
from airshed.operators.feed import file_fingerprints, match_copies, merge_fingerprints, repeated_readings
from airshed.operators.means import average, exact_square_total
from airshed.sources.landing import LINES_SCHEMA, accepted_readings, malformed_lines, validate_lines
from airshed.sources.text_files import number_lines, text_line_columns


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines ``source_file, line_no, landed_at, line`` from Parquet files under ``landing``.

    ``landing`` may be a glob such as ``landing/*``; every file is read whole
    in one micro-batch.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def text_line_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of lines from landed comma-separated text files under ``landing``.

    ``source_file`` is the file path and ``landed_at`` its modification time.
    ``line_no`` is NULL here: numbering needs the whole file, which only a
    micro-batch has (see :func:`start_text_quarantine_stream`); the sums
    streams do not need it.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    text = text_line_columns(reader.text(landing))
    return text.select(
        "source_file", F.lit(None).cast("bigint").alias("line_no"), F.col("modified_at").alias("landed_at"), "line"
    )


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def _start_with_state(
    writer: DataStreamWriter, session: SparkSession, available_now: bool, state_partitions: int | None
) -> StreamingQuery:
    if state_partitions is None:
        return _trigger(writer, available_now).start()
    # A stream runs on its own copy of the session, taken at start, so the
    # setting only needs to hold while the stream starts.
    previous = session.conf.get("spark.sql.shuffle.partitions")
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return _trigger(writer, available_now).start()
    finally:
        session.conf.set("spark.sql.shuffle.partitions", previous)


def start_sums_stream(
    lines: DataFrame,
    folder: str,
    keys: Sequence[tuple[str, Column]],
    squares: bool = False,
    available_now: bool = True,
    tz: str = "UTC",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream of exact per-key sums of accepted readings into ``folder``.

    ``lines`` is a stream of raw lines (validated here) or of staged readings
    (``county, aqi, epoch_ms``).  ``keys`` are ``(name, expression)`` pairs
    over ``county, aqi, epoch_ms`` and ``date`` (the local calendar date in
    ``tz``).  ``state_partitions`` sets the number of state-store partitions
    when the stream starts for the first time; the checkpoint keeps it for
    the life of the stream.  By default the session's shuffle partitions
    apply.
    """
    source = accepted_readings(validate_lines(lines)) if "line" in lines.columns else lines
    readings = source.withColumn("date", local_date("epoch_ms", tz))
    keyed = readings.select(*[expr.alias(name) for name, expr in keys], "aqi")
    aggs = [F.count("aqi").alias("n_readings"), F.sum(F.col("aqi").cast("bigint")).alias("aqi_sum")]
    if squares:
        aggs += anomalies.exact_square_sum(F.col("aqi"))
    sums = keyed.groupBy(*[name for name, _ in keys]).agg(*aggs)
    changes = f"{folder}/changes"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        updated = batch.withColumn("avg_aqi", average())
        updated.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    return _start_with_state(writer, lines.sparkSession, available_now, state_partitions)


READING_KEY = ("county", "aqi", "epoch_ms")


def start_repeats_stream(readings: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream that counts copies and files of every reading into ``folder``.

    ``readings`` is the stream of the readings staged in ``folder``.  Each batch
    counts the readings it holds anew over everything staged, so a second copy is
    noticed however late it lands, a file spread over several batches counts
    once, and a replayed batch adds nothing.  Most readings land once, so hashes
    tell first which may be repeated, and only those are compared in full.  No
    state is kept in memory; a batch costs two scans of the staged readings.

    Only readings with more than one copy are written, with their new totals,
    to ``folder/changes``; :func:`current_sums` reads the latest per reading.
    """

    def write_repeats(batch: DataFrame, batch_id: int) -> None:
        # The session is the stream's own copy.  Adaptive plans broadcast the readings of a small batch.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        key = F.xxhash64(*READING_KEY).alias("key")
        staged = _staged_readings(batch.sparkSession.read, folder)
        landed = staged.select(key).join(batch.select(key).distinct(), "key", "left_semi")
        again = landed.groupBy("key").count().where("count > 1").select("key")
        copies = staged.withColumn("key", key).join(again, "key", "left_semi")
        repeated_readings(copies).write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")

    writer = readings.writeStream.foreachBatch(write_repeats).option("checkpointLocation", f"{folder}/checkpoint")
    return _trigger(writer, available_now).start()


def current_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """``county, aqi, epoch_ms, copies, files`` of every reading that has landed more than once."""
    return current_sums(spark, folder, READING_KEY)


STAGED_STREAM_SCHEMA = (
    "county string, aqi int, epoch_ms bigint, source_file string, line_no bigint, "
    "landed_at timestamp, line string, kind string"
)


def create_staged_folder(spark: SparkSession, folder: str) -> None:
    """Make an empty ``folder/staged`` unless it exists, so that streams can read it before the first batch."""
    empty = spark.createDataFrame([], STAGED_STREAM_SCHEMA)
    empty.write.mode("ignore").partitionBy("kind").parquet(f"{folder}/staged")


def start_staging_stream(lines: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Validate landed lines once into ``folder/staged``, partitioned by ``kind``.

    ``kind=reading`` rows carry the typed reading, ``kind=quarantine`` rows the
    malformed line unchanged.  The Parquet file sink is exactly-once through
    its metadata log, so streams reading ``folder/staged`` see each committed
    file once; several report streams can share one staging stream.
    """
    v = validate_lines(lines)
    ok = F.col("accepted")
    staged = v.select(
        "county",
        "aqi",
        "epoch_ms",
        "source_file",
        "line_no",
        "landed_at",
        F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, F.lit("reading")).otherwise(F.lit("quarantine")).alias("kind"),
    )
    writer = (
        staged.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("kind")
        .option("path", f"{folder}/staged")
        .option("checkpointLocation", f"{folder}/staged_checkpoint")
    )
    return _trigger(writer, available_now).start()


def staged_readings_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the readings a staging stream has committed: ``county, aqi, epoch_ms, source_file``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _staged_readings(reader, folder)


def _staged_readings(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    staged = reader.schema(STAGED_STREAM_SCHEMA).parquet(f"{folder}/staged")
    return staged.where(F.col("kind") == "reading").select("county", "aqi", "epoch_ms", "source_file")


def start_text_quarantine_stream(
    spark: SparkSession,
    landing: str,
    folder: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Quarantine malformed lines of landed text files, with exact line numbers.

    Each micro-batch holds whole files, so lines are numbered there and the
    malformed ones written to ``folder/quarantine/batch_id=<id>``; a replayed
    batch overwrites its own folder and adds nothing twice.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    text = text_line_columns(reader.text(landing))

    def write_malformed(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(batch).select(
            "source_file", "line_no", F.col("modified_at").alias("landed_at"), "line"
        )
        bad = malformed_lines(validate_lines(numbered))
        bad.write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}")

    writer = text.writeStream.foreachBatch(write_malformed).option(
        "checkpointLocation", f"{folder}/quarantine_checkpoint"
    )
    return _trigger(writer, available_now).start()


def start_redelivery_stream(lines: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep a content fingerprint of every landed file as files arrive.

    Each micro-batch stores the fingerprints of its lines in
    ``folder/fingerprints/batch_id=<id>``, one row per file; a replayed batch
    overwrites its own folder.  A landed file may be spread over several
    batches, as long as repeats of a row come in one batch.
    """

    def fingerprint(batch: DataFrame, batch_id: int) -> None:
        file_fingerprints(batch).write.mode("overwrite").parquet(f"{folder}/fingerprints/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(fingerprint).option("checkpointLocation", f"{folder}/checkpoint")
    return _trigger(writer, available_now).start()


def redelivered_so_far(spark: SparkSession, folder: str) -> DataFrame:
    """Copies found so far: ``copy_file, original_file, original_landed_at, copy_landed_at, lines``.

    Matches the stored fingerprints, one row per file, so an original that
    arrives after its copy is found too.
    """
    files = merge_fingerprints(spark.read.parquet(f"{folder}/fingerprints").drop("batch_id"))
    return match_copies(files, files)


def _latest_compaction(spark: SparkSession, folder: str) -> int | None:
    try:
        marks = spark.read.parquet(f"{folder}/compacted").select(F.max("upto").alias("upto")).first()
    except AnalysisException:
        return None
    return None if marks.upto is None else int(marks.upto)


def current_sums(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The latest sums per key from a stream's changelog.

    Reads the newest compacted snapshot (if any) plus only the change batches
    after it; the batch filter prunes partitions, so the cost follows the
    changes since the last :func:`compact_changes`, not the stream's age.
    """
    log = spark.read.parquet(f"{folder}/changes")
    upto = _latest_compaction(spark, folder)
    if upto is not None:
        base = spark.read.parquet(f"{folder}/compacted/upto={upto}").withColumn("batch_id", F.lit(upto))
        log = log.where(F.col("batch_id") > upto).unionByName(base.select(*log.columns))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_changes(spark: SparkSession, folder: str, keys: Sequence[str]) -> int | None:
    """Write the current sums as a snapshot ``compacted/upto=<last batch>``; returns that batch id.

    Safe to run beside a live stream: it covers only batches already written,
    and a snapshot is visible to readers only once its write has completed.
    Older change partitions stay in place and are simply no longer read.
    """
    last = spark.read.parquet(f"{folder}/changes").select(F.max("batch_id").alias("b")).first().b
    if last is None:
        return None
    log = spark.read.parquet(f"{folder}/changes").where(F.col("batch_id") <= last)
    upto = _latest_compaction(spark, folder)
    if upto is not None and upto >= last:
        return upto
    if upto is not None:
        base = spark.read.parquet(f"{folder}/compacted/upto={upto}").withColumn("batch_id", F.lit(upto))
        log = log.where(F.col("batch_id") > upto).unionByName(base.select(*log.columns))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    snapshot = latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
    snapshot.write.mode("overwrite").parquet(f"{folder}/compacted/upto={last}")
    return int(last)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed lines diverted so far: ``source_file, line_no, landed_at, line``.

    Read from the staged table's quarantine part when the folder was staged,
    else from the quarantine folder of a text landing.
    """
    columns = ("source_file", "line_no", "landed_at", "line")
    try:
        staged = spark.read.schema(STAGED_STREAM_SCHEMA).parquet(f"{folder}/staged")
        return staged.where(F.col("kind") == "quarantine").select(*columns)
    except AnalysisException:
        return spark.read.parquet(f"{folder}/quarantine").select(*columns)


# Keys of each stream -----------------------------------------------------------


def weekday_keys() -> list[tuple[str, Column]]:
    return [("dow", F.dayofweek("date"))]


def month_keys() -> list[tuple[str, Column]]:
    return [("m", F.month("date"))]


def weekly_keys() -> list[tuple[str, Column]]:
    return [("county", F.col("county")), ("week", week_number("date")), ("year", calendar_year("date"))]


def county_year_keys() -> list[tuple[str, Column]]:
    return [("county", F.col("county")), ("year", calendar_year("date"))]


def month_year_keys() -> list[tuple[str, Column]]:
    return [("county", F.col("county")), ("year", calendar_year("date")), ("m", F.month("date"))]


# Current results ---------------------------------------------------------------


def current_weekday_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """``weekday, avg_aqi, rank`` from a weekday sums stream."""
    sums = current_sums(spark, folder, ["dow"])
    per_day = sums.select(weekday_name_of("dow").alias("weekday"), average().alias("avg_aqi"))
    return ranking.rank_all(per_day, ranking.by_mean_desc_name_desc("weekday"))


def current_month_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """``month, avg_aqi, rank`` from a month sums stream."""
    sums = current_sums(spark, folder, ["m"])
    per_month = sums.select(month_name_of("m").alias("month"), average().alias("avg_aqi"))
    return ranking.rank_all(per_month, ranking.by_mean_desc_name_desc("month"))


def current_weekly_means(spark: SparkSession, folder: str) -> DataFrame:
    """``county, week, year, avg_aqi`` from a weekly sums stream."""
    sums = current_sums(spark, folder, ["county", "week", "year"])
    return sums.select("county", "week", "year", average().alias("avg_aqi"))


def current_county_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """``county, year, n_readings, avg_aqi`` from a county-year sums stream."""
    sums = current_sums(spark, folder, ["county", "year"])
    return sums.select("county", "year", "n_readings", average().alias("avg_aqi"))


def current_largest_weekly_change(spark: SparkSession, folder: str) -> DataFrame:
    """``county, change`` from the current weekly means of a weekly sums stream."""
    return weekly.largest_weekly_change(current_weekly_means(spark, folder))


def current_seasonal_anomalies(
    spark: SparkSession, folder: str, target_year: int = 2020, excluded_years: Sequence[int] = (2021,)
) -> DataFrame:
    """Flagged county-months from the current month-year sums of a stream."""
    sums = current_sums(spark, folder, ["county", "year", "m"])
    table = sums.select(
        "county",
        "year",
        month_name_of("m").alias("month"),
        "n_readings",
        "aqi_sum",
        exact_square_total(sums).alias("aqi_sq_sum"),
    )
    return anomalies.beyond_spread(anomalies.baseline_spread_from_sums(table, target_year, excluded_years))
