"""Corpus operators with production parameters, over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (
    byte_network,
    context_trees,
    decontamination,
    fill_in_middle,
    licenses,
    line_dedup,
    near_copies,
    packing,
    periodic_runs,
    quality,
    sharding,
    token_counts,
)
from airshed.llm.tables import read_table

SHARDS = [f"shard-{i:04d}" for i in range(256)]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    judged = quality.judge_corpus(docs, read_table(spark, data_dir, "labels"))
    base = F.lit(False)
    for rule in quality.base_rules():
        base = base | rule.rejects
    return judged.select(
        "doc_id", *quality.MEASURES, base.alias("base_failed"), F.isnull("rejected_by").alias("kept")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in 1024-token training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by document id."""
    placed = sharding.place(read_table(spark, data_dir, "documents").select("doc_id"), ["doc_id"], SHARDS)
    return placed.select("doc_id", "slot", "shard")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copies.group_near_copies(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or with other values."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context-tree and word-frequency log probabilities of every document."""
    return context_trees.score_texts(read_table(spark, data_dir, "documents"))


def license_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that came before in the corpus."""
    docs = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", "text")


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document rearranged for filling in its middle."""
    digests = fill_in_middle.restored_digests(
        fill_in_middle.output_pieces(read_table(spark, data_dir, "documents"))
    )
    return digests.select(
        "doc_id",
        F.col("n_words").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network's quality score of every document; a fifth of all ids is never learned from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = byte_network.score_quality(docs, byte_network.fit(docs, labels.where(~held_out)))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs, the most repeated run, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs)
    ranked = F.transform(
        "runs",
        lambda r: F.struct(
            (-r["length"] / r["period"]).alias("order"),
            r["start"].alias("start"),
            r["period"].alias("period"),
            r["length"].alias("length"),
        ),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    most = found.withColumn("most", F.array_min(ranked))
    length, period = F.col("most.length"), F.col("most.period")
    return most.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("most.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", length * 1000, period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
