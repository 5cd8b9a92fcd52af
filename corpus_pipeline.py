"""A training corpus from raw documents, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents the
stage before it kept. Its result is written to shared storage and read again,
so a lost executor costs no earlier stage. All but the last return the columns
of ``documents``, further ones of the caller included; the last places the
remaining texts in training sequences.

Documents with a null or empty text are too short for the quality rules and go
in the first stage. Empty tables pass through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import decontamination, line_dedup, near_copies, packing, quality
from airshed.llm.tables import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    judged = quality.judge_corpus(whole, read_table(spark, data_dir, "labels"))
    return judged.where("rejected_by IS NULL").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has, exactly or within one edit."""
    cleaned = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", F.struct("*").alias("document")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-copy class."""
    kept = near_copies.group_near_copies(docs).where("doc_id = class_id OR class_id IS NULL").select("doc_id").distinct()
    return docs.join(kept.withColumnRenamed("doc_id", "_kept"), F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of the remaining documents in 1024-token sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
