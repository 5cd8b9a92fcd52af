"""The corpus pipeline on the odd tables, and on made-up rows with nulls, clashing columns or nothing at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, _id string"


def test_stages_keep_the_columns_and_hand_on_their_decisions(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "test-stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == before


@pytest.mark.parametrize("rows", ["odd", "none"])
def test_odd_documents_pass_all_stages(spark, scratch, odd_dir, rows):
    texts = [prose(1, 300), prose(1, 300), prose(2, 5000), None, "", " \n", "short", prose(3, 90)]
    made = [(i, text, None, None, None, f"own {i}", "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(made if rows == "odd" else [], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{odd_dir}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    # The second copy loses all its lines to the first and stays as the one empty text.
    lengths = {r.doc_id: r.n for r in packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert set(lengths) == ({0, 1, 2, 7} if rows == "odd" else set())
    assert lengths.get(1, 1) == 1
    for name, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert docs.where(F.col("n_words") != F.concat(F.lit("own "), "doc_id")).count() == 0
