"""All stages in a row on a landed table, and what each of them may change."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm.quality_model import held_out


def test_stages_narrow_the_corpus(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name)
        stage(spark, docs, sf001).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_model_learns_from_documents_that_earlier_stages_dropped(spark, tmp_path):
    # Made-up texts: prose is labelled good, runs of marks bad.
    rows = [(i, f"the valve of panel {i} was closed in the morning " * 3 if i % 2 else f"%%$# {i} ##$$ @@!! " * 8)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 2) AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    left = docs.filter((F.col("doc_id") % 2 == 1) | held_out(F.col("doc_id")))
    kept = {r.doc_id for r in corpus_pipeline.passing_model(spark, left, str(tmp_path)).collect()}
    assert kept == set(range(1, 400, 2))


def test_near_duplicates_with_null_and_repeated_ids(spark):
    # Made-up texts: long ones that differ in a word are near copies.
    def text(topic, last):
        return " ".join(f"{topic}{i}" for i in range(60)) + " " + last

    rows = [(None, text("lone", "a")), (1, text("pump", "a")), (None, text("pump", "b")), (None, text("pump", "c")),
            (None, text("mast", "a")), (None, text("mast", "b")), (2, text("gate", "a")), (3, text("gate", "b")),
            (3, text("sail", "a")), (4, text("sail", "b")), (5, text("rope", "a")), (5, text("rope", "a"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [(r.doc_id, r.text[:4]) for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(
        [(None, "lone"), (1, "pump"), (None, "mast"), (2, "gate"), (3, "sail"), (5, "rope")], key=str)
