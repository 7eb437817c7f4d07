"""The corpus pipeline, stage by stage, on small documents with odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd_documents, tmp_dir):
    docs, counts = odd_documents, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tmp_dir).write.parquet(f"{tmp_dir}/{i}")
        docs = spark.read.parquet(f"{tmp_dir}/{i}")
        counts.append(docs.count())
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == odd_documents.columns
    sound, distinct = (spark.read.parquet(f"{tmp_dir}/{i}") for i in (0, 1))
    assert counts[1] < counts[0] < odd_documents.count()
    assert sound.where("text IS NULL OR text = ''").count() == 0
    assert distinct.select("doc_id").distinct().count() == counts[1]
    assert docs.select("doc_id").distinct().join(distinct, "doc_id", "left_anti").count() == 0


def test_an_empty_table_stays_empty(spark, no_documents, tmp_dir):
    docs = no_documents
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tmp_dir)
        assert docs.count() == 0
