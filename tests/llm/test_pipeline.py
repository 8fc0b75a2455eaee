"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline


def test_documents_stay_without_labels(spark):
    rows = [(1, "the house", None), (2, "дом", None), (3, "12 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {tuple(row) for row in kept.collect()} == set(rows[:2])
