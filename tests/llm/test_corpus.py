"""Stages of the corpus pipeline on small cases made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_text_stays(spark):
    rows = [(4, "one text"), (4, "one text"), (None, "one text"), (None, "no id here"), (7, "same id"), (7, "other words"),
            (9, "other words"), (None, "twice without"), (None, "twice without"), (2, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = [(2, "same id"), (4, "one text"), (7, "other words"), (None, "no id here"), (None, "twice without")]
    for stage in (corpus_pipeline.one_of_equal, corpus_pipeline.one_of_similar):
        kept = [tuple(r) for r in stage(spark, docs, "").collect()]
        assert sorted(kept, key=str) == sorted(expected, key=str)


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "some words", None), (2, "一些", None), (3, "12 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]
