"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_one_of_each_group_stays_with_repeated_and_null_ids(spark):
    one, two, three, four = ("the first text tells of a red house", "another text is about boats at sea",
                             "nobody knows who wrote these few lines", "some words that stand in no other row")
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, four), (None, one), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(1, one), (2, two), (None, three), (None, four), (5, None)])
