"""The stages of the corpus pipeline on whole small tables."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stages_keep_columns_and_decide(spark, data_root, size):
    folder = os.path.join(data_root, size)
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == first.columns
    assert counts[1] <= counts[0] and counts[2] == counts[1] and counts[3] <= counts[2] and counts[5] == counts[4] > 0


def test_stages_take_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
    assert docs.count() == 0
