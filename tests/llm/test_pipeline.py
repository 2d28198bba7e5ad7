"""The pipeline over a small table: columns, repeats and exact decoding."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    done = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, done, data_dir)
        assert done.columns == docs.columns
    assert 0 < done.count() < docs.count()
    assert done.select("text").distinct().count() == done.count()
    encoded = corpus_pipeline.encode_documents(spark, done, data_dir)
    assert encoded.where("not exact").isEmpty()
