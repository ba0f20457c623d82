"""The corpus pipeline stage by stage over small stored tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_only_lose_rows(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        path = corpus_pipeline.stored(stage(spark, docs, folder), "stage-test")
        assert 0.5 * count < path.count() <= count, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert path.columns == columns, name
        docs, count = path, path.count()
    assert docs.where("n_chars is null and text is not null").count() == 0


def test_empty_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "empty-test")
        assert docs.count() == 0
