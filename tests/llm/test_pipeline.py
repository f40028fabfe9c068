"""The corpus pipeline, stage by stage, on the table with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from matchform.sources.checkpoints import write_shared


def test_stages(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(base + "/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = write_shared(stage(spark, docs, base))
        if name != "packing":
            assert docs.columns == columns
            sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.8 * sizes[0]
    assert docs.select("doc_id").distinct().count() > 0.8 * sizes[0]


def test_no_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(base + "/documents.parquet").filter("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = write_shared(stage(spark, docs, base))
    assert docs.count() == 0
