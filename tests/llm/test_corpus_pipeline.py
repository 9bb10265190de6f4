"""The pipeline's stages each take effect on the whole of what came before."""

import os

import corpus_pipeline
from ticklake.llm import jobs


def test_stages_keep_columns_and_drop_what_they_should(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = jobs.read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        assert kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
