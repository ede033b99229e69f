"""Every stage of the corpus pipeline on a small corpus with nulls and repeated rows."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, odd):
    if not os.environ.get("TOKENIZER_DIR"):
        return
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "test-stage")
        assert docs.columns == columns and 0 < docs.count() < before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
