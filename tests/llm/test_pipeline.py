"""The whole pipeline on a small table: every stage keeps the columns, the last places what is left."""

import corpus_pipeline


def test_stages_hand_over_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns and 0.5 * before < docs.count() <= before
        before = docs.count()
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert placed.select("doc_id").distinct().count() == before
