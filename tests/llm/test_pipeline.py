import corpus_pipeline
from llm.corpus_helpers import empty_documents, odd_documents


def test_every_stage_keeps_the_columns_and_handles_odd_rows(spark, sf001):
    docs, columns = odd_documents(spark), odd_documents(spark).columns
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        left.append(sorted(r.doc_id or 0 for r in docs.select("doc_id").collect()))
    assert left == [[0, 1, 2, 6, 6, 8, 9, 10], [0, 2, 6, 8, 9, 10], [0, 2, 6, 8, 9, 10], [0, 2, 6, 8, 9, 10]]
    mixed = corpus_pipeline.source_mix(spark, docs, sf001)
    assert mixed.columns == columns and {r.doc_id or 0 for r in mixed.select("doc_id").collect()} <= set(left[-1])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_documents(spark), sf001).count() == 0


def test_copies_and_benchmark_texts_are_gone(spark, sf001):
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    mixed = corpus_pipeline.run(spark, sf001).select("doc_id", "text").distinct().collect()
    texts = [r.text for r in mixed]
    assert len(texts) == len(set(texts)) and 300 < len(texts) < len(before)
    assert all(before[r.doc_id] == r.text for r in mixed)
