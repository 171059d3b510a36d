"""The corpus pipeline's stages on small documents."""

import corpus_pipeline as pipeline


def test_stages_keep_clean_documents_and_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    kept = docs.count()
    packed = pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == kept


def test_stages_take_odd_rows(spark, odd_docs, data_root):
    docs = odd_docs
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_root)
        assert docs.columns == odd_docs.columns
    # Rows without letters go; one of the two equal texts stays.
    assert {row.doc_id for row in docs.collect()} >= {1, 6, 8}
    for _, stage in pipeline.STAGES:
        assert stage(spark, odd_docs.limit(0), data_root).count() == 0
