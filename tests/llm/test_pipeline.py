import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_dir):
    path = str(data_dir / "sf0.001")
    docs = start = corpus_pipeline.read(spark, path, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, docs, path), "stage")
        assert kept.columns == start.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert docs.count() > start.count() / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert packed.where("start = 0").count() == docs.count()


def test_a_one_word_benchmark_item_drops_no_clean_document(spark, tmp_path):
    question = "which of the cités on the river has the oldest bridge"  # made up, 11 words
    spark.createDataFrame([(1, "Paris"), (2, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "a week in Paris"), (2, f"Q: {question}? Paris"), (3, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()) == [1, 3]
