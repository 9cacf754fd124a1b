import corpus_pipeline


def test_pipeline_runs_all_stages(spark, tiny_dir):
    result = corpus_pipeline.run(spark, tiny_dir)
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    assert result.columns == [*docs.columns, "ids"]
    assert 0 < result.count() < 3 * docs.count()


def test_every_stage_accepts_an_empty_table(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), tiny_dir).count() == 0
