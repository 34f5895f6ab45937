"""Every stage of the pipeline on documents made up here, and the whole of it on the odd tables."""

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns + ["shard"] * (name == "sharding")
        assert stage(spark, docs.limit(0), odd).count() == 0
        if name not in ("source_mix", "sharding"):
            assert 0 < kept.count() < before


def test_run_places_every_document(spark, odd):
    placed = corpus_pipeline.run(spark, odd)
    assert placed.count() > 0 and placed.filter("shard is null").count() == 0
