import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_the_columns_and_pass_on_their_decisions(spark):
    folder = os.path.join(data_root(), "sf0.001")
    raw = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == raw.columns, name
        if name != "source_mix":
            assert 0 < after.count() <= docs.count(), name
        docs = after
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").distinct().collect()}
