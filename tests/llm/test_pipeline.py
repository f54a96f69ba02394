"""The whole pipeline on a small made-up corpus."""

from pathlib import Path

import corpus_pipeline
from tests.llm.rows import documents, odd_texts, words


def test_stages_hand_on_documents(spark, scratch_dir):
    texts = odd_texts() + [words(i, 50) for i in range(100, 140)]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i % 9 == 0)) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns, name
    shared = Path(spark.conf.get("spark.checkpoint.dir"), "vatio")
    before = set(shared.iterdir())
    tokens = corpus_pipeline.run(spark, scratch_dir)
    assert tokens.count() > 30
    assert len(set(shared.iterdir()) - before) == 1, "only the result stays"
    assert tokens.where("n_tokens != size(tokens)").isEmpty()


def test_stages_accept_an_empty_table(spark, scratch_dir):
    docs = documents(spark, ["a"])
    docs.where("false").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
