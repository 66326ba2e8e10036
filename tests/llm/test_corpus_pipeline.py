"""The stages in a row: what goes, what stays, and that each stage feeds the next."""

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, medium):
    first = docs = spark.read.parquet(f"{medium}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, medium).checkpoint()
        assert docs.schema == first.schema, name
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[0] > left[-1] > 0.5 * left[0]
    kept = {r.doc_id for r in docs.collect()}
    toxic = {r.doc_id for r in spark.read.parquet(f"{medium}/labels.parquet").filter("toxic = 1").collect()}
    assert len(kept & toxic) <= 0.2 * len(toxic)


def test_run_returns_tokens(spark, small):
    out = corpus_pipeline.run(spark, small)
    assert out.columns == ["doc_id", "n_tokens", "token_ids"]
    assert out.filter("n_tokens > 0").count() > 50
