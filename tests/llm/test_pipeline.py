"""The stages that drop rows, in turn over made-up documents with missing and repeated ids."""

import corpus_pipeline


def test_rows_are_dropped_by_their_own_text_whatever_their_id(spark, tmp_path):
    text = lambda name, n=120: " ".join(f"{name}{i * 7 % 97}x{i}" for i in range(n))
    rows = [
        (None, text("base")), (None, text("base")), (2, text("base")), (2, text("other")),  # one id with a copy and a text of its own
        (1, text("twice")), (1, text("twice")),
        (None, text("other", 118)), (None, text("bench")), (None, text("alone")),
    ]
    docs = [(i, t, "en", "s") for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, text("bench", 30))], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
    kept = [(2, text("base")), (2, text("other")), (1, text("twice")), (None, text("alone"))]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(kept, key=str)
