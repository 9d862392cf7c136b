"""The corpus pipeline on a few made-up documents."""

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    words = "the thing that was with another which would have been through every other word".split()
    text = " ".join(f"{a} {b}" for a in words for b in words)
    leak = "this benchmark item must never be seen by any model in training"
    key = "a1b2c3d4e5f60718293a"  # made up
    rows = [(1, text), (2, text + " again"), (3, "!!! 123"), (4, leak + " " + " ".join(words)), (5, f"we say password={key} and the rest"),
            (6, "short and clean words"), (7, None), (8, "the card 4207051279108084 is harmless")]
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, scratch)
        assert result.columns == docs.columns
        result.write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[1, 2, 4, 5, 6, 8], [1, 4, 5, 6, 8], [1, 5, 6, 8], [1, 5, 6, 8]]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert key not in texts[5] and texts[6] == rows[5][1] and texts[8] == rows[7][1]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 5, 6, 8}
